"""Tests for value-level reconciliation of bronze and silver. All files and values are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows_equal
from wakeline.operators.reissues import find_corrections, filter_to_shared_files
from wakeline.runtime import BROADCAST_ROWS_SETTING, DEFAULT_BROADCAST_ROWS, settings


def make_silver_df(spark, *rows):
    records = (
        {"source_file": name, "row_no": row_no, **values}
        for name, row_no, values in rows
    )
    return make_df(spark, "silver_reports", records)


def test_filters_to_shared_files_without_shuffling_rows(spark, capsys):
    bronze_df = make_silver_df(spark, ("both", 0, {}), ("both", 1, {}), ("new", 0, {}))
    silver_df = make_silver_df(spark, ("both", 0, {}), ("both", 0, {}), ("gone", 0, {}))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_ROWS_SETTING: 1}
    ):
        shared_bronze_df, shared_silver_df = filter_to_shared_files(
            bronze_df, silver_df
        )
        shared_bronze_df.union(shared_silver_df).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert_rows_equal(
        shared_bronze_df.select("source_file", "row_no"), [("both", 0), ("both", 1)]
    )
    assert_rows_equal(
        shared_silver_df.select("source_file", "row_no"), [("both", 0), ("both", 0)]
    )


def test_shuffles_only_rows_near_a_correction(spark, capsys):
    silver_df = make_silver_df(
        spark, *((name, n, {"dtf": n}) for name in "ab" for n in range(1000))
    )
    bronze_df = silver_df.withColumn(
        "dtf", F.expr("IF(source_file = 'a' AND row_no = 700, NULL, dtf)")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        corrections_df = find_corrections(bronze_df, silver_df)
        assert corrections_df.collect() == [("a", "dtf", 1, 700)]
        corrections_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) <= 64


@pytest.mark.parametrize("limit", [0, DEFAULT_BROADCAST_ROWS])
def test_finds_all_corrections_regardless_of_broadcast_limit(spark, limit):
    dtf_1, dtf_2 = {"dtf": 1}, {"dtf": 2}
    shared_rows = [
        ("same", 0, {"dtf": float("nan")}),
        ("two issues", 63, dtf_1),
        ("two issues", 63, dtf_2),
    ]
    bronze_rows = [
        ("swapped", 0, dtf_1),
        ("swapped", 1, dtf_2),
        ("moved", 64, dtf_1),
        ("half", 0, dtf_1),
    ]
    silver_rows = [
        ("swapped", 0, dtf_2),
        ("swapped", 1, dtf_1),
        ("moved", 64, {"dtl": 1}),
        ("half", 0, dtf_1),
    ]
    bronze_rows += [
        ("half", 1, dtf_2),
        ("zero", 0, {"dtf": 0.0}),
        (None, 0, dtf_1),
        ("same", None, dtf_1),
    ]
    silver_rows += [
        ("gone", 1, dtf_1),
        ("zero", 0, {"dtf": -0.0}),
        (None, 0, dtf_2),
        ("same", None, dtf_2),
    ]
    with settings(spark, {BROADCAST_ROWS_SETTING: limit}):
        corrections_df = find_corrections(
            make_silver_df(spark, *shared_rows, *bronze_rows),
            make_silver_df(spark, *shared_rows, *silver_rows),
        )
    expected_moved = [("moved", "dtf", 1, 64), ("moved", "dtl", 1, 64)]
    assert_rows_equal(
        corrections_df,
        [("two issues", "dtf", 1, 63), ("swapped", "dtf", 2, 0), *expected_moved],
    )
