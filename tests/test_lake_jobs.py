"""Test updates and crash recovery in the publish, curate and catalogue jobs on synthetic files."""

import hashlib
import os
from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from tests.builders import (
    KEY_A,
    KEY_B,
    KEY_C,
    SimulatedCrash,
    boat,
    bronze_rows,
    file_name,
    read_files_recursively,
    make_df,
    make_silver_rows,
    stop,
    write_files,
)
from tests.compare import assert_rows_equal, to_tuples
from wakeline.plans import curate, inventory, publish
from wakeline.plans.state import StatePaths

A, B, C = map(file_name, (KEY_A, KEY_B, KEY_C))


def publish_bronze_files(spark, lake, files):
    rows = [row for name, boats in files.items() for row in bronze_rows(name, boats)]
    return publish.refresh_published(
        make_df(spark, "bronze_rows", rows), lake.silver, lake.state
    )


def published(spark, lake):
    """Return the published rows after asserting that Spark and DuckDB read the same data."""
    rows = sorted(
        duckdb.sql(
            f"SELECT source_file, sail FROM '{lake.silver}/*/*.parquet'"
        ).fetchall()
    )
    assert_rows_equal(
        spark.read.parquet(lake.silver).select("source_file", "sail"), rows
    )
    return rows


def test_correction_clears_stale_partition_and_preserves_unaffected_partitions(
    spark, lake
):
    publish_bronze_files(
        spark,
        lake,
        {A: [boat(1), boat(2, time_text="09:00")], B: [boat(3)], C: [boat(4)]},
    )
    (next_day_partition,) = Path(lake.silver).glob("report_time=2024-11-11*")
    partition_before = read_files_recursively(next_day_partition)

    correction = {A: [boat(7, time_text=None)], "notes.csv": [boat(9)]}
    affected_times = [
        (None,),
        (datetime(2024, 11, 10, 9),),
        (datetime(2024, 11, 10, 14, 30),),
    ]
    assert_rows_equal(publish_bronze_files(spark, lake, correction), affected_times)
    assert published(spark, lake) == [(A, "POR 7"), (B, "POR 3"), (C, "POR 4")]
    assert read_files_recursively(next_day_partition) == partition_before
    assert_rows_equal(
        spark.read.parquet(StatePaths(lake.state).strays), [("notes.csv",)]
    )

    silver_before = read_files_recursively(lake.silver)
    publish_bronze_files(spark, lake, correction)
    publish_bronze_files(spark, lake, {})
    assert read_files_recursively(lake.silver) == silver_before


def test_failed_publish_loses_no_rows_and_retry_adds_no_duplicates(
    spark, lake, monkeypatch
):
    publish_bronze_files(spark, lake, {A: [boat(1)], B: [boat(2)]})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(publish, "rewrite_without", stop)
        publish_bronze_files(spark, lake, {A: [boat(7)]})
    assert {(A, "POR 7"), (B, "POR 2")} <= set(published(spark, lake))
    publish_bronze_files(spark, lake, {A: [boat(7)]})
    assert published(spark, lake) == [(A, "POR 7"), (B, "POR 2")]


def test_curated_reports_are_cleaned_and_preserved_after_failed_build(
    spark, lake, monkeypatch
):
    columns = ("sailor", "heading_30min", "speed_30min", "dtf")
    values = [("", 360, 45, 9), ("Al", 361, 45.5, None), ("", -1, 0, 7)]
    reports = make_silver_rows(
        dict(zip(columns, row), sail="A", at=datetime(2024, 11, 10, hour))
        for hour, row in enumerate(values)
    )
    gold = curate.CuratedReports(spark, lake.gold)
    silver_df = make_df(spark, "silver_reports", reports * 2)
    gold.build(silver_df)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(curate, "_facts", stop)
        gold.build(silver_df.limit(0))
    assert_rows_equal(
        gold.read().select("version_no", *columns, "place"),
        [
            (None, None, 360, 45.0, 9.0, 1),
            (1, "Al", None, None, None, None),
            (1, "Al", None, 0.0, 7.0, 1),
        ],
    )
    assert_rows_equal(
        gold.boats().select("valid_from", "valid_to"), [("20241110_010000", None)]
    )


def test_catalogue_updates_incrementally_without_rereading_unchanged_files(spark, lake):
    def refresh_catalogue():
        catalogue_df = inventory.catalogue_lake(
            spark, lake.staging, lake.bronze, lake.catalogue
        )
        return {
            (layer, name): tuple(rest) for layer, name, *rest in to_tuples(catalogue_df)
        }

    def make_entry(content, key=None):
        return len(content), hashlib.sha256(content).hexdigest(), key

    assert refresh_catalogue() == {}
    files = {
        "a b.csv": b"1",
        "a%20b.csv": b"2",
        "%5Fx": b"3",
        "_x/.hidden": b"",
        A: b"4",
    }
    write_files(lake.bronze, files)
    write_files(lake.staging, {A: b"5"})
    expected = {
        ("bronze", name): make_entry(content) for name, content in files.items()
    }
    expected |= {
        ("bronze", A): make_entry(b"4", KEY_A),
        ("staging", A): make_entry(b"5"),
    }
    assert refresh_catalogue() == expected
    assert read_files_recursively(lake.bronze) == files

    # Preserve the size and mtime so the content change is detected only if the file is reread.
    mtime_ns = Path(lake.bronze, A).stat().st_mtime_ns
    write_files(lake.bronze, {A: b"X", "a b.csv": b"longer", "new": b"6"})
    os.utime(Path(lake.bronze, A), ns=(mtime_ns, mtime_ns))
    Path(lake.staging, A).unlink()
    del expected["staging", A]
    assert refresh_catalogue() == expected | {
        ("bronze", "a b.csv"): make_entry(b"longer"),
        ("bronze", "new"): make_entry(b"6"),
    }
