"""Tests for the physical plan properties that keep jobs fast at scale."""

import re

import pytest

from wakeline.operators.typed import to_silver, with_snapshot_key
from wakeline.operators.waterlines import is_new
from wakeline.operators.workbooks import convert_workbooks
from wakeline.plans.increment import from_table
from wakeline.queries import boats, parsing, standings, tracks
from wakeline.runtime import settings
from wakeline.sources.silver import SilverTable, write_silver
from wakeline.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_to_silver_uses_no_python_udf_or_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        to_silver(with_snapshot_key(read_table(spark, sample_dir, "bronze_rows")))
    )
    assert count_shuffles(plan) == 0 and not re.search("Python|Arrow", plan)


def test_conversion_decodes_once_and_does_not_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(convert_workbooks(read_table(spark, sample_dir, "staged_files")))
    assert count_shuffles(plan) == 0 and plan.count("MapInArrow") == 1


def test_incremental_load_pushes_filters_down_to_bronze_scan(
    spark, sample_dir, lake, plan_of
):
    keyed_df = with_snapshot_key(read_table(spark, sample_dir, "bronze_rows")).limit(50)
    keyed_df.write.partitionBy("file_ts").parquet(lake.bronze)
    increment = from_table(spark.read.parquet(lake.bronze), "20240101_000000", is_new())
    plan = plan_of(increment.read(increment.files))
    assert re.search(r"PartitionFilters: \[[^]]*file_ts#\d+ >=", plan)
    for column in ("race_id", "source_file", "modified_at"):
        assert (
            f"GreaterThanOrEqual({column}," in plan
            and f"LessThanOrEqual({column}," in plan
        )


def test_scans_prune_columns_and_push_down_filters(spark, sample_dir, plan_of):
    expected_schema = (
        "struct<source_file:string,row_no:int,latitude:string,longitude:string>"
    )
    assert f"ReadSchema: {expected_schema}" in plan_of(
        parsing.parse_positions(spark, sample_dir)
    )
    plan = plan_of(tracks.track_legs(spark, sample_dir))
    assert "Not(EqualTo(sail,))" in plan and "team" not in plan


@pytest.mark.parametrize(
    "query",
    [
        boats.boat_name_history,
        boats.boat_summary,
        boats.daily_boat_progress,
        boats.rolling_speed,
        boats.stall_episodes,
        parsing.audit_published_figures,
        standings.boat_packs,
        standings.nearest_rival,
        tracks.line_crossings,
        tracks.position_spikes,
        tracks.resample_tracks,
        tracks.simplify_tracks,
        tracks.track_legs,
    ],
)
def test_deduplication_and_query_share_one_shuffle(spark, sample_dir, plan_of, query):
    assert count_shuffles(plan_of(query(spark, sample_dir))) == 1


@pytest.mark.parametrize("query", [standings.lead_spells, boats.best_24h_runs])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, query):
    assert re.search(
        r"WindowGroupLimit .*, [23], Partial", plan_of(query(spark, sample_dir))
    )


def test_silver_read_between_loads_prunes_partitions_without_join(
    spark, sample_dir, lake, plan_of
):
    write_silver(read_table(spark, sample_dir, "silver_reports").limit(3), lake.silver)
    plan = plan_of(
        SilverTable(spark, lake.silver).read().filter("report_time > '2025-01-01'")
    )
    assert "Join" not in plan and re.search(
        r"PartitionFilters: \[[^]]*report_time", plan
    )
