"""Check that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    KEY_A,
    KEY_C,
    make_arrow_table,
    boat,
    make_csv_text,
    file_name,
    read_files_recursively,
    make_df,
    sheet,
    make_silver_rows,
    make_workbook,
    write_files,
)
from tests.compare import assert_matches_sql, assert_rows_equal
from wakeline.plans.state import StatePaths
from wakeline.queries import live
from wakeline.sources import bronze
from wakeline.sources.keyed import ParquetUpsertTable
from wakeline.sources.silver import SilverTable
from wakeline.sources.tables import stream_table, table_path
from wakeline.streaming import layers
from wakeline.streaming.live import DailyRaceStats, LiveLeaderboard, ReportingSessions


def crash_before_commit(monkeypatch, target, step, start_stream):
    """Fail a micro-batch after ``step`` completes, so that it is replayed on restart."""
    original = getattr(target, step)

    def call_then_fail(*args):
        original(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(target, step, call_then_fail)
        start_stream()


def append_parquet_file(data_dir, table_name, arrow_table):
    target = Path(table_path(data_dir, table_name))
    target.mkdir(exist_ok=True)
    pq.write_table(arrow_table, target / f"{len(list(target.iterdir()))}.parquet")


@pytest.mark.parametrize(
    ("table_type", "source", "sql"),
    [
        (LiveLeaderboard, "silver_reports", live.STREAM_LIVE_LEADERBOARD_SQL),
        (DailyRaceStats, "bronze_rows", live.STREAM_DAILY_RACE_STATS_SQL),
        (ReportingSessions, "silver_reports", live.STREAM_REPORTING_SESSIONS_SQL),
    ],
    ids=["leaderboard", "daily stats", "sessions"],
)
def test_out_of_order_batches_with_replay_match_sql(
    spark, lake, tmp_path, awkward_dir, monkeypatch, table_type, source, sql
):
    rows = pq.read_table(table_path(awkward_dir, source))
    shuffled_indices = random.Random(7).sample(range(len(rows)), len(rows))
    table = table_type(spark, lake.gold)

    def start_stream():
        return table.follow(stream_table(spark, str(tmp_path), source))

    for batch_index in range(3):
        append_parquet_file(
            tmp_path, source, rows.take(shuffled_indices[batch_index::3])
        )
        if batch_index == 1:
            crash_before_commit(monkeypatch, ParquetUpsertTable, "upsert", start_stream)
        else:
            start_stream()
    assert_matches_sql(table.read(), sql, awkward_dir)


def test_late_report_merges_two_sessions(spark, lake, tmp_path):
    sessions = ReportingSessions(spark, lake.gold)
    first, middle, last = (
        datetime(2025, 3, 29, 20) + timedelta(hours=8 * n) for n in range(3)
    )

    def process_reports(*report_times):
        reports = make_silver_rows({"sail": "A", "at": time} for time in report_times)
        append_parquet_file(
            tmp_path, "silver_reports", make_arrow_table("silver_reports", reports)
        )
        sessions.follow(stream_table(spark, str(tmp_path), "silver_reports"))
        return sessions.read().select("first_time", "last_time", "reports")

    assert_rows_equal(
        process_reports(first, last), [(first, first, 1), (last, last, 1)]
    )
    assert_rows_equal(process_reports(middle, last), [(first, last, 3)])
    assert not Path(lake.gold, "_checkpoint", "state").exists()


@pytest.mark.parametrize("layout", ["report_time", "report_month"])
def test_stream_started_on_empty_silver_picks_up_initial_load(spark, lake, layout):
    silver = SilverTable(spark, lake.silver, layout)
    leaderboard = LiveLeaderboard(spark, lake.gold)
    report_time = datetime(2025, 3, 30, 2, 30)
    reports_df = make_df(
        spark,
        "silver_reports",
        make_silver_rows([{"sail": "A", "at": report_time, "dtf": 5}]),
    )
    query = leaderboard.follow(silver.stream(), every="1 second")
    try:
        silver.replace_files(
            silver.compare(reports_df.selectExpr("*", "0L AS issue")), reports_df
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        leaderboard.read().select("sail", "report_time"), [("A", report_time)]
    )


def test_restart_converts_only_new_workbooks_regardless_of_mtime(
    spark, lake, monkeypatch
):
    def start_stream():
        return layers.stream_to_bronze(spark, lake.staging, lake.bronze, lake.state)

    # The second and third workbooks are synthetic corrupt files.
    write_files(
        lake.staging,
        {"a.xlsx": make_workbook(sheet([boat(1)])), "x.xlsx": b"?", "y.xlsx": b""},
    )
    crash_before_commit(monkeypatch, layers, "publish_workbooks", start_stream)
    start_stream()
    converted_at = Path(lake.bronze, "a.csv").stat().st_mtime_ns

    write_files(lake.staging, {"b.xlsx": make_workbook(sheet([boat(2)]))})
    os.utime(f"{lake.staging}/b.xlsx", (1e9, 1e9))
    start_stream()
    expected = {
        "a.csv": make_csv_text([boat(1)]).encode(),
        "b.csv": make_csv_text([boat(2)]).encode(),
    }
    assert read_files_recursively(lake.bronze) == expected
    assert Path(lake.bronze, "a.csv").stat().st_mtime_ns == converted_at
    rejects_df = spark.read.parquet(StatePaths(lake.state).rejects).select(
        "source_file"
    )
    assert_rows_equal(rejects_df, [("x.xlsx",), ("y.xlsx",)])


def test_loads_each_bronze_file_once_including_late_arrivals(spark, lake, monkeypatch):
    def start_stream():
        return layers.stream_to_silver(spark, lake.bronze, lake.silver, lake.state)

    # The initial files span two splits each; the late-arriving file fits in one.
    monkeypatch.setattr(bronze, "PART_BYTES", len(make_csv_text([boat()]).encode()))
    write_files(
        lake.bronze,
        dict.fromkeys((file_name(KEY_C), "notes.csv"), make_csv_text([boat()] * 2)),
    )
    crash_before_commit(monkeypatch, layers, "store_increment", start_stream)
    start_stream()
    before = read_files_recursively(lake.silver)
    start_stream()
    assert read_files_recursively(lake.silver) == before

    write_files(lake.bronze, {file_name(KEY_A): make_csv_text([boat()])})
    os.utime(f"{lake.bronze}/{file_name(KEY_A)}", (1e9, 1e9))
    start_stream()
    silver_df = spark.read.parquet(lake.silver).select("file_ts", "row_no")
    assert_rows_equal(silver_df, [(KEY_A, 0), (KEY_C, 0), (KEY_C, 1)])
    assert_rows_equal(
        spark.read.parquet(StatePaths(lake.state).strays), [("notes.csv",)]
    )


def test_processes_backlog_in_bounded_batches_including_hidden_and_empty_files(
    spark, lake
):
    csv_text = make_csv_text([boat()])
    names = [f"{folder}/{file_name(KEY_A)}" for folder in ("a", "b%20", "c", "_x")]
    write_files(lake.bronze, {**dict.fromkeys(names, csv_text), "empty.csv": ""})
    paths = (lake.bronze, lake.silver, lake.state)
    query = layers.stream_to_silver(
        spark, *paths, batch_bytes=2 * len(csv_text.encode())
    )
    assert [batch.batchId for batch in query.recentProgress] == [0, 1]
    layers.stream_to_silver(spark, *paths)
    assert_rows_equal(
        spark.read.parquet(lake.silver).select("source_file"),
        [(name,) for name in names],
    )
    assert_rows_equal(
        spark.read.parquet(StatePaths(lake.state).strays), [("empty.csv",)]
    )
