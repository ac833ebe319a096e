"""Silver and gold loads: increments, replays, crashes and backfills. Corrupt files are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import (
    KEY_A,
    KEY_B,
    KEY_C,
    SimulatedCrash,
    boat,
    bronze_rows,
    make_csv_text,
    file_name,
    read_files_recursively,
    fail_on_open,
    make_df,
    sheet,
    make_silver_rows,
    stop,
    make_workbook,
    write_files,
)
from tests.compare import assert_rows_equal, to_tuples
from wakeline.operators.races import races_by_feed
from wakeline.operators.waterlines import current_watermarks
from wakeline.plans import lake as whole_run
from wakeline.plans import load, upkeep
from wakeline.plans.gold import DailySummary, LatestPositions
from wakeline.plans.load import LoadOptions
from wakeline.plans.state import StatePaths
from wakeline.runtime import settings
from wakeline.sources import bronze as bronze_storage
from wakeline.sources import silver as silver_storage
from wakeline.sources.bronze import read_bronze
from wakeline.sources.silver import SilverTable
from wakeline.sources.waterline_log import read_watermark_log
from wakeline.sources.web import RecordedSite
from wakeline.streaming.live import LiveLeaderboard

A, B, C = map(file_name, (KEY_A, KEY_B, KEY_C))


def write_bronze_csv(lake, name, *sails, **cells):
    write_files(
        lake.bronze, {name: make_csv_text([boat(number, **cells) for number in sails])}
    )


def run(spark, lake, waterline=None, **options):
    paths = (lake.bronze, lake.silver, lake.state)
    files_df = load.incremental_load(spark, *paths, waterline, LoadOptions(**options))
    return sorted(row.source_file for row in files_df.collect())


def stored(spark, silver_path, settled=True):
    """Return sail numbers per file in row order. If settled, assert a raw Parquet read matches."""
    df = SilverTable(spark, silver_path).read().select("source_file", "row_no", "sail")
    if settled:
        assert_rows_equal(
            spark.read.parquet(silver_path).select(df.columns), to_tuples(df)
        )
    sails_by_file = {}
    for name, _, sail in sorted(to_tuples(df)):
        sails_by_file.setdefault(name, []).append(int(sail.split()[1]))
    return sails_by_file


def get_high_water_marks(spark, lake):
    return dict(
        to_tuples(
            current_watermarks(
                read_watermark_log(spark, StatePaths(lake.state).waterlines)
            )
        )
    )


def test_hourly_incremental_loads(spark, lake):
    write_bronze_csv(lake, A, 2, 1)
    assert run(spark, lake) == [A]
    assert list(Path(lake.silver).glob("report_time=2024-11-10 14%3A30%3A00/*.parquet"))

    write_bronze_csv(lake, C, 3)
    write_bronze_csv(lake, "notes.csv", 9)
    assert run(spark, lake) == [C]
    assert get_high_water_marks(spark, lake) == {0: KEY_C}
    assert_rows_equal(
        spark.read.parquet(StatePaths(lake.state).strays), [("notes.csv",)]
    )

    write_bronze_csv(lake, B, 4)
    before = read_files_recursively(lake.root)
    assert run(spark, lake) == []
    assert read_files_recursively(lake.root) == before

    assert run(spark, lake, waterline=KEY_A) == [B, C]
    assert stored(spark, lake.silver) == {A: [2, 1], B: [4], C: [3]}
    assert spark.read.parquet(StatePaths(lake.state).waterlines).count() == 2


def test_files_below_watermark_are_not_opened(spark, lake, monkeypatch):
    write_bronze_csv(lake, A, *range(50))
    write_bronze_csv(lake, C, 1)
    monkeypatch.setattr(bronze_storage, "PART_BYTES", 200)
    fail_on_open(monkeypatch, A)
    assert run(spark, lake, waterline=KEY_B) == [C]
    with pytest.raises(Exception, match="was opened"):
        run(spark, lake, waterline="00000000_000000")


def test_preserves_names_of_externally_written_files(spark, lake):
    names = [f"_x/{A}", f"a%20b_{A}", f"a b_{A}", f".{A}"]
    for number, name in enumerate(names):
        write_bronze_csv(lake, name, number)
    write_files(lake.bronze, {"notes.csv": "", f".{B}.crc": b"crc"})
    assert run(spark, lake) == sorted(names)
    assert stored(spark, lake.silver) == {
        name: [number] for number, name in enumerate(names)
    }
    assert_rows_equal(
        spark.read.parquet(StatePaths(lake.state).strays), [("notes.csv",)]
    )


def test_tracks_watermark_per_race(spark, lake):
    templates = {1: file_name("{}", "xlsx"), 2: file_name("{}", "xlsx", "calm")}
    feeds_df = make_df(
        spark,
        "feeds",
        [{"race_id": n, "url_template": t} for n, t in templates.items()],
    )
    write_bronze_csv(lake, C, 1)
    run(spark, lake, races=races_by_feed(feeds_df))
    other_race_file = file_name(KEY_A, feed="resent/calm")
    write_bronze_csv(lake, A, 1)
    write_bronze_csv(lake, other_race_file, 1)
    assert run(spark, lake, races=races_by_feed(feeds_df)) == [other_race_file]
    assert get_high_water_marks(spark, lake) == {1: KEY_C, 2: KEY_A}


@pytest.mark.parametrize(
    ("module", "step"), [(silver_storage, "write_silver"), (load, "store_waterlines")]
)
def test_restart_loads_each_row_exactly_once(spark, lake, monkeypatch, module, step):
    write_bronze_csv(lake, A, 1)
    write_bronze_csv(lake, B, 1, 2, 3)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(module, step, stop)
        run(spark, lake)
    assert get_high_water_marks(spark, lake) == {}

    # The corrected file has fewer rows, and none of them belong to the old partition.
    write_bronze_csv(lake, B, 5, time_text="15:00 FR")
    assert run(spark, lake) == [A, B]
    assert stored(spark, lake.silver) == {A: [1], B: [5]}
    assert get_high_water_marks(spark, lake) == {0: KEY_B}


@pytest.mark.parametrize(
    ("owner", "step", "visible"),
    [
        (silver_storage, "write_silver", 1),
        (silver_storage, "make_folder", 1),
        (silver_storage, "rewrite_without", 2),
        (SilverTable, "_enter", 2),
    ],
    ids=["data", "commit", "rewrite", "ledger"],
)
def test_interrupted_backfill_exposes_exactly_one_file_version(
    spark, lake, monkeypatch, owner, step, visible
):
    write_bronze_csv(lake, A, 1)
    run(spark, lake)
    write_bronze_csv(lake, A, 2)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, stop)
        load.backfill_silver(spark, lake.bronze, lake.silver, lake.state)
    assert stored(spark, lake.silver, settled=False) == {A: [visible]}
    leaderboard = LiveLeaderboard(spark, lake.gold)
    leaderboard.follow(SilverTable(spark, lake.silver).stream())
    assert_rows_equal(leaderboard.read().select("sail"), [(f"POR {visible}",)])

    load.backfill_silver(spark, lake.bronze, lake.silver, lake.state)
    assert stored(spark, lake.silver) == {A: [2]}


def test_ignores_uncommitted_task_output_from_killed_load(spark, lake):
    stale_df = make_df(
        spark, "silver_reports", [{"source_file": A, "row_no": 0, "sail": "POR 9"}]
    )
    task_output_path = f"{lake.silver}/_temporary/0/task_202411100000_0001_m_000000"
    silver_storage.write_silver(stale_df, task_output_path)
    write_bronze_csv(lake, A, 1)
    run(spark, lake)
    assert stored(spark, lake.silver) == {A: [1]}


@pytest.mark.parametrize("damage", ["bytes", "columns"])
def test_corrupt_state_raises_instead_of_running_initial_load(spark, lake, damage):
    log_path = StatePaths(lake.state).waterlines
    if damage == "bytes":
        write_files(log_path, {"part-0.parquet": b"not Parquet at all"})
    else:
        spark.range(1).write.parquet(log_path)
    write_bronze_csv(lake, A, 1)
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": True}):
        with pytest.raises(Exception, match="waterlines"):
            run(spark, lake)
    assert not Path(lake.silver).exists()


def test_rejects_malformed_watermark_argument(spark, lake):
    with pytest.raises(ValueError, match="yyyyMMdd_HHmmss"):
        run(spark, lake, waterline="")


def test_backfill_merges_late_and_corrected_files_once(spark, lake, monkeypatch):
    def backfill():
        files_df = load.backfill_silver(spark, lake.bronze, lake.silver, lake.state)
        return files_df.select("source_file", "origin", "differs")

    late_file = f"resent/{A}"
    write_bronze_csv(lake, A, 1, 2, 3)
    write_bronze_csv(lake, B, 1)
    run(spark, lake)
    write_bronze_csv(lake, A, 7)
    write_bronze_csv(lake, late_file, 8)
    write_bronze_csv(lake, C, 9)

    assert_rows_equal(
        backfill(),
        [(A, "replaced", True), (B, "replaced", False), (late_file, "added", True)],
    )
    assert stored(spark, lake.silver) == {A: [7], B: [1], late_file: [8]}
    assert get_high_water_marks(spark, lake) == {0: KEY_B}

    # Rerunning the backfill must not parse any rows or scan silver.
    before = read_files_recursively(lake.root)
    monkeypatch.setattr(load, "to_silver", stop)
    monkeypatch.setattr(silver_storage, "read_partitioned", stop)
    assert backfill().filter("differs").isEmpty()
    assert read_files_recursively(lake.root) == before


def test_backfill_reparses_files_when_name_lookup_changes(spark, lake):
    write_bronze_csv(lake, A, 1, skipper_boat="Ida van Dorn Kite")
    run(spark, lake)
    options = LoadOptions(
        long_names=make_df(spark, "long_names", [{"sailor": "Ida van Dorn"}])
    )
    load.backfill_silver(spark, lake.bronze, lake.silver, lake.state, options)
    assert_rows_equal(
        spark.read.parquet(lake.silver).select("sailor"), [("Ida van Dorn",)]
    )


@pytest.mark.parametrize("part_bytes", [7, 9000, bronze_storage.PART_BYTES])
def test_reads_same_records_for_any_split_size(spark, lake, monkeypatch, part_bytes):
    monkeypatch.setattr(bronze_storage, "PART_BYTES", part_bytes)
    rows_by_file = {A: [boat(number) for number in range(400)], B: [boat(1), boat(2)]}
    for name, rows in rows_by_file.items():
        write_files(lake.bronze, {name: "\n" + make_csv_text(rows, "\r\n\r\n")})
    write_files(
        lake.bronze, {"mark": "\ufeff\nrank,x\n1,a\n", "return": "rank,x\n1,a\n\r"}
    )
    rows_by_file |= {
        "mark": [["rank", "x"], ["1", "a"]],
        "return": [["1", "a"], ["\r"]],
    }
    assert_rows_equal(
        read_bronze(spark, lake.bronze),
        [
            (name, row_no, *cells, *[None] * (20 - len(cells)))
            for name, rows in rows_by_file.items()
            for row_no, cells in enumerate(rows)
        ],
    )


def test_unclosed_quote_affects_only_its_own_line(spark, lake):
    write_files(lake.bronze, {A: 'rank\n1,"open\n2,whole\n'})
    assert sorted(
        row.rank_text for row in read_bronze(spark, lake.bronze).collect()
    ) == ["1", "2"]


def test_incremental_load_continues_after_compaction(spark, lake, tmp_path):
    write_bronze_csv(lake, A, 1, 2)
    write_bronze_csv(lake, B, 3)
    run(spark, lake)
    before = read_files_recursively(lake.silver)
    silver_df = SilverTable(spark, lake.silver).read()
    target = str(tmp_path / "compacted")

    assert (
        to_tuples(
            upkeep.compact_silver(silver_df.union(silver_df), target).select("copies")
        )
        == [(2,)] * 3
    )
    with pytest.raises(Exception, match="already exists"):
        upkeep.compact_silver(silver_df, lake.silver)
    assert read_files_recursively(lake.silver) == before

    write_bronze_csv(lake, B, 4)
    load.incremental_load(spark, lake.bronze, target, lake.state, KEY_A)
    assert stored(spark, target) == {A: [1, 2], B: [4]}
    assert [path.name for path in Path(target).glob("report_*")] == [
        "report_month=2024-11"
    ]


def test_each_row_is_either_quarantined_or_passed(spark, lake):
    invalid_row = boat(2, latitude="91°0N", time_text=None)
    boats = [boat(1), boat(1, speed_24h="46 kts"), invalid_row, boat(3)]
    upkeep.quarantine_bad_reports(
        make_df(spark, "bronze_rows", bronze_rows(A, boats)), lake.root
    )
    assert_rows_equal(
        spark.read.parquet(lake.root).select(
            "row_no", "verdict", "reasons", "speed_24h"
        ),
        [
            (0, "passed", "", "11.5 kts"),
            (1, "quarantined", "speed,repeat", "46 kts"),
            (2, "quarantined", "time,position", "11.5 kts"),
            (3, "passed", "", "11.5 kts"),
        ],
    )


def test_load_refreshes_gold_and_writes_only_affected_rows(spark, lake):
    write_bronze_csv(lake, A, 1, 2, dtf="900 nm")
    run(spark, lake)
    write_bronze_csv(lake, C, 2, 3, dtf="700 nm")
    for _ in range(2):
        run(spark, lake, waterline=KEY_B, gold=lake.gold)
        positions_df = LatestPositions(spark, lake.gold).read().select("sail", "dtf")
        assert_rows_equal(
            positions_df, [("POR 1", 900.0), ("POR 2", 700.0), ("POR 3", 700.0)]
        )
        daily_df = (
            DailySummary(spark, lake.gold)
            .read()
            .select("race_day", "reports", "least_dtf")
        )
        assert_rows_equal(daily_df, [("20241110", 2, 900.0), ("20241111", 2, 700.0)])
    latest_revision_dir = max(Path(lake.gold, "daily_summary").glob("shelf-*/*"))
    assert_rows_equal(
        spark.read.parquet(str(latest_revision_dir)).select("race_day"), [("20241111",)]
    )


def test_summary_drops_days_with_no_remaining_reports(spark, lake):
    report = {"at": datetime(2024, 11, 10), "sail": "A"}
    original_df, corrected_df = (
        make_df(
            spark, "silver_reports", make_silver_rows([{**report, "race_id": race_id}])
        )
        for race_id in (1, 2)
    )
    summary = DailySummary(spark, lake.gold)
    summary.start_from(original_df)
    refreshed_df = summary.refresh(
        original_df, corrected_df.select("source_file"), corrected_df
    )
    assert_rows_equal(
        refreshed_df.select("race_id", "reports", "refreshed"), [(2, 1, True)]
    )


def test_pipeline_resumes_after_crash_and_is_idempotent(spark, lake, monkeypatch):
    url = f"https://gale.example/{file_name('{}', 'xlsx')}"
    feed = {
        "feed_id": 1,
        "race_id": 5,
        "url_template": url,
        "start_key": KEY_A,
        "end_key": KEY_B,
    }
    bodies = {KEY_A: make_workbook(sheet([boat(2), boat(1)])), KEY_B: b"<html>"}
    responses = [
        dict(url=url.format(k), attempt=2, status=200, body=b)
        for k, b in bodies.items()
    ]
    site = RecordedSite(make_df(spark, "site_responses", responses))
    inputs = (make_df(spark, "feeds", [feed]), lake.root, site)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(whole_run, "incremental_load", stop)
        whole_run.site_to_silver(*inputs)
    whole_run.site_to_silver(*inputs)
    assert stored(spark, lake.silver) == {A: [2, 1]}
    assert get_high_water_marks(spark, lake) == {5: KEY_A}
    assert spark.read.parquet(StatePaths(lake.state).rejects).count() == 1

    before = read_files_recursively(lake.root)
    whole_run.site_to_silver(*inputs)
    assert read_files_recursively(lake.root) == before
