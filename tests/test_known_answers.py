"""Check each query's edge cases against hand-computed results. All test data is synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    HEADER_ROW,
    KEY_A,
    KEY_B,
    KEY_C,
    boat,
    bronze_rows,
    file_name,
    sheet,
    sheet_rows,
    make_silver_rows,
    write_dataset,
)
from tests.compare import assert_rows_equal
from wakeline.queries.catalog import all_queries

A, B, C = map(file_name, (KEY_A, KEY_B, KEY_C))
NM_PER_DEGREE = 3440.065 * math.pi / 180


def at(hour):
    return datetime(2024, 11, 10) + timedelta(hours=hour)


def key(hour):
    return f"{at(hour):%Y%m%d_%H%M%S}"


def silver(columns, *rows):
    """Build silver rows from tuples of sail, hour and the values of ``columns``."""
    records = (
        dict(zip(columns.split(), rest), sail=sail, at=at(hour))
        for sail, hour, *rest in rows
    )
    return make_silver_rows(records)


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a factory that writes input tables and returns a query assertion helper.

    The helper compares a query's result with the expected rows, optionally on selected columns.
    """

    def make_checker(silver_reports=(), **tables):
        data_dir = write_dataset(tmp_path, silver_reports=silver_reports, **tables)

        def check(query_name, expected, columns=None):
            result_df = all_queries()[query_name](spark, data_dir)
            assert_rows_equal(
                (
                    result_df.select(columns.split())
                    if columns
                    else result_df.drop("race_id")
                ),
                expected,
            )

        return check

    return make_checker


def test_download_queues(ask):
    old_file, new_file = (file_name(key, "xlsx") for key in (KEY_A, KEY_B))
    urls = f"w/done\r\n \n w/{new_file}\rw/{old_file}\n w/{new_file}\nDONE"
    check = ask(
        url_queues=[{"feed_id": 1, "urls": urls}, {"feed_id": 2, "urls": "w/done"}],
        staged_files=[
            {"source_file": name, "content": b""}
            for name in ("done", f"resent/{old_file}")
        ],
    )
    check(
        "pending_downloads",
        [
            (1, f" w/{new_file}", 1, new_file, KEY_B),
            (1, f"w/{old_file}", 2, old_file, KEY_A),
            (1, "DONE", 4, "DONE", None),
        ],
    )
    check("next_download_batch", [(1, f" w/{new_file}", new_file, 2)])


def test_missing_snapshots(ask):
    feed = {
        "feed_id": 1,
        "url_template": f"w/{file_name('{}', 'xlsx')}",
        "step_hours": 4,
    }
    check = ask(
        silver("", ("A", 12)),
        feeds=[{**feed, "start_key": key(0), "end_key": key(23)}],
        staged_files=[
            {"source_file": file_name(key(n), "xlsx", feed)}
            for n, feed in ((0, "gale"), (4, "x/gale"))
        ],
    )
    check(
        "missing_snapshots",
        [(1, key(4), key(8), 2, False), (1, key(16), key(20), 2, True)],
    )


def test_sheet_queries(ask):
    keys = ("20241115_100000", "20241115_100001", "20241116_020000")
    standard_file, finishers_file, narrow_file = (
        file_name(key, "xlsx") for key in keys
    )
    retired = boat(2, rank_text=" RET\n")
    winner = [
        "1\nARV",
        "POR POR 9",
        "Bo Lind",
        "15/11/2024 08:00:07 FR",
    ]
    check = ask(
        sheet_rows=[
            *sheet_rows(standard_file, sheet([boat(1), retired])),
            *sheet_rows(
                finishers_file,
                sheet([boat(1), retired, boat(3, rank_text="ret")], [winner]),
            ),
            *sheet_rows(
                narrow_file,
                [[], [], [], [None, " Pl\r\nace "], [], [None, *boat()[:5]]],
            ),
            *sheet_rows("stub.xlsx", [[], [], [*HEADER_ROW, "more"]]),
        ]
    )
    check(
        "sheet_layouts",
        [
            (standard_file, False, 3, 10, 20, "ok"),
            (finishers_file, True, 6, 14, 20, "ok"),
            (narrow_file, False, 3, 5, 5, "narrow"),
            ("stub.xlsx", False, 3, 2, 21, "no_header"),
        ],
    )
    check(
        "sheet_row_accounting",
        [
            (standard_file, 11, 0, 3, 2, 4, 1, 1, 0),
            (finishers_file, 15, 0, 6, 2, 4, 1, 2, 0),
            (narrow_file, 6, 0, 3, 2, 1, 0, 0, 1),
            ("stub.xlsx", 3, 3, 0, 0, 0, 0, 0, 0),
        ],
    )
    headers = [(1, "Place"), (7, "Depuis 30 minutes"), (20, "Retard")]
    check(
        "header_variants",
        [
            (1, "Pl ace", 1, narrow_file),
            *((*header, 2, standard_file) for header in headers),
        ],
    )
    check(
        "finishers_results",
        [("POR 9", 1, "Bo Lind", datetime(2024, 11, 15, 8, 0, 7), 1)],
    )
    check("boat_status_log", [("POR 2", "RET", keys[0], keys[1], 2)])
    report_time = datetime(2024, 11, 15, 14, 30)
    check(
        "racing_positions_since",
        [
            (keys[1], 0, "1", "POR 1", report_time, 12.5),
            (keys[1], 1, "ret", "POR 3", report_time, 12.5),
        ],
        "file_ts row_no rank_text sail report_time speed_30min",
    )


def test_parse_failure_profile(spark, tmp_path):
    boats = [
        boat(dtf="1,5 nm", time_text="24:00"),
        boat(dtf="-", latitude="?"),
        boat(dtf=None),
    ]
    data_dir = write_dataset(tmp_path, bronze_rows=bronze_rows(A, boats))
    assert_rows_equal(
        all_queries()["parse_failure_profile"](spark, data_dir).filter(
            "missing + failed + altered > 0"
        ),
        [
            (1, "dtf", 3, 1, 1, 1),
            (1, "time_text", 3, 0, 1, 0),
            (1, "latitude", 3, 0, 1, 0),
        ],
    )


def test_report_times_at_dst_transitions_and_around_midnight(ask):
    cases = [
        ("20241027_060000", "2024-10-27 02:30", 0, "2024-10-27 00:30"),
        ("20250330_060000", "2025-03-30 02:30", 0, "2025-03-30 01:30"),
        ("20241111_020000", "2024-11-11 23:30", -1, "2024-11-10 22:30"),
        ("20241111_230000", "2024-11-11 00:15", 1, "2024-11-11 23:15"),
        ("20241111_020000", "2024-11-11 14:00", 0, "2024-11-11 13:00"),
    ]
    rows = (
        {"sail": "A", "at": datetime.fromisoformat(local_time), "file_ts": key}
        for key, local_time, *_ in cases
    )
    expected = [
        (n, shift, datetime.fromisoformat(utc))
        for n, (*_, shift, utc) in enumerate(cases)
    ]
    ask(make_silver_rows(rows))(
        "report_times_utc", expected, "row_no day_shift utc_time"
    )


def test_audit_tolerances(ask):
    rows = silver(
        "rank_text dtf dtl speed_30min distance_30min",
        ("A", 0, "2", 100, 0.25, 10, 5.125),
        ("B", 0, "9", 120, 20.5, 10, 5.25),
        ("C", 0, "10", 110, 10, None, 9),
        ("D", 0, "x", 105, math.nan, 10, 5),
    )
    expected = [
        (1, "dtl", 20.5, 20.0),
        (1, "distance_30min", 5.25, 5.0),
        (2, "rank", 110.0, 120.0),
    ]
    ask(rows)(
        "audit_published_figures", expected, "row_no check_name published expected"
    )


def test_legs_and_crossings_at_equator_and_antimeridian(ask):
    southbound = [("A", 0, 1, 0), ("A", 4, 0, 0), ("A", 8, -1, 0), ("A", 9, -1, 0)]
    check = ask(
        silver("latitude longitude", *southbound, ("B", 0, 0, 179), ("B", 8, 0, -177))
    )
    check(
        "track_legs",
        [
            ("A", at(4), at(0), NM_PER_DEGREE, NM_PER_DEGREE / 4, 180.0, NM_PER_DEGREE),
            (
                "A",
                at(8),
                at(4),
                NM_PER_DEGREE,
                NM_PER_DEGREE / 4,
                180.0,
                2 * NM_PER_DEGREE,
            ),
            ("A", at(9), at(8), 0.0, 0.0, None, 2 * NM_PER_DEGREE),
            (
                "B",
                at(8),
                at(0),
                4 * NM_PER_DEGREE,
                NM_PER_DEGREE / 2,
                90.0,
                4 * NM_PER_DEGREE,
            ),
        ],
    )
    check(
        "line_crossings",
        [
            ("A", at(4), "equator", at(8), "south", 0.0),
            ("B", at(0), "antimeridian", at(8), "east", 2.0),
        ],
    )


def test_spike_detection_requires_consistent_adjacent_positions(ask):
    flipped = [("A", 0, 10, 0), ("A", 4, -10, 0), ("A", 8, 10, 0)]
    check = ask(
        silver(
            "latitude longitude",
            *flipped,
            ("B", 0, 0, 0),
            ("B", 4, 20, 0),
            ("B", 8, 40, 0),
        )
    )
    check(
        "position_spikes",
        [("A", at(4), -10.0, 0.0, 5 * NM_PER_DEGREE, 5 * NM_PER_DEGREE)],
    )
    latitudes = [
        ("A", 10.0),
        ("A", None),
        ("A", 10.0),
        ("B", 0.0),
        ("B", 20.0),
        ("B", 40.0),
    ]
    check("silver_to_gold", latitudes, "sail latitude")


def test_resampling_interpolates_only_gaps_up_to_twelve_hours(ask):
    check = ask(
        silver(
            "latitude longitude",
            ("A", 0, 0, 174),
            ("A", 12, 6, -174),
            ("A", 25, 0, 180),
        )
    )
    resampled = [
        ("A", at(n), n / 2, 174.0 + n - 360 * (n >= 6), 0 < n < 12) for n in range(13)
    ]
    check("resample_tracks", [*resampled, ("A", at(25), 0.0, -180.0, False)])


def test_daily_race_stats(ask):
    boats = [
        boat(1),
        boat(1, speed_30min="7.5", latitude=None, dtf="9"),
        boat(2, time_text="?"),
    ]
    rows = (
        bronze_rows(A, boats)
        + bronze_rows(C, [boat(speed_30min=None)])
        + bronze_rows("x", boats)
    )
    ask(bronze_rows=rows)(
        "stream_daily_race_stats",
        [
            (date(2024, 11, 10), 2, 1, 10.0, 12.5, 9.0),
            (date(2024, 11, 11), 1, 0, None, None, 24100.5),
        ],
    )


def test_files_are_classified_by_watermark_and_arrival_hour(ask):
    arrivals = {
        B: at(14.9),
        A: at(14.99),
        f"resent/{B}": at(15),
        C: at(27),
        "notes.csv": at(30),
    }
    rows = [
        row
        for name, time in arrivals.items()
        for row in bronze_rows(name, [boat()] * 2, modified_at=time)
    ]
    watermarks = [
        {"race_id": race, "mark": mark}
        for race, mark in ((1, f"{KEY_B}\n"), (1, "_"), (2, ""))
    ]
    check = ask(bronze_rows=rows, waterlines=watermarks)
    dispositions = ("old", "old", "old", "new", "stray")
    check(
        "classify_bronze_files",
        list(zip(arrivals, dispositions)),
        "source_file disposition",
    )
    check(
        "advance_waterlines", [(KEY_B, KEY_C, 1, 2), (*["00000000_000000"] * 2, 0, 0)]
    )
    check("late_files", [(f"resent/{B}", KEY_B, at(15), KEY_B, 2)])
    check("resent_snapshots", [(KEY_B, B, f"resent/{B}", 2, True)])


def test_bronze_silver_reconciliation(ask):
    loaded = {"twice": (0, 0, 1), "half": (0,), "whole": (0, 1), "gone": (0,)}
    values = (7.0, math.nan, math.nan, None)
    records = [
        ("", 0, name, n, *values) for name, row_nos in loaded.items() for n in row_nos
    ]
    cells = [[*[None] * 18, dtf, None] for dtf in ("7", "8")]
    rows = [
        row
        for name in ("twice", "half", "whole", "new")
        for row in bronze_rows(name, cells)
    ]
    silver_rows = silver(
        "source_file row_no dtf latitude longitude report_time", *records
    )
    check = ask(silver_rows, bronze_rows=rows)
    check(
        "reconcile_bronze_silver",
        [
            ("twice", 2, 3, 1, 0, 0, "repeated"),
            ("half", 2, 1, 0, 1, 0, "mismatch"),
            ("whole", 2, 2, 0, 0, 0, "complete"),
            ("gone", 0, 1, 0, 0, 1, "no_source"),
            ("new", 2, 0, 0, 2, 0, "not_loaded"),
        ],
    )
    check("corrected_values", [("twice", "dtf", 1, 1), ("whole", "dtf", 1, 1)])


def test_detects_stale_report_repeated_across_midnight(ask):
    reports = [
        ("A", 22, at(21.5), 1, 1),
        ("A", 26, at(45.5), 1, 1),
        ("A", 30, at(29.5), 1, 1),
    ]
    check = ask(silver("report_time latitude longitude", *reports))
    check("frozen_reports", [("A", key(22), key(26), 2, key(30))])


def test_single_boat_history_and_aggregates(ask):
    check = ask(
        silver(
            "sailor speed_30min distance_last_report dtf",
            ("A", 0, "", 1.5, 1, 100),
            ("A", 4, "Bo", math.inf, 2, 90),
            ("A", 8, "Al", 0.5, None, None),
            ("A", 24, "Bo", 2, 3, 95),
            ("A", 72, "Al", 1, 4, None),
        )
    )
    intervals = [
        ("Bo", 4, key(8)),
        ("Al", 8, key(24)),
        ("Bo", 24, key(72)),
        ("Al", 72, None),
    ]
    versions = [
        ("A", n, name, "", key(hour), end, 1)
        for n, (name, hour, end) in enumerate(intervals, 1)
    ]
    check("boat_name_history", versions)
    check("boat_summary", [("A", "Al", 5, key(0), key(72), 1.25, 2.0, 10.0, 95.0)])
    check(
        "daily_boat_progress",
        [
            ("A", date(2024, 11, 10), 3, 1.0, 90.0, None),
            ("A", date(2024, 11, 11), 1, 2.0, 95.0, -5.0),
            ("A", date(2024, 11, 13), 1, 1.0, None, None),
        ],
    )
    # The 24-hour window has an exclusive lower bound, so hour 24 excludes the hour 0 report.
    windows = [(0, 1, 1.5), (4, 1, 1.5), (8, 2, 1.0), (24, 2, 1.25), (72, 1, 1.0)]
    check(
        "rolling_speed",
        [(key(hour), *rest) for hour, *rest in windows],
        "file_ts samples mean_speed",
    )
    check("stall_episodes", [("A", key(0), key(8), 2, 1.0, key(24))])


def test_best_24h_runs(ask):
    runs = [
        ("A", 0, 1080.5),
        ("A", 4, 300),
        ("B", 0, 1080),
        ("C", 0, 300),
        ("C", 8, 300),
        ("D", 4, 300),
    ]
    expected = [
        (1, "B", key(0), 1080.0),
        (2, "C", key(0), 300.0),
        (3, "A", key(4), 300.0),
    ]
    ask(silver("distance_24h", *runs))("best_24h_runs", expected)


def test_nation_rollup_and_sea_area_grid(ask):
    check = ask(
        silver(
            "nation_code sailor speed_24h latitude longitude heading_30min",
            ("A", 0, "POR", "Al", 10, -0.1, 0, 350),
            ("A", 4, "POR", "Al", 20, -5, 4.9, 10),
            ("B", 0, None, "", None, 0, 5, 90),
            ("B", 4, None, "", 3, 0, 5, 270),
        )
    )
    nations = [("POR", 2, 1, 1, 15.0), (None, 2, 1, 0, 3.0)]
    subtotals = [
        (grain, *row) for grain in ("nation_race", "nation") for row in nations
    ]
    check("nation_rollup", [*subtotals, ("total", None, 4, 2, 1, 11.0)])
    check("sea_area_grid", [(-5, 0, 2, 1, None, 0.0), (0, 5, 2, 1, None, None)])


def test_identity_resolution_links_sails_transitively_by_sailor(ask):
    entries = [
        (1, "Al Roy"),
        (2, "Al Roy"),
        (2, "Bo Lind"),
        (3, "Bo Lind"),
        (4, None),
        (5, None),
    ]
    rows = bronze_rows(A, [boat(number, skipper_boat=name) for number, name in entries])
    linked = [
        ("POR 1", 1, "POR 2", 3),
        ("POR 2", 2, "POR 2", 3),
        ("POR 3", 1, "POR 2", 3),
    ]
    singletons = [(f"POR {number}", 1, f"POR {number}", 1) for number in (4, 5)]
    ask(bronze_rows=rows)("resolve_boat_identities", linked + singletons)


def test_standings_with_tied_distances(ask):
    check = ask(
        silver(
            "dtf",
            ("A", 0, 90),
            ("B", 0, 90),
            ("C", 0, 99),
            ("A", 4, 90),
            ("B", 4, 70),
            ("C", 4, 60),
        )
    )
    check(
        "race_standings",
        [
            (key(0), "A", 90.0, 1, 3, 0.0, None, None),
            (key(0), "B", 90.0, 1, 3, 0.0, None, None),
            (key(0), "C", 99.0, 3, 3, 9.0, 9.0, None),
            (key(4), "A", 90.0, 3, 3, 30.0, 20.0, -2),
            (key(4), "B", 70.0, 2, 3, 10.0, 10.0, -1),
            (key(4), "C", 60.0, 1, 3, 0.0, None, 2),
        ],
    )
    check(
        "lead_spells",
        [(1, "A", key(0), key(0), 1, 0.0), (2, "C", key(4), key(4), 1, 10.0)],
    )
    check("overtakes", [("A", 0, 1), ("B", 0, 1), ("C", 2, 0)])
    time_gaps = [
        ("A", "A", 0.0),
        ("B", "A", 0.0),
        ("C", "A", 0.0),
        ("A", "A", 4.0),
        ("B", "C", 0.0),
        ("C", "C", 0.0),
    ]
    check("time_behind_leader", time_gaps, "sail first_sail hours_behind")


def test_rivals_and_packs_across_antimeridian(ask):
    fleet = [
        ("A", 0, 0, 179.875),
        ("B", 0, 0, -180),
        ("C", 0, 0, -179.875),
        ("D", 0, 0, -179.625),
    ]
    check = ask(silver("latitude longitude", *fleet, ("E", 4, 0, 0)))
    spacing_nm = NM_PER_DEGREE / 8
    rivals = [
        ("A", "B", spacing_nm),
        ("B", "A", spacing_nm),
        ("C", "B", spacing_nm),
        ("D", "C", 2 * spacing_nm),
        ("E", None, None),
    ]
    check("nearest_rival", rivals, "sail rival_sail distance_nm")
    packs = [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1), ("E", "E", 1)]
    check("boat_packs", packs, "sail pack_sail pack_size")
