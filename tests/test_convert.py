"""Test workbook-to-bronze conversion. The corrupt workbooks are synthetic."""

import csv
import os
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    FOOTER_ROWS,
    make_zip_archive,
    boat,
    make_csv_text,
    read_files_recursively,
    fail_on_open,
    make_df,
    sheet,
    sheet_rows,
    make_workbook,
    make_workbook_from_xml,
    write_dataset,
    write_files,
)
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql, to_tuples
from wakeline.operators import workbooks as workbook_parts
from wakeline.operators.layout import SheetFormat
from wakeline.plans import convert
from wakeline.plans.state import StatePaths
from wakeline.queries import downloads, sheets, workbooks
from wakeline.queries.shared_sql import BRONZE_LIST, VALUE_LIST, parse_bronze_sql
from wakeline.schemas import BRONZE_COLUMNS
from wakeline.sources.bronze import read_bronze
from wakeline.sources.tables import table_path
from wakeline.sources.xlsx import read_first_sheet


def make_ranked_boats(*ranks):
    return [boat(number, rank_text=rank) for number, rank in enumerate(ranks)]


FINISHER_ROW = ["1\nARV", "POR POR 9", "Bo Lind Kite", "10/11/2024 08:00:00 FR"]
FINISHERS_ONLY_GRID = [
    [],
    [],
    [],
    [None, "Arrival date"],
    [],
    [None, *FINISHER_ROW],
    *FOOTER_ROWS,
]
QUOTED_BOAT_ROW = boat(skipper_boat='A "Q" B, C\\ é海')

# Each case pairs an input sheet with its expected bronze rows.
ACCEPTED_CASES = {
    "racing": (
        sheet(make_ranked_boats("1", "2", "RET", "DNF")),
        make_ranked_boats("1", "2"),
    ),
    "finishers": (
        sheet(make_ranked_boats("2", "ARV"), [FINISHER_ROW]),
        make_ranked_boats("2"),
    ),
    "only finishers": (
        FINISHERS_ONLY_GRID,
        [["1 ARV", *FINISHER_ROW[1:], *[None] * 16]],
    ),
    "no boats": (sheet([]), []),
    "resent/odd ranks": (
        sheet(make_ranked_boats(None, "ret", " RET ")),
        make_ranked_boats(None, "ret"),
    ),
    "narrow": ([row[:19] for row in sheet([boat()])], [boat(dtf=None, dtl=None)]),
    "quoted": (
        sheet([QUOTED_BOAT_ROW, [None] * 20, QUOTED_BOAT_ROW]),
        [QUOTED_BOAT_ROW, [None] * 20, QUOTED_BOAT_ROW],
    ),
}
REJECTED_GRIDS = {
    "wide": sheet([[*boat(), "extra"]]),
    "no_header": [[None, "Gale Cup"]],
}
GRIDS = {**{name: grid for name, (grid, _) in ACCEPTED_CASES.items()}, **REJECTED_GRIDS}
CORRUPT_WORKBOOKS = {
    "empty": b"",
    "page": b"<html>",
    "cut": make_workbook([])[:-9],
    "zip": make_zip_archive({"a": ""}),
}

STAGED_FILES = {
    **{f"{name}.xlsx": make_workbook(grid) for name, grid in GRIDS.items()},
    **{f"{name}.xlsx": content for name, content in CORRUPT_WORKBOOKS.items()},
    "other.XLSX": make_workbook(sheet([boat()])),
}
SHEET_REJECTS = [(f"{verdict}.xlsx", verdict) for verdict in REJECTED_GRIDS]
CORRUPT_REJECTS = [(f"{name}.xlsx", "corrupt") for name in CORRUPT_WORKBOOKS]


def make_staged_df(spark):
    rows = [
        {"source_file": name, "content": content}
        for name, content in STAGED_FILES.items()
    ]
    return make_df(spark, "staged_files", rows)


def rejects(spark, lake):
    return spark.read.parquet(StatePaths(lake.state).rejects).select(
        "source_file", "verdict"
    )


def test_writes_one_csv_per_accepted_workbook_and_reports_rejects(spark, lake):
    write_files(lake.staging, STAGED_FILES)
    write_files(lake.bronze, {"racing.csv": "an earlier copy"})
    expected = {
        f"{name}.csv": make_csv_text(boats).encode()
        for name, (_, boats) in ACCEPTED_CASES.items()
    }
    for _ in range(2):
        convert.workbooks_to_bronze(spark, lake.staging, lake.bronze, lake.state)
        assert read_files_recursively(lake.bronze) == expected
        assert_rows_equal(rejects(spark, lake), SHEET_REJECTS + CORRUPT_REJECTS)
    assert read_files_recursively(lake.staging) == STAGED_FILES


def test_multipart_sheets_produce_identical_files(spark, lake, monkeypatch):
    monkeypatch.setattr(workbook_parts, "PART_SIZE", 50)
    write_files(lake.staging, STAGED_FILES)
    result_df = convert.workbooks_to_bronze(
        spark, lake.staging, lake.bronze, lake.state
    )
    expected = {f"{name}.csv": boats for name, (_, boats) in ACCEPTED_CASES.items()}
    assert read_files_recursively(lake.bronze) == {
        key: make_csv_text(boats).encode() for key, boats in expected.items()
    }
    row_counts_df = result_df.select("bronze_key", "kept_rows").dropna()
    assert_rows_equal(
        row_counts_df, [(key, len(boats)) for key, boats in expected.items()]
    )


def test_large_sparse_sheet_is_flagged_wide_and_fully_decoded(spark, lake):
    workbook = make_workbook_from_xml(
        '<row><c r="XFD1"><v>1</v></c></row><row r="2049"><c><v>2</v></c></row>'
    )
    files_df = make_df(
        spark, "staged_files", [{"source_file": "far.xlsx", "content": workbook}]
    )
    assert_rows_equal(
        convert.validate_workbooks(files_df, lake.staging).select("verdict"),
        [("wide",)],
    )
    rows_df = convert.decode_workbooks(files_df, lake.state)
    extent_df = rows_df.selectExpr(
        "count(*)", "min(size(cells))", "max(IF(cells[0] = 2, row_idx, 0))"
    )
    assert_rows_equal(extent_df, [(2049, 16_384, 2048)])


def test_highly_compressed_workbook_is_streamed_to_csv(spark, lake):
    row_xml = "<row>" + '<c t="s"><v>0</v></c>' * 21 + "</row>"
    workbook = make_workbook_from_xml(row_xml * 109, f"<si><t>{'x' * 32_000}</t></si>")
    write_files(
        lake.staging,
        {"huge.xlsx": workbook, "good.xlsx": make_workbook(sheet([boat()]))},
    )
    result_df = convert.workbooks_to_bronze(
        spark, lake.staging, lake.bronze, lake.state
    )
    assert_rows_equal(
        result_df.select("bronze_key", "kept_rows"),
        [("huge.csv", 100), ("good.csv", 1)],
    )
    assert (
        Path(lake.bronze, "huge.csv").stat().st_size
        == len(make_csv_text([])) + 100 * 20 * 32_001
    )

    files_df = make_df(
        spark, "staged_files", [{"source_file": "huge.xlsx", "content": workbook}]
    )
    (max_part_size,) = (
        workbook_parts.convert_workbooks(files_df)
        .selectExpr("max(length(csv))")
        .first()
    )
    assert max_part_size < 2 * workbook_parts.PART_SIZE


def test_special_character_combinations_round_trip_through_csv(spark, lake):
    texts = (
        "".join(chars)
        for size in range(1, 5)
        for chars in product("\",\\#' a", repeat=size)
    )
    boats = [[text] * len(BRONZE_COLUMNS) for text in texts if text == text.strip()]
    write_files(lake.staging, {"a.xlsx": make_workbook(sheet(boats))})
    convert.workbooks_to_bronze(spark, lake.staging, lake.bronze, lake.state)
    assert (
        list(csv.reader(Path(lake.bronze, "a.csv").read_text().splitlines()))[1:]
        == boats
    )
    expected = [("a.csv", row_no, *cells) for row_no, cells in enumerate(boats)]
    assert_rows_equal(read_bronze(spark, lake.bronze), expected)


def test_extracts_expected_rows_from_decoded_sheets(spark, lake):
    rows = [
        row for name, grid in GRIDS.items() for row in sheet_rows(f"{name}.xlsx", grid)
    ]
    racing_df = convert.extract_racing_table(
        make_df(spark, "sheet_rows", rows), lake.state
    )
    expected = [
        (f"{name}.xlsx", row_no, *cells)
        for name, (_, boats) in ACCEPTED_CASES.items()
        for row_no, cells in enumerate(boats)
    ]
    assert_rows_equal(
        racing_df.select("source_file", "row_no", *BRONZE_COLUMNS), expected
    )
    assert_rows_equal(rejects(spark, lake), SHEET_REJECTS)


def test_decoding_returns_each_grid_and_reports_corrupt_workbooks(spark, lake):
    expected = [
        (f"{name}.xlsx", row_idx, row + [None] * (max(map(len, grid)) - len(row)))
        for name, grid in GRIDS.items()
        for row_idx, row in enumerate(grid)
    ]
    assert_rows_equal(
        convert.decode_workbooks(make_staged_df(spark), lake.state), expected
    )
    assert_rows_equal(rejects(spark, lake), CORRUPT_REJECTS)


def test_validation_quarantines_rejects_with_original_content(spark, lake):
    verdicts_df = convert.validate_workbooks(make_staged_df(spark), lake.root)
    narrow_cases = ("narrow", "only finishers")
    rejected = [*SHEET_REJECTS, *CORRUPT_REJECTS]
    expected = [
        (
            f"{name}.xlsx",
            "narrow" if name in narrow_cases else "ok",
            f"{name}.csv",
            len(boats),
        )
        for name, (_, boats) in ACCEPTED_CASES.items()
    ] + [
        (name, verdict, None, None)
        for name, verdict in [*rejected, ("other.XLSX", "ignored")]
    ]
    assert_rows_equal(
        verdicts_df,
        [(name, len(STAGED_FILES[name]), *rest) for name, *rest in expected],
    )
    quarantine_df = spark.read.parquet(lake.root).select(
        "source_file", "verdict", "content"
    )
    assert_rows_equal(
        quarantine_df,
        [(name, verdict, STAGED_FILES[name]) for name, verdict in rejected],
    )


def test_key_collision_resolves_to_max_file_name_regardless_of_arrival_order(
    spark, lake
):
    write_files(lake.staging, {"a.xlsx.xlsx": make_workbook(sheet([boat(1)]))})
    convert.workbooks_to_bronze(spark, lake.staging, lake.bronze, lake.state)
    write_files(lake.staging, {"a.csv.xlsx": make_workbook(sheet([boat(2)]))})
    result_df = convert.workbooks_to_bronze(
        spark, lake.staging, lake.bronze, lake.state
    )
    assert_rows_equal(result_df.select("source_file"), [("a.csv.xlsx",)])
    assert (
        read_files_recursively(lake.bronze)["a.csv.csv"]
        == make_csv_text([boat(1)]).encode()
    )
    assert_rows_equal(
        read_bronze(spark, lake.bronze).select("nationality_sail"), [("POR POR 1",)]
    )


def test_incremental_run_opens_only_changed_files(spark, lake, monkeypatch):
    def run(**options):
        result_df = convert.workbooks_to_bronze(
            spark, lake.staging, lake.bronze, lake.state, **options
        )
        return sorted(row.source_file for row in result_df.collect())

    large, small = (
        make_workbook(sheet([boat(n) for n in range(count)])) for count in (200, 1)
    )
    write_files(lake.staging, {"old.xlsx": large, "corrected.xlsx": b""})
    os.utime(f"{lake.staging}/old.xlsx", (1e9, 1e9))
    assert run() == ["corrected.xlsx", "old.xlsx"]

    write_files(lake.staging, {"corrected.xlsx": small})
    with monkeypatch.context() as patch:
        fail_on_open(patch, "old.xlsx")
        assert run() == ["corrected.xlsx"]
    assert run(again=True) == ["corrected.xlsx", "old.xlsx"]


def test_supports_custom_sheet_format(spark, lake):
    sheet_format = SheetFormat(
        0, subheader_rows=0, footer_rows=1, margin_columns=0, status_codes=("OUT",)
    )
    write_files(
        lake.staging,
        {
            "a.xlsx": make_workbook(
                [["Title"], *make_ranked_boats("RET", "OUT"), ["End"]]
            )
        },
    )
    convert.workbooks_to_bronze(
        spark, lake.staging, lake.bronze, lake.state, form=sheet_format
    )
    assert read_files_recursively(lake.bronze) == {
        "a.csv": make_csv_text(make_ranked_boats("RET")).encode()
    }


def read_table_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def decode_without_spark(objects):
    """Decode staged .xlsx objects into sheet rows without Spark, skipping unreadable ones."""
    rows = []
    for name, content in objects.items():
        try:
            rows += (
                sheet_rows(name, read_first_sheet(content).rows())
                if name.endswith(".xlsx")
                else []
            )
        except Exception:
            continue
    return rows


def read_staged_objects(data_dir):
    return {
        row["source_file"]: row["content"]
        for row in read_table_rows(data_dir, "staged_files")
    }


@pytest.fixture(params=["season_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query", [workbooks.workbooks_to_bronze, workbooks.stream_workbooks_to_bronze]
)
def test_conversion_matches_sql_over_locally_decoded_sheets(
    spark, data_dir, tmp_path, query
):
    decoded_dir = write_dataset(
        tmp_path, sheet_rows=decode_without_spark(read_staged_objects(data_dir))
    )
    sql = f"""
        SELECT source_file, replace(source_file, '.xlsx', '.csv') bronze_key, row_no, {BRONZE_LIST}
        FROM ({sheets.RACING_TABLE_SQL})"""
    assert_matches_sql(query(spark, data_dir), sql, decoded_dir)


def test_end_to_end_run_matches_composed_stage_sql(spark, data_dir, tmp_path):
    bodies = {
        (r["url"], r["attempt"]): r["body"]
        for r in read_table_rows(data_dir, "site_responses")
    }
    objects = read_staged_objects(data_dir)
    download_rows = to_tuples(run_sql(downloads.DOWNLOAD_SNAPSHOTS_SQL, data_dir))
    for key, url, outcome, attempt, *_ in download_rows:
        if outcome == "stored":
            objects[key] = bodies[url, attempt] or b""
    long_names = read_table_rows(data_dir, "long_names")
    decoded_dir = write_dataset(
        tmp_path, sheet_rows=decode_without_spark(objects), long_names=long_names
    )
    bronze_sql = f"""(
        SELECT * REPLACE (replace(source_file, '.xlsx', '.csv') AS source_file)
        FROM ({sheets.RACING_TABLE_SQL}) WHERE source_file IN (
            SELECT max(source_file) FROM ({sheets.SHEET_LAYOUTS_SQL})
            WHERE verdict IN ('ok', 'narrow') GROUP BY replace(source_file, '.xlsx', '.csv')))"""
    sql = f"""
        SELECT source_file, row_no, file_ts, {VALUE_LIST} FROM {parse_bronze_sql(bronze_sql)}
        WHERE file_ts > '00000000_000000'"""
    assert_matches_sql(workbooks.site_to_silver(spark, data_dir), sql, decoded_dir)
