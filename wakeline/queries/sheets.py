"""Queries on decoded sheets, covering the racing table and the rows that conversion drops."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.cells import NULL_TOKENS
from wakeline.operators import sheets
from wakeline.operators.typed import with_long_name, with_snapshot_key, with_typed
from wakeline.operators.waterlines import filter_after_watermark
from wakeline.plans.convert import extract_racing_table
from wakeline.queries.shared_sql import (
    BRONZE_LIST,
    snapshot_key_sql,
    sail_number_sql,
    strip_sql,
    parse_bronze_sql,
)
from wakeline.runtime import create_scratch_folder
from wakeline.schemas import BRONZE_COLUMNS, LINEAGE_COLUMNS
from wakeline.sources.tables import read_table


def sheet_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each sheet lists finishers, locate its header row and validate its width."""
    return sheets.detect_layouts(read_table(spark, data_dir, "sheet_rows")).drop(
        "arrival_at"
    )


_ARRIVAL_AT = """list_position(
    list_transform(cells, lambda c: regexp_matches(lower(c), 'arrivée|arrival date')), true)"""

SHEET_LAYOUTS_SQL = f"""
SELECT source_file, has_arrivals, if(has_arrivals, coalesce(marked, 3), 3) AS header_row,
    last_row, width,
    CASE WHEN last_row < header_row THEN 'no_header' WHEN width > 20 THEN 'wide'
         WHEN width < 20 THEN 'narrow' ELSE 'ok' END AS verdict
FROM (
    SELECT source_file, bool_or(row_idx = 3 AND {_ARRIVAL_AT} IS NOT NULL) AS has_arrivals,
        min(row_idx) FILTER (regexp_matches(
            array_to_string(list_transform(cells, lambda c: coalesce(c, 'nan')), ' '),
            '(Depuis|Since) 30 minutes')) AS marked,
        max(row_idx) AS last_row,
        coalesce(max(list_max(list_transform(cells, lambda c, i: if(c IS NULL, 0, i - 1)))), 0)
            ::INTEGER AS width
    FROM sheet_rows GROUP BY source_file)
"""

_CLEANED = strip_sql(r"regexp_replace(c, '\r\n|\n|\r', ' ', 'g')")

# Sheet rows with their layout, row class and cleaned cells, aliased to the bronze column names.
_CLASSIFIED_ROWS = f"""(
    SELECT *, {", ".join(f"clean[{idx}] AS {name}" for idx, name in enumerate(BRONZE_COLUMNS, 2))},
        CASE WHEN verdict IN ('wide', 'no_header') THEN 'rejected'
             WHEN row_idx < header_row THEN 'preamble'
             WHEN row_idx <= header_row + 1 THEN 'header'
             WHEN row_idx > last_row - 4 THEN 'footer'
             WHEN clean[2] IN ('RET', 'DNF', 'ARV') THEN 'status'
             ELSE 'kept' END AS class
    FROM (
        SELECT *, list_transform(
            cells, lambda c: if(c IN {NULL_TOKENS}, NULL, nullif({_CLEANED}, ''))) AS clean
        FROM sheet_rows JOIN ({SHEET_LAYOUTS_SQL}) USING (source_file)))"""


def racing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the boats still racing from each sheet, with cleaned cells as bronze columns."""
    df = extract_racing_table(
        read_table(spark, data_dir, "sheet_rows"), create_scratch_folder(spark)
    )
    return df.select("source_file", "row_no", "row_idx", *BRONZE_COLUMNS)


_RACING_ROWS = f"""(
    SELECT source_file,
        (row_number() OVER (PARTITION BY source_file ORDER BY row_idx) - 1)::INTEGER AS row_no,
        row_idx, race_id, {BRONZE_LIST}
    FROM {_CLASSIFIED_ROWS} WHERE class = 'kept')"""

RACING_TABLE_SQL = f"SELECT * EXCLUDE (race_id) FROM {_RACING_ROWS}"


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned header titles at each column position, to detect layout drift."""
    return sheets.header_titles(read_table(spark, data_dir, "sheet_rows"))


_TITLE = strip_sql(r"regexp_replace(cell, '[\r\n]+', ' ', 'g')")

HEADER_VARIANTS_SQL = f"""
SELECT col_pos, {_TITLE} AS title, count(DISTINCT source_file) AS files,
    min(source_file) AS example_file
FROM (
    SELECT source_file, unnest(cells) AS cell,
        (generate_subscripts(cells, 1) - 1)::INTEGER AS col_pos
    FROM sheet_rows JOIN ({SHEET_LAYOUTS_SQL}) USING (source_file) WHERE row_idx = header_row)
WHERE col_pos >= 1 AND title <> '' GROUP BY col_pos, title
"""


def sheet_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet's rows by class, and the boat rows dropped with the fixed-size footer."""
    return sheets.count_rows_by_class(read_table(spark, data_dir, "sheet_rows"))


SHEET_ROW_ACCOUNTING_SQL = f"""
SELECT source_file, count(*) AS total_rows,
    count(*) FILTER (class = 'rejected') AS rejected_rows,
    count(*) FILTER (class = 'preamble') AS preamble_rows,
    count(*) FILTER (class = 'header') AS header_rows,
    count(*) FILTER (class = 'footer') AS footer_rows,
    count(*) FILTER (class = 'status') AS status_rows,
    count(*) FILTER (class = 'kept') AS kept_rows,
    count(*) FILTER (class = 'footer' AND contains(latitude, '°')) AS boats_in_footer
FROM {_CLASSIFIED_ROWS} GROUP BY source_file
"""


def finishers_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract places and arrival times from the finishers' tables above the racing table."""
    return sheets.finishers(read_table(spark, data_dir, "sheet_rows"))


FINISHERS_RESULTS_SQL = rf"""
SELECT race_id, {sail_number_sql("nationality_sail")} AS sail,
    try_cast(string_split(rank_text, ' ')[1] AS INTEGER) AS place, skipper_boat,
    try_strptime(regexp_extract(clean[arrival_at], '^\d\d/\d\d/\d{{4}} \d\d:\d\d:\d\d'),
                 '%d/%m/%Y %H:%M:%S') AS arrived_at,
    count(*) OVER (PARTITION BY race_id, sail) AS listings
FROM {_CLASSIFIED_ROWS}
JOIN (SELECT source_file, {_ARRIVAL_AT} AS arrival_at FROM sheet_rows WHERE row_idx = 3)
    USING (source_file)
WHERE has_arrivals AND row_idx BETWEEN 4 AND if(header_row > 3, header_row - 1, last_row - 4)
    AND regexp_full_match(rank_text, '\d{{1,9}} ARV') AND sail <> ''
QUALIFY row_number() OVER (PARTITION BY race_id, sail ORDER BY source_file DESC, row_idx DESC) = 1
"""


def boat_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last snapshot for each boat and status (RET, DNF or ARV)."""
    return sheets.status_log(read_table(spark, data_dir, "sheet_rows"))


BOAT_STATUS_LOG_SQL = f"""
SELECT race_id, sail, status, min(file_ts) AS first_ts, max(file_ts) AS last_ts,
    count(DISTINCT file_ts) AS snapshots
FROM (
    SELECT race_id, {sail_number_sql("nationality_sail")} AS sail, rank_text AS status,
        {snapshot_key_sql("source_file", "xlsx")} AS file_ts
    FROM {_CLASSIFIED_ROWS} WHERE class = 'status')
WHERE sail <> '' AND file_ts IS NOT NULL GROUP BY race_id, sail, status
"""

DEFAULT_SINCE = "20241115_100000"

_POSITION_REPORT = (
    *("rank_text", "sailor", "team", "sail", "report_time"),
    *("latitude", "longitude", "heading_30min", "speed_30min", "dtf"),
)


def racing_positions_since(
    spark: SparkSession, data_dir: str, watermark: str = DEFAULT_SINCE
) -> DataFrame:
    """Read racing boats' positions and speeds after ``watermark`` directly from the sheets."""
    sheet_df = with_snapshot_key(read_table(spark, data_dir, "sheet_rows"), "xlsx")
    recent_df = filter_after_watermark(sheet_df, watermark)
    racing_df = sheets.extract_racing_rows(recent_df, sheets.detect_layouts(recent_df))
    enriched_df = with_long_name(racing_df, read_table(spark, data_dir, "long_names"))
    return with_typed(enriched_df, *_POSITION_REPORT).select(
        *LINEAGE_COLUMNS, *_POSITION_REPORT
    )


RACING_POSITIONS_SINCE_SQL = f"""
SELECT {", ".join(LINEAGE_COLUMNS + _POSITION_REPORT)} FROM {parse_bronze_sql(_RACING_ROWS, "xlsx")}
WHERE file_ts > '{DEFAULT_SINCE}'
"""
