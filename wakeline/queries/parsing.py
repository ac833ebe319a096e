"""Queries that parse bronze strings into typed columns and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import quality
from wakeline.operators.typed import with_long_name, with_snapshot_key, with_typed
from wakeline.plans import upkeep
from wakeline.queries.shared_sql import (
    DISTINCT_LINES,
    VALID_COORDINATES,
    TYPED_ROWS,
    hours_between_sql,
    snapshot_time_sql,
)
from wakeline.runtime import create_scratch_folder, spread
from wakeline.schemas import (
    NUMERIC_COLUMNS,
    HEADING_COLUMNS,
    IDENTITY_COLUMNS,
    LINE_KEY,
    MEASURE_COLUMNS,
    POSITION_COLUMNS,
    SPEED_COLUMNS,
)
from wakeline.sources.tables import read_table


def _select_parsed_columns(bronze_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return with_typed(bronze_df, *columns).select(*LINE_KEY, *columns)


def _parsed_columns_sql(columns: tuple[str, ...]) -> str:
    return f"SELECT source_file, row_no, {', '.join(columns)} FROM {TYPED_ROWS}"


def parse_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bronze coordinates into signed decimal degrees, using NaN for unparseable values."""
    return _select_parsed_columns(
        read_table(spark, data_dir, "bronze_rows"), POSITION_COLUMNS
    )


PARSE_POSITIONS_SQL = _parsed_columns_sql(POSITION_COLUMNS)


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bronze headings, speeds and distances into numeric columns."""
    return _select_parsed_columns(
        read_table(spark, data_dir, "bronze_rows"), NUMERIC_COLUMNS
    )


PARSE_MEASURES_SQL = _parsed_columns_sql(NUMERIC_COLUMNS)


def parse_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze row's sailor, team, nation and sail number using the long names lookup."""
    bronze_df = read_table(spark, data_dir, "bronze_rows")
    long_names_df = read_table(spark, data_dir, "long_names")
    return _select_parsed_columns(
        with_long_name(bronze_df, long_names_df), IDENTITY_COLUMNS
    )


PARSE_IDENTITIES_SQL = _parsed_columns_sql(IDENTITY_COLUMNS)


def parse_report_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze row's snapshot key and wall-clock report time."""
    bronze_df = with_snapshot_key(read_table(spark, data_dir, "bronze_rows"))
    return with_typed(bronze_df, "report_time").select(
        *LINE_KEY, "file_ts", "report_time"
    )


PARSE_REPORT_TIMES_SQL = _parsed_columns_sql(("file_ts", "report_time"))


def parse_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values silently lost or altered during parsing, per race and column."""
    return quality.profile_parse_losses(
        spread(read_table(spark, data_dir, "bronze_rows"))
    )


_CELL_OUTCOMES = ", ".join(
    f"{{column_name: '{name}', raw: b.{name}, lost: {failure_condition}}}"
    for name, failure_condition in (
        ("time_text", r"NOT regexp_matches(b.time_text, '^([01]\d|2[0-3]):[0-5]\d')"),
        *((name, f"isnan(t.{name})") for name in POSITION_COLUMNS),
        *((name, f"t.{name} IS NULL") for name in NUMERIC_COLUMNS),
    )
)

PARSE_FAILURE_PROFILE_SQL = f"""
SELECT race_id, column_name, count(*) AS total_rows, count(*) FILTER (raw IS NULL) AS missing,
    count(raw) FILTER (lost) AS failed,
    count(*) FILTER (column_name IN {MEASURE_COLUMNS} AND NOT lost AND regexp_matches(raw, '[-,]'))
        AS altered
FROM (
    SELECT b.race_id, unnest([{_CELL_OUTCOMES}], recursive := true)
    FROM bronze_rows b JOIN {TYPED_ROWS} t USING (source_file, row_no))
GROUP BY race_id, column_name
"""


def quarantine_bad_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into valid and quarantined rows, and return the stored quarantine reasons."""
    bronze_df = spread(read_table(spark, data_dir, "bronze_rows"))
    quarantined_df = upkeep.quarantine_bad_reports(
        bronze_df, f"{create_scratch_folder(spark)}/checked"
    )
    return quarantined_df.select(*LINE_KEY, "race_id", "reasons")


_HEADING_OUT_OF_RANGE = " OR ".join(
    f"{name} NOT BETWEEN 0 AND 360" for name in HEADING_COLUMNS
)

QUARANTINE_BAD_REPORTS_SQL = f"""
SELECT source_file, row_no, race_id, concat_ws(',',
    CASE WHEN report_time IS NULL THEN 'time' END,
    CASE WHEN sail = '' THEN 'sail' END,
    CASE WHEN NOT ({VALID_COORDINATES}) THEN 'position' END,
    CASE WHEN {_HEADING_OUT_OF_RANGE} THEN 'heading' END,
    CASE WHEN {" OR ".join(f"{name} > 45" for name in SPEED_COLUMNS)} THEN 'speed' END,
    CASE WHEN sail <> '' AND row_no > min(row_no) OVER (PARTITION BY source_file, sail)
         THEN 'repeat' END) AS reasons
FROM {TYPED_ROWS} QUALIFY reasons <> ''
"""


def report_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct report times that are off by one day around midnight, and convert all to UTC."""
    return quality.repair_report_times(read_table(spark, data_dir, "silver_reports"))


# DST runs from 03:00 on the last Sunday of March to 03:00 on the last Sunday of October.
_SUMMER_START, _SUMMER_END = (
    f"make_date(year(local_time), {month}, 31) + INTERVAL 3 HOUR"
    f" - to_days(dayofweek(make_date(year(local_time), {month}, 31)))"
    for month in (3, 10)
)

REPORT_TIMES_UTC_SQL = f"""
SELECT source_file, row_no,
    CASE WHEN abs(ahead - 24) < abs(ahead) THEN -1 WHEN abs(ahead + 24) < abs(ahead) THEN 1
         WHEN ahead IS NOT NULL THEN 0 END AS day_shift,
    report_time + to_days(day_shift) AS local_time,
    local_time - to_hours(if(local_time >= {_SUMMER_START} AND local_time < {_SUMMER_END}, 2, 1))
        AS utc_time
FROM (SELECT *, {hours_between_sql(snapshot_time_sql("file_ts"), "report_time")} AS ahead FROM {DISTINCT_LINES})
"""


def audit_published_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose rank, distance to leader or 30-minute distance fails a consistency check."""
    return quality.audit_figures(read_table(spark, data_dir, "silver_reports"))


AUDIT_PUBLISHED_FIGURES_SQL = rf"""
WITH lines AS (
    SELECT *, try_cast(regexp_extract(rank_text, '^\d{{1,9}}$') AS INTEGER) AS place FROM {DISTINCT_LINES}
)
SELECT source_file, row_no, 'dtl' AS check_name, dtl::DOUBLE AS published,
    dtf::DOUBLE - min(dtf) OVER (PARTITION BY source_file) AS expected
FROM lines QUALIFY abs(published - expected) > 0.25
UNION ALL
SELECT source_file, row_no, 'distance_30min', distance_30min, speed_30min::DOUBLE / 2
FROM lines WHERE abs(distance_30min::DOUBLE - speed_30min::DOUBLE / 2) > 0.125
UNION ALL
SELECT a.source_file, a.row_no, 'rank', a.dtf, max(b.dtf)
FROM lines a JOIN lines b ON a.source_file = b.source_file AND b.place < a.place
GROUP BY a.source_file, a.row_no, a.dtf HAVING a.dtf < max(b.dtf)
"""
