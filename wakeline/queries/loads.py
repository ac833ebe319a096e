"""Queries that run the load and maintenance jobs for the silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.races import races_by_name
from wakeline.operators.typed import with_typed
from wakeline.operators.waterlines import current_watermarks, is_new
from wakeline.plans import load, publish, upkeep
from wakeline.plans.gold import DailySummary, LatestPositions
from wakeline.plans.increment import from_table
from wakeline.queries.shared_sql import (
    VALID_COORDINATES,
    TYPED_ROWS,
    VALUE_LIST,
    WATERMARK,
    parse_bronze_sql,
)
from wakeline.queries.working_copy import create_scratch_lake
from wakeline.runtime import materialize, create_scratch_folder
from wakeline.schemas import (
    BRONZE_COLUMNS,
    LINEAGE_COLUMNS,
    PUBLISHED_COLUMN_NAMES,
    SILVER_COLUMNS,
    VALUE_COLUMNS,
)
from wakeline.sources.bronze import read_bronze
from wakeline.sources.silver import SilverTable, write_silver
from wakeline.sources.tables import read_table, table_path
from wakeline.streaming.layers import stream_to_silver

_SILVER_LIST = ", ".join(SILVER_COLUMNS)


def _build_load_options(
    spark: SparkSession, data_dir: str, **options
) -> load.LoadOptions:
    return load.LoadOptions(
        long_names=read_table(spark, data_dir, "long_names"), **options
    )


def _typed_increment(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    watermarks = current_watermarks(read_table(spark, data_dir, "waterlines"))
    increment = from_table(
        read_table(spark, data_dir, "bronze_rows"), watermarks, is_new()
    )
    parsed_df = with_typed(increment.read(increment.files), *columns)
    return materialize(parsed_df.select(*LINEAGE_COLUMNS, *columns))


def read_bronze_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from a directory of bronze CSV files as twenty string columns."""
    lake = create_scratch_lake(spark, data_dir, "bronze_files")
    return read_bronze(spark, lake.bronze).select("source_file", *BRONZE_COLUMNS)


_FIELDS = ", ".join(
    f"nullif(fields[{i}], '') AS {n}" for i, n in enumerate(BRONZE_COLUMNS, 1)
)

_CSV_RECORDS = rf"""(
    SELECT source_file, race_id, {_FIELDS}
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
        FROM (
            SELECT source_file, race_id,
                unnest(list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '')[2:])
                    AS line
            FROM bronze_files)))"""

READ_BRONZE_CSV_SQL = f"SELECT * EXCLUDE (race_id) FROM {_CSV_RECORDS}"


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly load from a directory of CSV files into an empty silver table."""
    lake = create_scratch_lake(spark, data_dir, "bronze_files", "waterlines")
    races = races_by_name(read_table(spark, data_dir, "bronze_files"))
    options = _build_load_options(spark, data_dir, races=races)
    load.incremental_load(spark, lake.bronze, lake.silver, lake.state, options=options)
    return SilverTable(spark, lake.silver).read().drop("row_no")


BRONZE_TO_SILVER_SQL = f"""
SELECT source_file, race_id, file_ts, {VALUE_LIST} FROM {parse_bronze_sql(_CSV_RECORDS)} b
WHERE file_ts > {WATERMARK}
"""


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available bronze CSV files into silver, including late-arriving files."""
    lake = create_scratch_lake(spark, data_dir, "bronze_files")
    races = races_by_name(read_table(spark, data_dir, "bronze_files"))
    options = _build_load_options(spark, data_dir, races=races, layout="report_month")
    stream_to_silver(spark, lake.bronze, lake.silver, lake.state, options)
    return SilverTable(spark, lake.silver).read().drop("row_no", "race_id")


STREAM_BRONZE_TO_SILVER_SQL = f"""
SELECT source_file, file_ts, {VALUE_LIST} FROM {parse_bronze_sql(_CSV_RECORDS)} WHERE file_ts IS NOT NULL
"""


def rebuild_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bronze rows into an empty silver table partitioned by report time."""
    lake = create_scratch_lake(spark, data_dir)
    options = _build_load_options(spark, data_dir, bronze_format="parquet")
    bronze_path = table_path(data_dir, "bronze_rows")
    load.rebuild_silver(spark, bronze_path, lake.silver, lake.state, options)
    return SilverTable(spark, lake.silver).read()


REBUILD_SILVER_SQL = (
    f"SELECT {_SILVER_LIST} FROM {TYPED_ROWS} WHERE file_ts > '00000000_000000'"
)


def incremental_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze rows past the watermarks into existing silver, replacing partially loaded files."""
    lake = create_scratch_lake(spark, data_dir, "silver_reports", "waterlines")
    bronze_path = table_path(data_dir, "bronze_rows")
    options = _build_load_options(spark, data_dir, bronze_format="parquet")
    load.incremental_load(spark, bronze_path, lake.silver, lake.state, options=options)
    return SilverTable(spark, lake.silver).read()


_INCREMENT = f"SELECT {_SILVER_LIST} FROM {TYPED_ROWS} b WHERE file_ts > {WATERMARK}"

_SILVER_AFTER_LOAD = f"""(
    WITH increment AS ({_INCREMENT})
    SELECT *, true AS is_new FROM increment
    UNION ALL
    SELECT {_SILVER_LIST}, false FROM silver_reports
    WHERE source_file NOT IN (SELECT source_file FROM increment))"""

INCREMENTAL_SILVER_LOAD_SQL = f"SELECT * EXCLUDE (is_new) FROM {_SILVER_AFTER_LOAD}"


def backfill_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late and corrected files into existing silver, tagging each row with its ``origin``."""
    lake = create_scratch_lake(spark, data_dir, "silver_reports", "waterlines")
    bronze_path = table_path(data_dir, "bronze_rows")
    options = _build_load_options(spark, data_dir, bronze_format="parquet")
    merged_files_df = load.backfill_silver(
        spark, bronze_path, lake.silver, lake.state, options
    )
    origins_df = merged_files_df.select("source_file", "origin")
    silver_df = (
        SilverTable(spark, lake.silver).read().join(origins_df, "source_file", "left")
    )
    return silver_df.fillna({"origin": "kept"})


BACKFILL_SILVER_SQL = f"""
WITH backfill AS (SELECT {_SILVER_LIST} FROM {TYPED_ROWS} b WHERE file_ts <= {WATERMARK})
SELECT *, if(source_file IN (SELECT source_file FROM silver_reports), 'replaced', 'added') AS origin
FROM backfill
UNION ALL
SELECT {_SILVER_LIST}, 'kept' FROM silver_reports
WHERE source_file NOT IN (SELECT source_file FROM backfill)
"""


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver into fewer, larger files and remove duplicates from replayed loads."""
    silver_df = read_table(spark, data_dir, "silver_reports")
    return upkeep.compact_silver(silver_df, f"{create_scratch_folder(spark)}/compacted")


COMPACT_SILVER_SQL = (
    f"SELECT {_SILVER_LIST}, count(*) AS copies FROM silver_reports GROUP BY ALL"
)


def export_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver's 22 published columns for external consumers, partitioned by report time."""
    silver_df = read_table(spark, data_dir, "silver_reports")
    return upkeep.export_leaderboard(
        silver_df, f"{create_scratch_folder(spark)}/leaderboard"
    )


_PUBLISHED_LIST = ", ".join(
    f'{n} AS "{PUBLISHED_COLUMN_NAMES.get(n, n)}"' for n in VALUE_COLUMNS
)

EXPORT_LEADERBOARD_SQL = (
    f"SELECT {_PUBLISHED_LIST} FROM (SELECT DISTINCT * FROM silver_reports)"
)


def refresh_published_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver as plain Parquet, then upsert all bronze data into it by source file."""
    lake = create_scratch_lake(spark, data_dir)
    deduplicated_df = upkeep.deduplicate_silver(
        read_table(spark, data_dir, "silver_reports")
    )
    write_silver(deduplicated_df.drop("copies"), lake.silver)
    bronze_df, long_names_df = (
        read_table(spark, data_dir, n) for n in ("bronze_rows", "long_names")
    )
    affected_partitions = publish.refresh_published(
        bronze_df, lake.silver, lake.state, long_names_df
    )
    return publish.read_published(affected_partitions, lake.silver)


REFRESH_PUBLISHED_SILVER_SQL = f"""
WITH delivery AS ({REBUILD_SILVER_SQL}),
earlier AS (
    SELECT DISTINCT {_SILVER_LIST}, source_file IN (SELECT source_file FROM delivery) AS replaced
    FROM silver_reports),
times AS (SELECT report_time FROM delivery UNION SELECT report_time FROM earlier WHERE replaced)
SELECT *, EXISTS (FROM times t WHERE t.report_time IS NOT DISTINCT FROM p.report_time) AS touched
FROM (FROM delivery UNION ALL SELECT {_SILVER_LIST} FROM earlier WHERE NOT replaced) p
"""


def upsert_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize each boat's latest position from silver, then upsert the new bronze rows."""
    positions = LatestPositions(spark, create_scratch_folder(spark))
    positions.start_from(read_table(spark, data_dir, "silver_reports"))
    columns = ("sail", "report_time", "latitude", "longitude", "speed_30min", "dtf")
    return positions.merge(_typed_increment(spark, data_dir, *columns))


UPSERT_LATEST_POSITIONS_SQL = f"""
SELECT race_id, sail, file_ts, report_time, latitude, longitude, speed_30min, dtf,
    CASE WHEN bool_and(is_new) OVER (PARTITION BY race_id, sail) THEN 'inserted'
         WHEN is_new THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (
    SELECT *, true AS is_new FROM ({_INCREMENT})
    UNION ALL SELECT {_SILVER_LIST}, false FROM silver_reports)
WHERE sail <> '' AND {VALID_COORDINATES}
QUALIFY row_number() OVER (
    PARTITION BY race_id, sail
    ORDER BY file_ts DESC, is_new DESC, source_file DESC, row_no DESC) = 1
"""


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary per race from silver, then recompute the days affected by new rows."""
    silver_df = read_table(spark, data_dir, "silver_reports")
    summary = DailySummary(spark, create_scratch_folder(spark))
    summary.start_from(silver_df)
    increment_df = _typed_increment(spark, data_dir, "sail", "speed_30min", "dtf")
    return summary.refresh(
        silver_df, increment_df.select("source_file").distinct(), increment_df
    )


REFRESH_DAILY_SUMMARY_SQL = f"""
SELECT race_id, left(file_ts, 8) AS race_day, count(*) AS reports,
    count(DISTINCT file_ts) AS snapshots, count(DISTINCT nullif(sail, '')) AS boats,
    avg(speed_30min) FILTER (isfinite(speed_30min)) AS mean_speed,
    max(speed_30min) FILTER (isfinite(speed_30min)) AS top_speed,
    min(dtf) FILTER (isfinite(dtf)) AS least_dtf, bool_or(is_new) AS refreshed
FROM (SELECT DISTINCT * FROM {_SILVER_AFTER_LOAD}) GROUP BY race_id, race_day
"""
