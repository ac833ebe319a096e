"""Queries for load status: watermarks, late-arriving files and bronze/silver reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import reissues, waterlines
from wakeline.operators.quality import reconcile
from wakeline.operators.typed import to_silver, with_snapshot_key
from wakeline.plans import load
from wakeline.queries.shared_sql import (
    BRONZE_LIST,
    REPORTS,
    TYPED_ROWS,
    WATERMARK,
    snapshot_key_sql,
)
from wakeline.queries.working_copy import create_scratch_lake
from wakeline.runtime import materialize
from wakeline.schemas import VALUE_COLUMNS
from wakeline.sources.tables import read_table

_BRONZE_FILES = f"""(
    SELECT race_id, source_file, {snapshot_key_sql("source_file")} AS file_ts,
        max(modified_at) AS arrived_at, count(*) AS row_count
    FROM bronze_rows GROUP BY race_id, source_file)"""


def classify_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bronze file by comparing its snapshot key with the current watermark.

    Files are labelled ``new``, ``old`` or, if they cannot be compared, ``stray``.
    """
    watermarks = waterlines.current_watermarks(
        read_table(spark, data_dir, "waterlines")
    )
    return waterlines.classify_files(
        read_table(spark, data_dir, "bronze_rows"), watermarks
    )


CLASSIFY_BRONZE_FILES_SQL = f"""
SELECT *, CASE WHEN file_ts > waterline THEN 'new' WHEN file_ts <= waterline THEN 'old'
               ELSE 'stray' END AS disposition
FROM (
    SELECT race_id, source_file, row_count, left(file_ts, 8) AS date_part,
        right(file_ts, 6) AS time_part, file_ts, {WATERMARK} AS waterline
    FROM {_BRONZE_FILES} b)
"""


def advance_waterlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each race's next watermark and append those that advanced to a copy of the log."""
    lake = create_scratch_lake(spark, data_dir, "waterlines")
    return load.advance_waterlines(
        read_table(spark, data_dir, "bronze_rows"), lake.state
    )


ADVANCE_WATERLINES_SQL = f"""
SELECT r.race_id, old_mark, coalesce(max(file_ts), old_mark) AS new_mark,
    count(source_file) AS new_files, coalesce(sum(row_count), 0)::BIGINT AS new_rows
FROM (
    SELECT race_id, {WATERMARK} AS old_mark
    FROM (SELECT race_id FROM bronze_rows UNION SELECT race_id FROM waterlines) b) r
LEFT JOIN {_BRONZE_FILES} f ON f.race_id = r.race_id AND file_ts > old_mark
GROUP BY r.race_id, old_mark
"""


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze files that hourly loads would skip because a newer snapshot arrived first."""
    return waterlines.find_late_files(read_table(spark, data_dir, "bronze_rows"))


LATE_FILES_SQL = f"""
SELECT a.race_id, a.source_file, a.file_ts, a.arrived_at, max(b.file_ts) AS blocking_mark,
    a.row_count
FROM {_BRONZE_FILES} a JOIN {_BRONZE_FILES} b
    ON a.race_id = b.race_id AND b.arrived_at < date_trunc('hour', a.arrived_at)
GROUP BY ALL HAVING a.file_ts <= max(b.file_ts)
"""


def reconcile_bronze_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze with silver per file, reporting missing, partial, duplicate or complete loads."""
    bronze_df = read_table(spark, data_dir, "bronze_rows")
    return reconcile(bronze_df, read_table(spark, data_dir, "silver_reports"))


RECONCILE_BRONZE_SILVER_SQL = """
SELECT source_file, coalesce(sum(b.n), 0)::BIGINT AS bronze_count,
    coalesce(sum(s.n), 0)::BIGINT AS silver_count, silver_count - count(s.n) AS silver_repeats,
    count(*) - count(s.n) AS only_bronze, count(*) - count(b.n) AS only_silver,
    CASE WHEN silver_count = 0 THEN 'not_loaded' WHEN silver_repeats > 0 THEN 'repeated'
         WHEN bronze_count = 0 THEN 'no_source' WHEN only_bronze + only_silver > 0 THEN 'mismatch'
         ELSE 'complete' END AS state
FROM (SELECT source_file, row_no, count(*) AS n FROM bronze_rows GROUP BY ALL) b
FULL JOIN (SELECT source_file, row_no, count(*) AS n FROM silver_reports GROUP BY ALL) s
    USING (source_file, row_no)
GROUP BY source_file
"""


def corrected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver values that a reload from bronze would change, per file and column."""
    bronze_df, silver_df = reissues.filter_to_shared_files(
        read_table(spark, data_dir, "bronze_rows"),
        read_table(spark, data_dir, "silver_reports"),
    )
    parsed_df = to_silver(
        with_snapshot_key(bronze_df), read_table(spark, data_dir, "long_names")
    )
    return reissues.find_corrections(materialize(parsed_df), silver_df)


_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(s.{n} IS DISTINCT FROM b.{n}, '{n}', NULL)" for n in VALUE_COLUMNS
)

CORRECTED_VALUES_SQL = f"""
SELECT source_file, column_name, count(DISTINCT row_no) AS changed_lines, min(row_no) AS first_row
FROM (
    SELECT source_file, row_no, unnest([{_CHANGED_COLUMN_EXPRS}]) AS column_name
    FROM {TYPED_ROWS} b JOIN silver_reports s USING (source_file, row_no))
WHERE column_name IS NOT NULL GROUP BY source_file, column_name
"""


def resent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots delivered under multiple file names and check whether their contents match."""
    return reissues.resent_snapshots(read_table(spark, data_dir, "bronze_rows"))


RESENT_SNAPSHOTS_SQL = f"""
SELECT race_id, file_ts, first(source_file ORDER BY arrived_at, source_file) AS first_file,
    last(source_file ORDER BY arrived_at, source_file) AS last_file, count(*) AS files,
    count(DISTINCT content) = 1 AS identical
FROM {_BRONZE_FILES} JOIN (
    SELECT race_id, source_file, list((row_no, {BRONZE_LIST}) ORDER BY row_no) AS content
    FROM bronze_rows GROUP BY race_id, source_file) USING (race_id, source_file)
WHERE file_ts IS NOT NULL
GROUP BY race_id, file_ts, string_split(string_split(source_file, '/')[-1], 'leaderboard_')[1]
HAVING count(*) > 1
"""


def frozen_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when consecutive leaderboard snapshots repeated a boat's stale report."""
    return reissues.frozen_reports(read_table(spark, data_dir, "silver_reports"))


FROZEN_REPORTS_SQL = f"""
WITH shown AS (
    SELECT race_id, sail, file_ts, (latitude, longitude, strftime(report_time, '%H:%M')) AS fix
    FROM {REPORTS} WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND report_time IS NOT NULL
)
SELECT race_id, sail, min(file_ts) AS first_ts, max(file_ts) AS last_ts, count(*) AS snapshots,
    resumed_ts
FROM (
    SELECT *, (SELECT min(o.file_ts) FROM shown o WHERE o.race_id = r.race_id AND o.sail = r.sail
               AND o.file_ts > r.file_ts AND o.fix <> r.fix) AS resumed_ts
    FROM shown r)
GROUP BY race_id, sail, resumed_ts HAVING count(*) > 1
"""
