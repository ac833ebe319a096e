"""Queries that run the lake-wide inventory and report curation jobs."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans import inventory
from wakeline.plans.curate import CuratedReports
from wakeline.queries.boats import BOAT_NAME_HISTORY_SQL
from wakeline.queries.parsing import REPORT_TIMES_UTC_SQL
from wakeline.queries.shared_sql import VALID_COORDINATES, REPORTS, snapshot_key_sql
from wakeline.queries.standings import RACE_STANDINGS_SQL
from wakeline.queries.tracks import POSITION_SPIKES_SQL
from wakeline.queries.working_copy import create_scratch_lake
from wakeline.runtime import create_scratch_folder
from wakeline.schemas import (
    NUMERIC_COLUMNS,
    HEADING_COLUMNS,
    POSITION_COLUMNS,
    SPEED_COLUMNS,
)
from wakeline.sources.objects import write_objects
from wakeline.sources.tables import read_table


def catalogue_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staging and bronze object with its exact name, size and SHA-256 checksum."""
    lake = create_scratch_lake(spark, data_dir)
    for table, folder in (
        ("staged_files", lake.staging),
        ("bronze_files", lake.bronze),
    ):
        write_objects(read_table(spark, data_dir, table), folder, literal=True)
    return inventory.catalogue_lake(spark, lake.staging, lake.bronze, lake.catalogue)


CATALOGUE_LAKE_SQL = f"""
SELECT 'staging' AS layer, source_file, octet_length(content) AS size_bytes,
    sha256(content) AS sha256, {snapshot_key_sql("source_file", "xlsx")} AS file_ts
FROM staged_files
UNION ALL
SELECT 'bronze', source_file, strlen(content), sha256(content), {snapshot_key_sql("source_file")}
FROM bronze_files
"""


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table: one cleaned, ranked report per boat and snapshot, with boat details."""
    gold_table = CuratedReports(spark, create_scratch_folder(spark))
    gold_table.build(read_table(spark, data_dir, "silver_reports"))
    return gold_table.read()


_VALIDITY_CONDITIONS = {
    **dict.fromkeys(POSITION_COLUMNS, f"{VALID_COORDINATES} AND speed_in IS NULL"),
    **{name: f"{name} BETWEEN 0 AND 360" for name in HEADING_COLUMNS},
    **{name: f"{name} BETWEEN 0 AND 45" for name in SPEED_COLUMNS},
}
_CLEANED = ", ".join(
    f"if({_VALIDITY_CONDITIONS.get(name, 'true')}, r.{name}, NULL) AS {name}"
    for name in POSITION_COLUMNS + NUMERIC_COLUMNS
)

SILVER_TO_GOLD_SQL = f"""
SELECT r.race_id, r.sail, r.file_ts, v.version_no, v.sailor, v.team, local_time, utc_time,
    {_CLEANED}, place, gap_leader
FROM {REPORTS} r
LEFT JOIN ({REPORT_TIMES_UTC_SQL}) USING (source_file, row_no)
LEFT JOIN ({RACE_STANDINGS_SQL}) USING (race_id, sail, file_ts)
LEFT JOIN ({POSITION_SPIKES_SQL}) USING (race_id, sail, report_time, latitude, longitude)
ASOF LEFT JOIN ({BOAT_NAME_HISTORY_SQL}) v
    ON v.race_id = r.race_id AND v.sail = r.sail AND r.file_ts >= v.valid_from
"""
