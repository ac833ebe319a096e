"""Queries that plan and run snapshot downloads."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import manifest
from wakeline.plans import download
from wakeline.plans.state import StatePaths
from wakeline.queries.shared_sql import snapshot_key_sql, strip_sql, snapshot_time_sql
from wakeline.queries.working_copy import create_scratch_lake
from wakeline.runtime import create_scratch_folder
from wakeline.sources.tables import read_table
from wakeline.sources.url_lists import save_manifest
from wakeline.sources.web import RecordedSite

_WORKBOOK_STAGES = ("staged_files", "sheet_rows")
_CONVERTED_STAGES = ("bronze_files", "bronze_rows", "silver_reports")


def _build_scheduled_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.build_manifest(
        manifest.snapshot_timeline(read_table(spark, data_dir, "feeds"))
    )


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's scheduled snapshots with URL and object key, and save the URL lists."""
    manifest_df = _build_scheduled_manifest(spark, data_dir)
    save_manifest(manifest_df, StatePaths(create_scratch_folder(spark)).url_lists)
    return manifest_df.select("feed_id", "file_ts", "url", "object_key")


SNAPSHOT_MANIFEST_SQL = f"""
SELECT feed_id, strftime(moment, '%Y%m%d_%H%M%S') AS file_ts,
    replace(url_template, '{{}}', file_ts) AS url, string_split(url, '/')[-1] AS object_key
FROM (
    SELECT *, unnest(generate_series(
        {snapshot_time_sql("start_key")}, {snapshot_time_sql("end_key")}, to_hours(coalesce(step_hours, 4)))) AS moment
    FROM feeds WHERE coalesce(step_hours, 4) >= 1)
"""


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queued URLs whose workbook is not yet staged, with their per-feed queue position."""
    queue_df = manifest.read_manifest(read_table(spark, data_dir, "url_queues"))
    return manifest.pending_snapshots(
        queue_df, read_table(spark, data_dir, "staged_files")
    )


_QUEUE_LINES = rf"""(
    SELECT feed_id, url, string_split(url, '/')[-1] AS object_key,
        row_number() OVER (PARTITION BY feed_id ORDER BY line_no) - 1 AS queue_pos
    FROM (
        SELECT feed_id, unnest(lines) AS url, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT feed_id, regexp_split_to_array(urls, '\r\n|\n|\r') AS lines FROM url_queues))
    WHERE {strip_sql("url")} <> '')"""

PENDING_DOWNLOADS_SQL = f"""
SELECT feed_id, url, min(queue_pos)::INTEGER AS queue_pos, object_key,
    {snapshot_key_sql("object_key", "xlsx")} AS file_ts
FROM {_QUEUE_LINES} WHERE object_key NOT IN (SELECT source_file FROM staged_files)
GROUP BY feed_id, url, object_key
"""


def next_download_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next URL to fetch for each feed and the number of URLs remaining after it."""
    batch_df = manifest.next_batch(pending_downloads(spark, data_dir))
    return batch_df.select("feed_id", "url", "object_key", "remaining")


NEXT_DOWNLOAD_BATCH_SQL = f"""
SELECT feed_id, arg_min(url, queue_pos) AS url, arg_min(object_key, queue_pos) AS object_key,
    count(*) - 1 AS remaining
FROM ({PENDING_DOWNLOADS_SQL}) GROUP BY feed_id
"""


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of scheduled snapshots missing from every stage, so they can be requeued."""
    workbook_dfs, converted_dfs = (
        [read_table(spark, data_dir, name) for name in table_names]
        for table_names in (_WORKBOOK_STAGES, _CONVERTED_STAGES)
    )
    return manifest.find_schedule_gaps(
        _build_scheduled_manifest(spark, data_dir), workbook_dfs, converted_dfs
    )


MISSING_SNAPSHOTS_SQL = f"""
WITH scheduled AS (
    SELECT feed_id, file_ts,
        object_key IN (
            SELECT source_file FROM staged_files UNION SELECT source_file FROM sheet_rows)
        OR replace(object_key, '.xlsx', '.csv') IN (
            SELECT source_file FROM bronze_files UNION SELECT source_file FROM bronze_rows
            UNION SELECT source_file FROM silver_reports) AS present
    FROM ({SNAPSHOT_MANIFEST_SQL})
), runs AS (
    SELECT *, sum(present::INTEGER) OVER (PARTITION BY feed_id ORDER BY file_ts) AS run,
        file_ts = max(file_ts) OVER (PARTITION BY feed_id) AS is_last
    FROM scheduled
)
SELECT feed_id, min(file_ts) AS first_ts, max(file_ts) AS last_ts, count(*) AS snapshots,
    bool_or(is_last) AS at_end
FROM runs WHERE NOT present GROUP BY feed_id, run
"""


def download_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the download job against recorded HTTP responses.

    Returns each object's outcome: ``skipped``, ``stored`` or ``failed``.
    """
    lake = create_scratch_lake(spark, data_dir, "url_queues", "staged_files")
    site = RecordedSite(read_table(spark, data_dir, "site_responses"))
    feeds_df = read_table(spark, data_dir, "feeds")
    return download.download_snapshots(feeds_df, lake.staging, lake.state, site)


DOWNLOAD_SNAPSHOTS_SQL = f"""
WITH planned AS (
    SELECT object_key, min(url) AS url,
        object_key IN (SELECT source_file FROM staged_files) AS staged
    FROM (
        SELECT object_key, url FROM {_QUEUE_LINES} WHERE feed_id IN (SELECT feed_id FROM feeds)
        UNION ALL
        SELECT object_key, url FROM ({SNAPSHOT_MANIFEST_SQL})
        WHERE feed_id NOT IN (SELECT feed_id FROM url_queues))
    GROUP BY object_key
), requests AS (
    SELECT p.object_key, p.url, p.attempt, if(r.url IS NULL, 404, r.status) AS answer,
        CASE WHEN r.status = 200 THEN coalesce(r.body, ''::BLOB) END AS kept
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM planned WHERE NOT staged) p
    LEFT JOIN site_responses r ON r.url = p.url AND r.attempt = p.attempt
)
SELECT object_key, url, if(answer = 200, 'stored', 'failed') AS outcome, attempt AS attempts,
    answer AS status, octet_length(kept) AS size_bytes, sha256(kept) AS sha256
FROM requests WHERE answer = 200 OR attempt = 3
QUALIFY attempt = min(attempt) OVER (PARTITION BY object_key)
UNION ALL
SELECT object_key, url, 'skipped', 0, NULL, NULL, NULL FROM planned WHERE staged
"""
