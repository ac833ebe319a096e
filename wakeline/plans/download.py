"""Job that downloads workbooks from feeds into staging.

URLs are never removed from the URL lists. Each run derives the pending URLs from the lists,
staging and the request log, so a failure or interruption cannot lose a URL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.manifest import (
    build_manifest,
    next_batch,
    read_manifest,
    snapshot_timeline,
)
from wakeline.operators.series import latest_per_key
from wakeline.plans.state import StatePaths
from wakeline.runtime import small_files_conf, materialize
from wakeline.sources.objects import list_objects
from wakeline.sources.request_log import OK, RequestLog
from wakeline.sources.url_lists import read_url_lists, save_manifest, scan_url_lists
from wakeline.sources.web import Site

MAX_ATTEMPTS = 3


def download_snapshots(
    feeds: DataFrame,
    staging: str,
    state: str,
    site: Site,
    *,
    max_attempts: int = MAX_ATTEMPTS,
    batch_size: int | None = None,
) -> DataFrame:
    """Download every listed URL whose object is not yet staged, and return each object's status.

    Missing URL lists are generated from the feed's schedule. ``batch_size`` limits the number of
    pending URLs fetched per feed in one run. The result has one row per object key, whose
    ``outcome`` is ``skipped`` (staged before this run), ``stored``, ``failed`` or ``pending``.
    """
    spark = feeds.sparkSession
    log = RequestLog(spark, StatePaths(state).requests)
    staged = list_objects(spark, staging).selectExpr(
        "source_file AS object_key", "true AS present"
    )
    with small_files_conf(spark):
        queue = _queued_urls(feeds, StatePaths(state).url_lists)
        planned = queue.groupBy("object_key").agg(F.min("url").alias("url"))
        objects = materialize(planned.join(staged, "object_key", "left"))

    pending = _with_download_status(objects, log, max_attempts).filter(
        "outcome = 'pending'"
    )
    if batch_size is not None:
        batch = next_batch(queue.join(pending, "object_key", "left_semi"), batch_size)
        pending = pending.join(batch, "object_key", "left_semi")
    fetch_snapshots(pending, site, staging, log, max_attempts)
    return _with_download_status(objects, log, max_attempts)


def fetch_snapshots(
    pending: DataFrame, site: Site, staging: str, log: RequestLog, max_attempts: int
) -> None:
    """Fetch the ``pending`` URLs, log every request and stage each HTTP 200 response body."""
    site.request(pending, max_attempts, log.begin_run(staging))


def _queued_urls(feeds: DataFrame, folder: str) -> DataFrame:
    spark = feeds.sparkSession
    new_feeds = feeds.join(scan_url_lists(spark, folder), "feed_id", "left_anti")
    save_manifest(build_manifest(snapshot_timeline(new_feeds)), folder)
    url_lists = scan_url_lists(spark, folder).join(feeds, "feed_id", "left_semi")
    return read_manifest(read_url_lists(url_lists, folder))


def _with_download_status(
    objects: DataFrame, log: RequestLog, max_attempts: int
) -> DataFrame:
    requests = log.read().drop("object_key")
    last_request = latest_per_key(requests, ["url"], ["attempt"]).withColumnRenamed(
        "url", "requested"
    )
    outcome = (
        F.when(F.col("present"), "skipped")
        .when(F.col("status") == OK, "stored")
        .when(F.col("attempts") >= max_attempts, "failed")
        .otherwise("pending")
    )
    return (
        objects.join(
            last_request, F.expr("url = requested AND present IS NULL"), "left"
        )
        .withColumn("attempts", F.coalesce("attempt", F.lit(0)))
        .withColumn("outcome", outcome)
        .select(
            "object_key", "url", "outcome", "attempts", "status", "size_bytes", "sha256"
        )
    )
