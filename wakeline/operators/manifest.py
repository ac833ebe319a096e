"""Download planning: snapshot schedules, URL queues, and missing snapshot detection."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.cells import LINE_ENDS, strip
from wakeline.functions.clock import add_hours, hours_between
from wakeline.functions.keys import (
    bronze_key,
    key_to_time,
    object_key,
    snapshot_key,
    time_to_key,
)

DEFAULT_STEP_HOURS = 4

# Schedules are exploded in chunks of this many snapshots to distribute long ones across tasks.
_STEPS_PER_CHUNK = 4096


def snapshot_timeline(feeds: DataFrame) -> DataFrame:
    """Return one row per feed and scheduled time, with ``file_ts``, ``step_no`` and ``last_step_no``.

    Times range from ``start_key`` to ``end_key`` inclusive, in steps of ``step_hours``. Feeds
    with reversed or unparseable bounds, or with a step below 1, produce no rows.
    """
    start = F.col("_start")
    step = F.col("_step")
    last_step_no = F.col("last_step_no")
    duration_hours = hours_between(start, key_to_time(F.col("end_key")))
    chunk_start = F.col("_stretch")
    return (
        feeds.withColumn("_start", key_to_time(F.col("start_key")))
        .withColumn("_step", F.coalesce("step_hours", F.lit(DEFAULT_STEP_HOURS)))
        .withColumn("last_step_no", F.floor(F.try_divide(duration_hours, step)))
        .filter((step >= 1) & (last_step_no >= 0))
        .withColumn(
            "_stretch",
            F.explode(F.sequence(F.lit(0), last_step_no, F.lit(_STEPS_PER_CHUNK))),
        )
        .repartition(
            feeds.sparkSession.sparkContext.defaultParallelism, "feed_id", "_stretch"
        )
        .withColumn(
            "step_no",
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + (_STEPS_PER_CHUNK - 1), last_step_no),
                )
            ),
        )
        .withColumn("file_ts", time_to_key(add_hours(start, F.col("step_no") * step)))
        .drop("_start", "_step", "_stretch")
    )


def build_manifest(timeline: DataFrame) -> DataFrame:
    """Add each scheduled snapshot's ``url``, built from the feed's template, and ``object_key``."""
    url = F.replace("url_template", F.lit("{}"), "file_ts")
    return timeline.withColumn("url", url).withColumn("object_key", object_key("url"))


def read_manifest(queues: DataFrame) -> DataFrame:
    """Return the distinct URLs in each stored queue, with the ``queue_pos`` of the first occurrence.

    Blank lines are skipped and get no position. Other lines are not trimmed. A queue may span
    several rows, in which case positions are offset by each row's ``first_pos``.
    """
    first_pos = (
        F.col("first_pos")
        if "first_pos" in queues.columns
        else F.lit(0).alias("first_pos")
    )
    lines = F.filter(
        F.split("urls", "|".join(LINE_ENDS)), lambda line: strip(line) != ""
    )
    return (
        queues.select("feed_id", first_pos, F.posexplode(lines).alias("line_no", "url"))
        .groupBy("feed_id", "url")
        .agg(F.min(F.col("first_pos") + F.col("line_no")).alias("queue_pos"))
        .withColumn("object_key", object_key("url"))
        .withColumn("file_ts", snapshot_key("object_key", "xlsx"))
    )


def pending_snapshots(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Return manifest rows whose ``object_key`` has no exact ``source_file`` match in ``landed``."""
    landed_keys = landed.select(F.col("source_file").alias("object_key"))
    return manifest.join(landed_keys, "object_key", "left_anti").select(
        manifest.columns
    )


def next_batch(pending: DataFrame, batch_size: int = 1) -> DataFrame:
    """Return each feed's first ``batch_size`` pending URLs in queue order, with a ``remaining`` count.

    Spark limits each queue to ``batch_size`` rows per partition before the shuffle.
    """
    remaining = F.greatest(F.count("*") - batch_size, F.lit(0)).alias("remaining")
    if batch_size == 1:
        head = F.min_by(F.struct(*pending.drop("feed_id").columns), "queue_pos").alias(
            "head"
        )
        feeds = pending.groupBy("feed_id").agg(head, remaining)
        return feeds.select("feed_id", "head.*", "remaining")
    queue_rank = F.row_number().over(Window.partitionBy("feed_id").orderBy("queue_pos"))
    batch = (
        pending.withColumn("_turn", queue_rank)
        .filter(F.col("_turn") <= batch_size)
        .drop("_turn")
    )
    return batch.join(pending.groupBy("feed_id").agg(remaining), "feed_id")


def find_schedule_gaps(
    manifest: DataFrame,
    workbook_stages: Sequence[DataFrame],
    converted_stages: Sequence[DataFrame],
) -> DataFrame:
    """Find runs of consecutive scheduled snapshots that match no ``source_file`` in any stage.

    Snapshots are matched by object key in ``workbook_stages`` and by bronze key in
    ``converted_stages``. ``at_end`` distinguishes a stopped feed from a mid-schedule gap.
    """

    def get_source_files(stages: Sequence[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union, (stage.select("source_file") for stage in stages)
        ).distinct()

    missing = pending_snapshots(manifest, get_source_files(workbook_stages)).join(
        get_source_files(converted_stages),
        bronze_key("object_key") == F.col("source_file"),
        "left_anti",
    )
    # Only the boundaries of a gap are needed. Each missing step emits edges at step and step + 1.
    # Interior edges occur twice and are filtered out, so the window processes two rows per gap.
    step = F.col("step_no")
    edges = (
        missing.withColumn("edge", F.explode(F.array(step, step + 1)))
        .groupBy("feed_id", "last_step_no", "edge")
        .agg(
            F.count("*").alias("sides"),
            F.max(F.struct("step_no", "file_ts")).alias("snapshot"),
        )
        .filter("sides = 1")
    )
    gap_end = F.lead("snapshot").over(Window.partitionBy("feed_id").orderBy("edge"))
    return (
        edges.withColumn("closing", gap_end)
        .filter("edge = snapshot.step_no")
        .selectExpr(
            "feed_id",
            "snapshot.file_ts AS first_ts",
            "closing.file_ts AS last_ts",
            "closing.step_no - edge + 1 AS snapshots",
            "closing.step_no = last_step_no AS at_end",
        )
    )
