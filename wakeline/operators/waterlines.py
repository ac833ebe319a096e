"""Track the highest snapshot key loaded for each race and classify files against it.

A watermark here is a batch high-water mark, not a Structured Streaming event-time watermark.
It is held in the ``waterline`` column. Keys are compared as strings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.cells import strip
from wakeline.functions.clock import to_epoch_hour
from wakeline.functions.keys import KEY_PATTERN, INITIAL_HIGH_WATER_MARK
from wakeline.operators.groups import join_salted
from wakeline.operators.typed import with_snapshot_key
from wakeline.schemas import RACE_SNAPSHOT_KEY

# A single snapshot key for all races, or a DataFrame with race_id and waterline columns.
Watermark = str | DataFrame


def current_watermarks(watermark_log: DataFrame) -> DataFrame:
    """Return each race's highest valid logged mark as ``waterline``, regardless of write order."""
    mark = strip("mark")
    max_valid_mark = F.max(F.when(mark.rlike(rf"\A{KEY_PATTERN}\z"), mark))
    return watermark_log.groupBy("race_id").agg(
        F.coalesce(max_valid_mark, F.lit(INITIAL_HIGH_WATER_MARK)).alias("waterline")
    )


def with_watermark(df: DataFrame, watermark: Watermark) -> DataFrame:
    """Add each race's watermark as a ``waterline`` column. ``df`` must contain ``file_ts``."""
    if isinstance(watermark, str):
        return df.withColumn("waterline", F.lit(watermark))
    joined = join_salted(df, watermark, ["race_id"], "file_ts", "left")
    return joined.fillna({"waterline": INITIAL_HIGH_WATER_MARK})


def is_new() -> Column:
    """Check whether ``file_ts`` is strictly above ``waterline``. Null without a snapshot key."""
    return F.expr("file_ts > waterline")


def filter_after_watermark(df: DataFrame, watermark: Watermark) -> DataFrame:
    """Return the rows from snapshots newer than the watermark."""
    return with_watermark(df, watermark).filter(is_new()).drop("waterline")


def _files(bronze_rows: DataFrame) -> DataFrame:
    """Aggregate to one row per file, so names are parsed and joined per file instead of per row."""
    files = bronze_rows.groupBy("race_id", "source_file")
    return with_snapshot_key(
        files.agg(
            F.count("*").alias("row_count"), F.max("modified_at").alias("arrived_at")
        )
    )


def classify_files(bronze_rows: DataFrame, watermark: Watermark) -> DataFrame:
    """Classify each bronze file by snapshot key as ``new``, ``old`` or ``stray`` (no key)."""
    disposition = F.when(is_new(), "new").when(~is_new(), "old").otherwise("stray")
    return with_watermark(_files(bronze_rows), watermark).select(
        "race_id",
        "source_file",
        "row_count",
        "date_part",
        "time_part",
        "file_ts",
        "waterline",
        disposition.alias("disposition"),
    )


def compute_next_watermarks(bronze_rows: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the watermark before and after loading new rows, for each race in either input.

    Rows are aggregated to one per snapshot before being joined to the watermarks.
    """
    should_load = F.expr("file_ts > old_mark")
    return (
        _files(bronze_rows)
        .groupBy(RACE_SNAPSHOT_KEY)
        .agg(F.count("*").alias("files"), F.sum("row_count").alias("row_count"))
        .join(watermarks, "race_id", "full")
        .withColumn("old_mark", F.coalesce("waterline", F.lit(INITIAL_HIGH_WATER_MARK)))
        .groupBy("race_id", "old_mark")
        .agg(
            F.greatest(F.max("file_ts"), "old_mark").alias("new_mark"),
            F.sum(F.when(should_load, F.col("files")).otherwise(0)).alias("new_files"),
            F.sum(F.when(should_load, F.col("row_count")).otherwise(0)).alias(
                "new_rows"
            ),
        )
    )


def find_late_files(bronze_rows: DataFrame) -> DataFrame:
    """Find late-arriving files, whose key is at or below the watermark of an earlier hour's load.

    The running maximum processes one row per race and hour, regardless of the number of files.
    """
    files = (
        _files(bronze_rows)
        .filter("file_ts IS NOT NULL")
        .withColumn("hour", to_epoch_hour(F.col("arrived_at")))
    )
    earlier_hours = (
        Window.partitionBy("race_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_watermarks = files.groupBy("race_id", "hour").agg(
        F.max(F.max("file_ts")).over(earlier_hours).alias("blocking_mark")
    )
    return (
        files.join(hourly_watermarks, ["race_id", "hour"])
        .filter("file_ts <= blocking_mark")
        .select(
            "race_id",
            "source_file",
            "file_ts",
            "arrived_at",
            "blocking_mark",
            "row_count",
        )
    )
