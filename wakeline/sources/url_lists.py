"""Per-feed URL lists, stored as text files that an operator can read and edit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.runtime import empty_dataframe, exists
from wakeline.sources.objects import (
    split_into_byte_ranges,
    read_objects,
    write_lines,
    write_objects,
)

PART_BYTES = 16 << 20


def _url_list_file_name() -> Column:
    return F.format_string("feed-%d.txt", "feed_id").alias("source_file")


def scan_url_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``feed_id``, ``path`` and ``size_bytes`` of each non-empty list without opening it."""
    if not exists(spark, folder):
        return empty_dataframe(spark, "feed_id bigint, path string, size_bytes bigint")
    file_name = F.col("_metadata.file_name")
    feed_id = F.regexp_extract(file_name, r"\Afeed-(-?\d+)\.txt\z", 1).try_cast(
        "bigint"
    )
    return (
        spark.read.load(folder, "binaryFile")
        .select(
            feed_id.alias("feed_id"),
            file_name.alias("path"),
            F.col("length").alias("size_bytes"),
        )
        .filter("feed_id IS NOT NULL")
    )


def read_url_lists(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the scanned URL lists in line-aligned splits, so large files are read in parallel.

    Returns ``feed_id``, the split's text as ``urls``, and ``first_pos``, an offset greater than
    the position of any line in earlier splits.
    """
    splits_df = split_into_byte_ranges(listing_df, PART_BYTES).withColumn(
        "size_bytes", F.coalesce("end", "size_bytes") - F.col("start")
    )
    # A string has fewer than 2 ** 31 bytes, and so fewer lines, so positions cannot overlap.
    first_pos = F.shiftleft(F.floor(F.col("start") / PART_BYTES), 31)
    return read_objects(splits_df, folder).select(
        "feed_id",
        F.col("content").cast("string").alias("urls"),
        first_pos.alias("first_pos"),
    )


def save_manifest(manifest_df: DataFrame, folder: str) -> None:
    """Write each feed's URLs in time order. Existing lists are never overwritten, even if empty."""
    lines_df = manifest_df.select(
        _url_list_file_name(),
        F.col("file_ts").alias("position"),
        F.col("url").alias("line"),
    )
    write_lines(lines_df, folder)


def import_url_lists(queues_df: DataFrame, folder: str) -> None:
    """Import external URL lists from rows of ``feed_id`` and ``urls``."""
    write_objects(
        queues_df.select(_url_list_file_name(), F.col("urls").alias("content")), folder
    )
