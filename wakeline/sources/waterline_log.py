"""Append-only log of monotonically increasing high watermarks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.schemas import WATERMARK_SCHEMA
from wakeline.sources.journal import append, read_journal


def read_watermark_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the watermark log. A missing log means an initial load; an unreadable log raises."""
    # Fail on nulls: another table's files would otherwise look like races that were never loaded.
    invalid_log_error = F.raise_error(f"{path} is no waterline log")
    validated_cols = {
        name: F.coalesce(name, invalid_log_error) for name in ("race_id", "mark")
    }
    return read_journal(spark, path, WATERMARK_SCHEMA).withColumns(validated_cols)


def store_waterlines(updates_df: DataFrame, path: str) -> None:
    """Append a watermark for each ``race_id`` whose ``new_mark`` exceeds its ``old_mark``."""
    entries_df = updates_df.filter("new_mark > old_mark").select(
        "race_id",
        F.col("new_mark").alias("mark"),
        F.localtimestamp().alias("stored_at"),
    )
    append(entries_df, path)
