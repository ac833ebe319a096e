"""Append-only Parquet logs for requests, rejects, unmatched inputs and watermarks."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.runtime import empty_dataframe, exists


def read_journal(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all log entries. A missing log is treated as empty; a corrupt one raises on read."""
    if not exists(spark, path):
        return empty_dataframe(spark, schema)
    strict_reader = spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    return strict_reader.schema(schema).parquet(path)


def append(entries: DataFrame, path: str) -> None:
    """Append entries to a log, rebalancing partitions to avoid small files."""
    entries.hint("rebalance").write.mode("append").parquet(path)


def append_new(entries: DataFrame, path: str) -> None:
    """Append only the entries not already in the log, so that reruns are idempotent."""
    spark = entries.sparkSession
    if exists(spark, path):
        entries = entries.subtract(spark.read.schema(entries.schema).parquet(path))
        if entries.isEmpty():
            return
    append(entries, path)
