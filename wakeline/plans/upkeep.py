"""Maintenance jobs: compaction, export and quarantine. Each writes to a new location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.quality import with_failed_checks
from wakeline.operators.typed import to_published_schema
from wakeline.runtime import small_splits_conf, settings
from wakeline.schemas import (
    LINE_KEY,
    PUBLISHED_COLUMN_NAMES,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    schema_ddl,
)
from wakeline.sources.silver import read_partitioned, write_partitioned, write_silver

COMPACT_LAYOUT = "report_month"


def deduplicate_silver(silver_df: DataFrame) -> DataFrame:
    """Deduplicate replayed rows on ``LINE_KEY``, adding each key's row count as ``copies``."""
    value_struct = F.struct(*(name for name in SILVER_COLUMNS if name not in LINE_KEY))
    return (
        silver_df.groupBy(LINE_KEY)
        .agg(F.any_value(value_struct).alias("line"), F.count("*").alias("copies"))
        .select(*LINE_KEY, "line.*", "copies")
    )


def compact_silver(
    silver_df: DataFrame, output_path: str, layout: str = COMPACT_LAYOUT
) -> DataFrame:
    """Deduplicate and compact silver into a new table, and return the written table.

    The source table is never modified, so an interrupted job leaves it intact. Subsequent loads
    can write to the new table.
    """
    write_silver(
        deduplicate_silver(silver_df), output_path, layout, mode="errorifexists"
    )
    return read_partitioned(
        silver_df.sparkSession, output_path, f"{SILVER_SCHEMA}, copies bigint"
    )


def export_leaderboard(silver_df: DataFrame, output_path: str) -> DataFrame:
    """Export silver as plain Parquet for external consumers, and return the written table.

    The output is deduplicated, uses the 22 published column names and is partitioned by report time.
    """
    published_df = to_published_schema(deduplicate_silver(silver_df))
    write_partitioned(
        published_df,
        output_path,
        PUBLISHED_COLUMN_NAMES["report_time"],
        "errorifexists",
    )
    return read_partitioned(
        silver_df.sparkSession, output_path, schema_ddl(published_df)
    )


def quarantine_bad_reports(bronze_df: DataFrame, output_path: str) -> DataFrame:
    """Partition raw bronze rows into ``verdict=passed`` and ``verdict=quarantined``.

    A single write creates both partitions under ``output_path``, so each row lands in exactly one.
    Returns the quarantined rows and their ``reasons``, read back from the output.
    """
    spark = bronze_df.sparkSession
    checked_df = with_failed_checks(bronze_df)
    verdict = F.when(F.col("reasons") == "", "passed").otherwise("quarantined")
    # Keep a writer open per output partition to avoid sorting each task's rows by verdict.
    with small_splits_conf(spark), settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": 3}
    ):
        checked_df.withColumn("verdict", verdict).write.partitionBy("verdict").parquet(
            output_path
        )
    return read_partitioned(
        spark, f"{output_path}/verdict=quarantined", schema_ddl(checked_df)
    )
