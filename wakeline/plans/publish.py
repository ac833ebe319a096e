"""Job that publishes reports as a plain Parquet table for external consumers to read directly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.keys import INITIAL_HIGH_WATER_MARK
from wakeline.operators.reissues import fingerprint
from wakeline.operators.typed import to_silver
from wakeline.operators.waterlines import is_new
from wakeline.plans.increment import from_table
from wakeline.plans.state import StatePaths
from wakeline.runtime import small_files_conf, materialize, scratch_scope
from wakeline.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from wakeline.sources.journal import append_new
from wakeline.sources.rewrite import rewrite_without
from wakeline.sources.silver import read_partitioned, write_silver


def refresh_published(
    delivery: DataFrame,
    table_path: str,
    state: str,
    long_names: DataFrame | None = None,
) -> DataFrame:
    """Parse a batch of bronze rows and replace the published rows of each of its source files.

    The table contains only one partition folder per report time. New rows are written before old
    ones are deleted, so an interruption loses no data and the next run removes any duplicates.
    Unchanged files are skipped. Files without a snapshot key are logged in ``state``.

    Returns the distinct ``report_time`` values of the incoming and replaced rows.
    """
    spark = delivery.sparkSession
    with small_files_conf(spark), scratch_scope(spark) as persist_result:
        increment = from_table(delivery, INITIAL_HIGH_WATER_MARK, is_new())
        append_new(increment.strays, StatePaths(state).strays)
        incoming = materialize(to_silver(increment.read(increment.files), long_names))
        existing = read_partitioned(spark, table_path, SILVER_SCHEMA, with_files=True)
        replaced = materialize(
            existing.join(increment.files, "source_file", "left_semi")
        )

        changed_files = materialize(
            _fingerprints(incoming).subtract(_fingerprints(replaced))
        )
        if not changed_files.isEmpty():
            write_silver(
                incoming.join(changed_files, "source_file", "left_semi"), table_path
            )
            rewrite_without(
                replaced.join(changed_files, "source_file", "left_semi"), table_path
            )
        report_times = incoming.select("report_time").union(
            replaced.select("report_time")
        )
        return persist_result(report_times.distinct())


def read_published(report_times: DataFrame, table_path: str) -> DataFrame:
    """Read the published table, flagging rows that match ``report_times`` as ``touched``."""
    reports = read_partitioned(report_times.sparkSession, table_path, SILVER_SCHEMA)
    flags = report_times.select(
        F.col("report_time").alias("at"), F.lit(True).alias("touched")
    )
    flagged = reports.join(flags, F.expr("report_time <=> at"), "left")
    return flagged.drop("at").fillna({"touched": False})


def _fingerprints(reports: DataFrame) -> DataFrame:
    return reports.groupBy("source_file").agg(
        fingerprint(*SILVER_COLUMNS).alias("fingerprint")
    )
