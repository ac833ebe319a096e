"""Jobs that load bronze data into the typed silver table.

Loads are idempotent: each replaces whole files and commits its watermarks last. Rerunning an
interrupted load selects the same files, skips those already up to date in silver, and leaves
exactly one copy of each row.
"""

import re
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.keys import KEY_PATTERN, INITIAL_HIGH_WATER_MARK
from wakeline.operators.races import RaceLookup, single_race
from wakeline.operators.reissues import fingerprint
from wakeline.operators.typed import to_silver
from wakeline.operators.waterlines import (
    Watermark,
    current_watermarks,
    is_new,
    compute_next_watermarks,
    with_watermark,
)
from wakeline.plans.gold import update_gold
from wakeline.plans.increment import Increment, from_files, from_table
from wakeline.plans.state import StatePaths
from wakeline.runtime import small_splits_conf, small_files_conf, materialize
from wakeline.schemas import BRONZE_ROWS_SCHEMA
from wakeline.sources.bronze import list_bronze_files
from wakeline.sources.journal import append_new
from wakeline.sources.silver import DEFAULT_LAYOUT, SilverTable
from wakeline.sources.waterline_log import read_watermark_log, store_waterlines


@dataclass(frozen=True)
class LoadOptions:
    """Options for reading bronze and writing silver.

    Attributes:
        bronze_format: ``csv`` for a folder of files, ``parquet`` for a table of bronze rows.
        races: maps each CSV file to its race. By default all files belong to a single race.
        long_names: sailor names with more than two words, in a ``sailor`` column.
        layout: the partition column of a new silver table.
        gold: optional path at which to maintain the latest positions and daily summary tables.
    """

    bronze_format: Literal["csv", "parquet"] = "csv"
    races: RaceLookup = single_race
    long_names: DataFrame | None = None
    layout: str = DEFAULT_LAYOUT
    gold: str | None = None


DEFAULT_OPTIONS = LoadOptions()


def incremental_load(
    spark: SparkSession,
    bronze: str,
    silver: str,
    state: str,
    waterline: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the bronze files newer than their race's watermark, or than ``waterline`` if given.

    Returns the selected files. If there are none, silver and the watermarks are unchanged.
    Passing ``waterline`` forces a reload, so even unchanged files are reprocessed.
    """
    if waterline is not None and not re.fullmatch(KEY_PATTERN, waterline, re.ASCII):
        raise ValueError(f"A waterline is written yyyyMMdd_HHmmss, not {waterline!r}.")
    watermarks = _read_watermarks(spark, state)
    with small_files_conf(spark):
        increment = _read_increment(
            spark, bronze, options, waterline or watermarks, is_new()
        )
        store_increment(increment, silver, state, options, again=waterline is not None)
    if not increment.files.isEmpty():
        latest_keys = increment.files.groupBy("race_id").agg(
            F.max("file_ts").alias("file_ts")
        )
        updates = with_watermark(latest_keys, watermarks).toDF(
            "race_id", "new_mark", "old_mark"
        )
        store_waterlines(updates, StatePaths(state).waterlines)
    return increment.files


def rebuild_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    state: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run a full reload from bronze, ignoring the stored watermarks. Returns the files loaded."""
    return incremental_load(
        spark, bronze, silver, state, INITIAL_HIGH_WATER_MARK, options
    )


def backfill_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    state: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Backfill late and corrected files at or below the watermarks, which are not advanced.

    Files are compared with silver's ledger by size and modification time, and only those that
    differ are read, so a repeated backfill neither parses rows nor scans silver. Returns each
    ``source_file`` with its ``origin`` (``added`` or ``replaced``) and a ``differs`` flag.
    """
    watermarks = _read_watermarks(spark, state)
    with small_files_conf(spark):
        increment = _read_increment(spark, bronze, options, watermarks, ~is_new())
        comparison = store_increment(increment, silver, state, options)
    origin = "IF(held IS NULL, 'added', 'replaced') AS origin"
    return comparison.selectExpr("source_file", "file_ts", origin, "differs")


def advance_waterlines(bronze_rows: DataFrame, state: str) -> DataFrame:
    """Advance the stored watermarks to cover ``bronze_rows`` that were loaded by other means.

    Returns each race's old and new watermark. Only watermarks that changed are logged.
    """
    updates = materialize(
        compute_next_watermarks(
            bronze_rows, _read_watermarks(bronze_rows.sparkSession, state)
        )
    )
    store_waterlines(updates, StatePaths(state).waterlines)
    return updates


def store_increment(
    increment: Increment,
    silver: str,
    state: str,
    options: LoadOptions,
    again: bool = False,
) -> DataFrame:
    """Parse and write new or changed files to silver, or all files if ``again`` is set.

    Files without a snapshot key are logged first. Returns the result of
    :meth:`SilverTable.compare` from before the write.
    """
    append_new(increment.strays, StatePaths(state).strays)
    table = SilverTable(increment.files.sparkSession, silver, options.layout)
    comparison = materialize(
        table.compare(_with_file_version(increment.files, options))
    )
    pending = comparison if again else comparison.filter("differs")
    if pending.isEmpty():
        return comparison
    bronze_rows = increment.read(
        increment.files.join(pending, "source_file", "left_semi")
    )
    reports = to_silver(bronze_rows, options.long_names)
    if options.gold:
        # Update gold first: once the files are in silver, a restarted load would skip them.
        reports = materialize(reports)
        update_gold(
            options.gold,
            table.read(),
            pending.select("source_file", "file_ts"),
            reports,
        )
    with small_splits_conf(table.spark):
        table.replace_files(pending, reports)
    return comparison


def _with_file_version(files: DataFrame, options: LoadOptions) -> DataFrame:
    """Compute each file's version as ``issue``, a hash of everything its silver rows depend on."""
    names_hash = F.lit(None)
    if options.long_names is not None:
        names_hash = options.long_names.agg(fingerprint("sailor")).scalar()
    version_hash = F.xxhash64(F.bit_xor(F.xxhash64("race_id", "stamp")), names_hash)
    return files.groupBy("source_file", "file_ts").agg(version_hash.alias("issue"))


def _read_watermarks(spark: SparkSession, state: str) -> DataFrame:
    return current_watermarks(read_watermark_log(spark, StatePaths(state).waterlines))


def _read_increment(
    spark: SparkSession,
    bronze: str,
    options: LoadOptions,
    waterline: Watermark,
    wanted: Column,
) -> Increment:
    if options.bronze_format == "csv":
        return from_files(
            list_bronze_files(spark, bronze), bronze, options.races, waterline, wanted
        )
    return from_table(
        spark.read.schema(BRONZE_ROWS_SCHEMA).parquet(bronze), waterline, wanted
    )
