"""Read and write the silver table, which stores typed reports as partitioned Parquet."""

import secrets
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.keys import snapshot_key
from wakeline.operators.spans import filter_to_increment_range
from wakeline.runtime import (
    children,
    empty_dataframe,
    exists,
    make_folder,
    small_files_conf,
    glob_exists,
    settings,
)
from wakeline.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from wakeline.sources.journal import read_journal
from wakeline.sources.objects import with_path
from wakeline.sources.rewrite import rewrite_without

# Supported partition columns and their SQL expressions, finest granularity first.
LAYOUTS = {
    "report_time": "report_time",
    "report_day": "CAST(report_time AS DATE)",
    "report_month": "left(CAST(report_time AS STRING), 7)",
}
DEFAULT_LAYOUT = "report_time"

# The file stream source requires the partition column to come last.
_STORED_SCHEMA = f"load_no bigint, {SILVER_SCHEMA}"
_FILES_SCHEMA = "source_file string, file_ts string, issue bigint, held array<string>"
_LEDGER_SCHEMA = (
    "source_file string, file_ts string, issue bigint, load_no bigint, month string"
)


def write_partitioned(df: DataFrame, path: str, partition_col: str, mode: str) -> None:
    """Write Parquet partitioned by ``partition_col``.

    Rebalancing writes one file per small partition and splits skewed partitions across tasks.
    AQE coalescing is disabled because small partitions are bound by file count, not data size.
    """
    writer = (
        df.hint("rebalance", F.col(partition_col))
        .write.mode(mode)
        .partitionBy(partition_col)
    )
    # Reusing an attempt ID would also commit the task output left behind by a killed job.
    writer = writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        writer.parquet(path)


def with_partition(reports_df: DataFrame, layout: str) -> DataFrame:
    """Add the partition column for ``layout``, which must be a key of ``LAYOUTS``."""
    return reports_df.withColumn(layout, F.expr(LAYOUTS[layout]))


def write_silver(
    reports_df: DataFrame, path: str, layout: str = DEFAULT_LAYOUT, mode: str = "append"
) -> None:
    """Write typed reports partitioned by ``layout``. Null times go to the default partition."""
    write_partitioned(with_partition(reports_df, layout), path, layout, mode)


def read_partitioned(
    spark: SparkSession, path: str, schema: str, with_files: bool = False
) -> DataFrame:
    """Read partitioned Parquet with an explicit schema, so partition timestamps stay timezone-naive.

    If ``with_files`` is set, add the ``path`` of each row's data file.
    """
    empty_df = empty_dataframe(
        spark, f"{schema}, path string" if with_files else schema
    )
    if not exists(spark, path):
        return empty_df
    with small_files_conf(spark):
        df = spark.read.schema(schema).parquet(path)
    return (with_path(df, path) if with_files else df).select(empty_df.columns)


@dataclass(frozen=True)
class SilverTable:
    """Silver table, loaded incrementally by source file and readable as plain Parquet between loads.

    A load records its source files, appends their rows with its ``load_no``, and commits. It then
    deletes superseded rows from the affected data files and adds the source files to a ledger.
    The ledger tracks which files are loaded, so loading new files never scans the table.

    If a load is interrupted, :meth:`read` returns the pre-load state, or the post-load state if it
    had committed. The next load rolls it back or forward on disk. Concurrent writers are not
    supported.
    """

    spark: SparkSession
    path: str
    layout: str = DEFAULT_LAYOUT

    def read(self) -> DataFrame:
        """Return the current reports. This is a plain Parquet scan unless a load is in progress."""
        return self._current(self._stored_rows())

    def stream(self) -> DataFrame:
        """Stream the current reports, then those of later loads. Emitted rows cannot be retracted."""
        make_folder(self.spark, self.path)
        empty_df = with_partition(
            empty_dataframe(self.spark, _STORED_SCHEMA), self._layout_in_use()
        )
        return self._current(
            self.spark.readStream.schema(empty_df.schema).parquet(self.path)
        )

    def compare(self, files_df: DataFrame) -> DataFrame:
        """Compare rows of ``source_file``, ``file_ts`` and ``issue`` against the ledger.

        Adds ``differs``, which flags a changed file version (``issue``), and ``held``, the min and
        max snapshot keys of the file's existing rows (null for a new file). Only the ledger
        partitions in the files' month range are read.
        """
        self._settle()
        has_ledger = exists(self.spark, f"{self._ledger_path}/_SUCCESS")
        if not has_ledger and exists(self.spark, self.path):
            # One-time backfill from the existing rows for a table written without a ledger.
            existing_df = (
                self._stored_rows().select("source_file", "file_ts").distinct()
            )
            self._enter(existing_df.withColumn("issue", F.lit(None).cast("long")), 0)
        latest_version = F.max_by(F.struct("issue"), "load_no").alias("loaded")
        key_range = F.array(F.min("file_ts"), F.max("file_ts")).alias("held")
        loaded_df = (
            self._ledger_around(files_df)
            .groupBy("source_file")
            .agg(latest_version, key_range)
        )
        return files_df.join(loaded_df, "source_file", "left").selectExpr(
            *files_df.columns, "held", "NOT issue <=> loaded.issue AS differs"
        )

    def replace_files(self, compared_df: DataFrame, reports_df: DataFrame) -> None:
        """Replace all rows of the files just returned by :meth:`compare` with ``reports_df``."""
        load_no = self._last_load() + 1
        files_df = compared_df.select(
            empty_dataframe(self.spark, _FILES_SCHEMA).columns
        )
        files_df.write.parquet(self._step(load_no, "files"))
        load_df = reports_df.select(
            *SILVER_COLUMNS, F.lit(load_no).cast("long").alias("load_no")
        )
        write_silver(load_df, self.path, self._layout_in_use())
        make_folder(self.spark, self._step(load_no, "committed"))
        self._settle()

    def _current(self, df: DataFrame) -> DataFrame:
        if load_no := self._unsettled_load():
            in_pending_load = df["load_no"].eqNullSafe(load_no)
            if exists(self.spark, self._step(load_no, "committed")):
                files_df = self._files(load_no)
                is_superseded = (
                    df["source_file"] == files_df["source_file"]
                ) & ~in_pending_load
                df = df.join(files_df, is_superseded, "left_anti")
            else:
                df = df.filter(~in_pending_load)
        return df.select(*SILVER_COLUMNS)

    def _settle(self) -> None:
        """Finalize the last load if it committed, otherwise roll it back. Both are idempotent."""
        if not (load_no := self._unsettled_load()):
            return
        in_pending_load = F.col("load_no").eqNullSafe(load_no)
        if exists(self.spark, self._step(load_no, "committed")):
            files_df = self._files(load_no)
            if not (reloaded_df := files_df.filter("held IS NOT NULL")).isEmpty():
                rewrite_without(
                    self._rows_of(reloaded_df).filter(~in_pending_load), self.path
                )
            self._enter(files_df, load_no)
        else:
            rewrite_without(self._stored_rows().filter(in_pending_load), self.path)
        make_folder(self.spark, self._step(load_no, "settled"))

    def _rows_of(self, files_df: DataFrame) -> DataFrame:
        """Return the given files' stored rows, using Parquet statistics to skip other snapshots."""
        keys_df = files_df.select(F.explode("held").alias("file_ts"))
        in_range_df = filter_to_increment_range(self._stored_rows(), keys_df, "file_ts")
        return in_range_df.join(files_df, "source_file", "left_semi")

    def _stored_rows(self) -> DataFrame:
        return read_partitioned(self.spark, self.path, _STORED_SCHEMA, with_files=True)

    def _layout_in_use(self) -> str:
        """Detect the existing partition layout. ``layout`` applies only to new tables."""
        other_layouts = (name for name in LAYOUTS if name != self.layout)
        detected = (
            name
            for name in other_layouts
            if glob_exists(self.spark, f"{self.path}/{name}=*")
        )
        return next(detected, self.layout)

    def _last_load(self) -> int:
        return max(
            map(int, children(self.spark, f"{self.path}/_loads/steps")), default=0
        )

    def _unsettled_load(self) -> int:
        """Return the number of the in-progress or interrupted load, or 0 if there is none."""
        load_no = self._last_load()
        return 0 if exists(self.spark, self._step(load_no, "settled")) else load_no

    def _step(self, load_no: int, step: str) -> str:
        return f"{self.path}/_loads/steps/{load_no}/{step}"

    def _files(self, load_no: int) -> DataFrame:
        return read_journal(self.spark, self._step(load_no, "files"), _FILES_SCHEMA)

    @property
    def _ledger_path(self) -> str:
        return f"{self.path}/_loads/ledger"

    def _ledger_around(self, files_df: DataFrame) -> DataFrame:
        ledger_df = read_journal(self.spark, self._ledger_path, _LEDGER_SCHEMA)
        if not exists(self.spark, self._ledger_path):
            return ledger_df
        return filter_to_increment_range(
            ledger_df, files_df.withColumn("month", _snapshot_month()), "month"
        )

    def _enter(self, files_df: DataFrame, load_no: int) -> None:
        entries_df = files_df.select("source_file", "file_ts", "issue").withColumns(
            {"load_no": F.lit(load_no).cast("long"), "month": _snapshot_month()}
        )
        writer = entries_df.hint("rebalance", F.col("month")).write.partitionBy("month")
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer_with_marker.mode("append").parquet(self._ledger_path)


def _snapshot_month() -> Column:
    return F.substring(snapshot_key("source_file"), 1, 6)
