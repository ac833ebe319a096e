"""Detection of republished data: corrected files, resent snapshots and stale reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.keys import extract_feed_label
from wakeline.operators.ordered import GroupOrder, apply_per_group, with_run_number
from wakeline.operators.series import reports
from wakeline.operators.typed import with_snapshot_key
from wakeline.runtime import fits_broadcast, materialize
from wakeline.schemas import BOAT_KEY, BRONZE_COLUMNS, LINE_KEY, VALUE_COLUMNS


def fingerprint(*columns: str) -> Column:
    """Return an order-independent checksum aggregate: the row count and the sum of row hashes."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.struct(F.count("*"), F.sum(row_hash.cast("decimal(20, 0)")))


def _filter_to_keys(
    layers: list[DataFrame], join_key: Column, keys: DataFrame
) -> list[DataFrame]:
    """Semi-join each layer to ``keys``, or skip filtering if ``keys`` is too large to broadcast."""
    filter_keys = materialize(keys.toDF("wanted"))
    if not fits_broadcast(filter_keys):
        return layers
    return [
        df.join(F.broadcast(filter_keys), join_key == F.col("wanted"), "left_semi")
        for df in layers
    ]


def filter_to_shared_files(bronze: DataFrame, silver: DataFrame) -> list[DataFrame]:
    """Filter bronze and silver to the files present in both, shuffling only file name hashes.

    This is a best-effort prefilter for comparisons: all shared files are kept, but others may remain.
    """
    file_id = F.xxhash64("source_file")
    bronze_ids, silver_ids = (
        df.select(file_id.alias("file_id")).distinct() for df in (bronze, silver)
    )
    return _filter_to_keys(
        [bronze, silver], file_id, bronze_ids.join(silver_ids, "file_id")
    )


def _block() -> Column:
    """Return the block ID shared by 64 consecutive lines of a file."""
    return F.xxhash64("source_file", F.shiftright(F.col("row_no").cast("long"), 6))


def _find_candidate_blocks(typed_bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Find blocks present in both layers with mismatched fingerprints or duplicate lines.

    Two versions of a line can differ from each other even when both layers contain both versions.
    """

    def summarize_blocks(df: DataFrame, alias: str) -> DataFrame:
        distinct_line_count = F.bit_count(
            F.bit_or(F.expr("shiftleft(1L, int(row_no & 63))"))
        )
        summaries = df.groupBy(_block().alias("block")).agg(
            fingerprint(*LINE_KEY, *VALUE_COLUMNS).alias("content"),
            (F.count("row_no") > distinct_line_count).alias("repeats"),
        )
        return summaries.alias(alias)

    return (
        summarize_blocks(typed_bronze, "issued")
        .join(summarize_blocks(silver, "loaded"), "block")
        .filter("issued.content <> loaded.content OR issued.repeats")
        .select("block")
    )


def find_corrections(typed_bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Diff bronze and silver, returning the changed line count and first row per file and column.

    Corrections are rare, so blocks of lines are compared by fingerprint first, and only values
    in candidate blocks are shuffled. If there are too many candidates to broadcast, all lines
    are compared by value. Both layers are scanned twice, so they should be materialized.
    """
    layers = [typed_bronze, silver]
    bronze_candidates, silver_candidates = _filter_to_keys(
        layers, _block(), _find_candidate_blocks(*layers)
    )

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*LINE_KEY, F.struct(*VALUE_COLUMNS).alias(alias))

    diff_exprs = (
        f"IF(loaded.{name} <=> issued.{name}, NULL, '{name}')" for name in VALUE_COLUMNS
    )
    return (
        pack_values(bronze_candidates, "issued")
        .join(pack_values(silver_candidates, "loaded"), LINE_KEY)
        .withColumn(
            "column_name", F.explode(F.array_compact(F.array(*map(F.expr, diff_exprs))))
        )
        .groupBy("source_file", "column_name")
        .agg(
            F.count_distinct("row_no").alias("changed_lines"),
            F.min("row_no").alias("first_row"),
        )
    )


def resent_snapshots(bronze: DataFrame) -> DataFrame:
    """Find snapshots a feed delivered under multiple file names, and flag whether contents match."""
    files = bronze.groupBy("race_id", "source_file").agg(
        fingerprint("row_no", *BRONZE_COLUMNS).alias("content"),
        F.struct(F.max("modified_at"), "source_file").alias("arrival"),
    )
    return (
        with_snapshot_key(files)
        .filter("file_ts IS NOT NULL")
        .groupBy("race_id", "file_ts", extract_feed_label("source_file").alias("feed"))
        .agg(
            F.min("arrival")["source_file"].alias("first_file"),
            F.max("arrival")["source_file"].alias("last_file"),
            F.count("*").alias("files"),
            (F.min("content") == F.max("content")).alias("identical"),
        )
        .filter("files > 1")
        .drop("feed")
    )


def frozen_reports(silver: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots in which a boat's position and time of day are unchanged.

    When a beacon sends no update, the leaderboard repeats the last report. Silver assigns it a
    new date after midnight, so the date is excluded from the comparison.
    """
    position_and_time = F.struct(
        "latitude", "longitude", F.hour("report_time"), F.minute("report_time")
    )

    def summarize_runs(df: DataFrame, group_order: GroupOrder) -> DataFrame:
        complete_reports = reports(df, "latitude", "longitude", "report_time").dropna()
        return (
            with_run_number(
                complete_reports, group_order, "file_ts", position_and_time, "run"
            )
            .groupBy(*BOAT_KEY, "run")
            .agg(
                F.min("file_ts").alias("first_ts"),
                F.max("file_ts").alias("last_ts"),
                F.count("*").alias("snapshots"),
                F.max_by("next", "file_ts").alias("resumed_ts"),
            )
        )

    return (
        apply_per_group(silver, BOAT_KEY, summarize_runs)
        .filter("snapshots > 1")
        .drop("run")
    )
