"""Bronze layer I/O: one CSV file per workbook, with a header and string-only columns.

Files are read in line-aligned splits, so large files are processed in parallel. A leaderboard fits
in a single split, so its lines are parsed and numbered without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.keys import bronze_key
from wakeline.runtime import exists, materialize, small_batches_conf
from wakeline.schemas import BRONZE_CSV_OPTIONS, BRONZE_SCHEMA
from wakeline.sources.objects import (
    copy_objects,
    split_into_byte_ranges,
    list_objects,
    read_objects,
    estimate_read_tasks,
    with_object_writes,
)

PART_BYTES = 16 << 20

# Subfolder for the CSV of each workbook whose bronze key could collide with another workbook's.
# Load jobs do not read it.
_CONTESTED = "_contested/by_workbook"

# Matches the checksum sidecar files that Hadoop writes on a local filesystem.
_CHECKSUM = r"(\A|/)\.[^/]+\.crc\z"


def list_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files of any name or origin under ``folder``, except checksums and collision copies."""
    path = F.col("path")
    is_excluded = path.startswith(f"{_CONTESTED}/") | path.rlike(_CHECKSUM)
    return list_objects(spark, folder).filter(~is_excluded)


def read_records(files_df: DataFrame, folder: str) -> DataFrame:
    """Parse the files in a materialized listing into 20 positional fields and a 0-based ``row_no``.

    Lines end with LF or CRLF. Empty lines are skipped, and each file's first non-empty line is
    always dropped as the header. Short records are padded with nulls and extra fields are dropped.
    Columns added to the listing are passed through.
    """
    extra_cols = [
        c for c in files_df.columns if c not in ("path", "size_bytes", "modified_at")
    ]
    size = F.col("size_bytes")
    num_files, total_bytes, max_bytes = files_df.agg(
        F.count("*"), F.sum(size), F.max(size)
    ).first()
    num_tasks = estimate_read_tasks(
        files_df.sparkSession, num_files + (total_bytes or 0) // PART_BYTES, total_bytes
    )
    parts = split_into_byte_ranges(files_df, PART_BYTES).select(
        *extra_cols, "path", "start", "end", F.lit(0).alias("lines_before")
    )
    if (max_bytes or 0) > PART_BYTES:
        parts = _with_line_offsets(parts.drop("lines_before"), folder, num_tasks)
    fields = F.from_csv("line", BRONZE_SCHEMA, BRONZE_CSV_OPTIONS)
    return (
        read_objects(parts, folder, num_tasks)
        .select(
            *extra_cols,
            "lines_before",
            F.posexplode(_split_lines()).alias("line_no", "line"),
        )
        .withColumn("row_no", F.expr("int(lines_before + line_no - 1)"))
        .filter("row_no >= 0")
        .select(*extra_cols, "row_no", fields.alias("fields"))
        .select(*extra_cols, "row_no", "fields.*")
    )


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all bronze files under ``folder``."""
    return read_records(materialize(list_bronze_files(spark, folder)), folder)


def _split_lines() -> Column:
    text = F.replace(F.col("content").cast("string"), F.lit("\r\n"), F.lit("\n"))
    return F.array_remove(F.split(text, "\n"), "")


def _with_line_offsets(parts: DataFrame, folder: str, num_tasks: int) -> DataFrame:
    """Add each split's line offset as ``lines_before``, shuffling line counts but not content."""
    non_final_df = parts.filter("end IS NOT NULL").select("path", "start", "end")
    counts_df = read_objects(non_final_df, folder, num_tasks).withColumn(
        "n", F.size(_split_lines())
    )
    offset = F.sum("n").over(Window.partitionBy("path").orderBy("end"))
    offsets_df = counts_df.select(
        "path", F.col("end").alias("start"), offset.alias("lines_before")
    )
    return parts.join(offsets_df, ["path", "start"], "left").fillna({"lines_before": 0})


def _has_key_collision(key: Column) -> Column:
    """Check whether several names can map to ``key``, e.g. ``a.csv.xlsx`` and ``a.xlsx.xlsx``."""
    return key.rlike(r"(?s)\.csv.")


def write_bronze(parts: DataFrame, folder: str) -> DataFrame:
    """Write each workbook's ``csv`` under its ``bronze_key``, overwriting any existing file.

    Returns ``parts`` without the CSV content once all files are written. On a key collision, the
    workbook whose name sorts last takes precedence, regardless of arrival order.
    """
    spark = parts.sparkSession
    key = F.col("bronze_key")
    collision_folder = f"{folder}/{_CONTESTED}"
    routed_df = parts.withColumns(
        {
            "own_key": F.when(~_has_key_collision(key), key),
            "own_name": F.when(_has_key_collision(key), F.col("source_file")),
        }
    )
    written_df = with_object_writes(
        routed_df, {"own_key": folder, "own_name": collision_folder}, "csv"
    )
    with small_batches_conf(spark):
        manifest_df = materialize(written_df.drop("own_key", "own_name"))
    collisions_df = manifest_df.filter(_has_key_collision(key))
    if exists(spark, collision_folder) and not collisions_df.isEmpty():
        resolved_df = (
            list_objects(spark, collision_folder)
            .withColumn("bronze_key", bronze_key("source_file"))
            .join(collisions_df, "bronze_key", "left_semi")
            .groupBy("bronze_key")
            .agg(F.max_by("path", "source_file"))
        )
        copy_objects(resolved_df.toDF("source_file", "path"), collision_folder, folder)
    return manifest_df


def read_bronze_by_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_bronze`, with ``source_file`` set to the workbook name."""
    df = (
        read_bronze(spark, folder)
        .filter(~_has_key_collision(F.col("source_file")))
        .withColumn(
            "source_file", F.replace("source_file", F.lit(".csv"), F.lit(".xlsx"))
        )
    )
    collision_folder = f"{folder}/{_CONTESTED}"
    return (
        df.unionByName(read_bronze(spark, collision_folder))
        if exists(spark, collision_folder)
        else df
    )
