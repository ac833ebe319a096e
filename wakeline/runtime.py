"""Spark session utilities: filesystem access, shared scratch space and scoped configuration."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_ROWS_SETTING = "spark.wakeline.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# Approximate size of each Arrow batch of file content sent to or from a Python worker.
BATCH_BYTES = 1 << 20

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists. Filesystem errors propagate to the caller."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the scheme that the cluster resolves it to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted child names of a small metadata folder, or ``[]`` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{_get_scratch_root(spark).rstrip('/')}/wakeline-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch folders created in this scope on exit, so that they do not accumulate.

    Yields a variant of :func:`materialize` for DataFrames that must outlive the scope.
    """
    scope_folders = []
    parent_scope_folders = _scoped_scratch_folders.get([])

    def materialize_in_parent_scope(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        parent_scope_folders.append(scope_folders.pop())
        return materialized_df

    token = _scoped_scratch_folders.set(scope_folders)
    try:
        yield materialize_in_parent_scope
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scope_folders:
            _delete_scratch_folder(spark, folder)


def materialize(df: DataFrame, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed only once.

    This truncates the lineage, and the result survives executor loss. Spark also gets accurate
    size statistics, so it broadcasts the result only if it is under the broadcast threshold.
    Parquet is read in batches of thousands of rows, so prefer JSON when rows may be very large.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.save(f"{folder}/rows", file_format)
    materialized_df = spark.read.schema(df.schema).load(f"{folder}/rows", file_format)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results, e.g. from a previous loop iteration."""
    for df in dfs:
        _delete_scratch_folder(df.sparkSession, _materialized_folders.pop(df))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast row limit.

    Expects a materialized DataFrame with a few fixed-width columns.
    """
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the row limit, otherwise return it unchanged.

    Broadcasting avoids shuffling the wide side of a join. Expects a materialized DataFrame with a
    few fixed-width columns.
    """
    return df.hint("broadcast") if fits_broadcast(df) else df


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune the joins and unions that use it."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_files_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune the session for reading many small files, such as leaderboards.

    By default, Spark lists each path in a separate task and reads only 32 files per task.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
            "spark.sql.files.openCostInBytes": "256k",
        },
    )


def small_splits_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Use several input splits per core, for scans whose cost depends on row count, not bytes.

    Repetitive rows compress so well that, with one split per core, one can hold most of the work.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return settings(spark, {"spark.sql.files.minPartitionNum": 8 * num_cores})


def small_batches_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about 1 MB, for rows that hold file content.

    By default, Spark sends thousands of files per batch, and each Python worker retains the memory
    used by its largest batch. A row that exceeds the limit is still sent whole.
    """
    return settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES})


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores to parallelize expensive per-row work.

    A table of under 16 MB per core often has fewer row groups than there are cores. Larger tables
    are not shuffled.
    """
    spark = df.sparkSession
    split_conf = {
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    with settings(spark, split_conf):
        num_splits = df.select("*").rdd.getNumPartitions()
    num_cores = spark.sparkContext.defaultParallelism
    return df if num_splits >= num_cores else df.repartition(num_cores)
