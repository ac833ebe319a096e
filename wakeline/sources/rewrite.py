"""Delete superseded rows by rewriting the Parquet files that contain them."""

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.runtime import materialize, qualify_path
from wakeline.sources.objects import ObjectFolder, records, run_noop_write


def rewrite_without(stale_df: DataFrame, table_path: str) -> None:
    """Rewrite each data file ``path`` in ``stale_df``, dropping its listed ``source_file`` values.

    Each file is replaced atomically under the same name. Other files are untouched, no files are
    deleted, and task retries are idempotent.
    """
    spark = stale_df.sparkSession
    uri = qualify_path(spark, table_path)
    # Materialize the file list first so that retries do not scan files that were already rewritten.
    files_df = materialize(
        stale_df.groupBy("path").agg(F.collect_set("source_file").alias("names"))
    )

    def rewrite_files(batches):
        store = ObjectFolder(uri, literal=True)
        for row in records(batches):
            with store.open(row["path"]) as source:
                store.put(
                    row["path"],
                    _exclude_source_files(source, pa.array(row["names"])),
                    replace=True,
                )
        return iter(())

    repartitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    run_noop_write(repartitioned_df.mapInArrow(rewrite_files, "path string"))


def _exclude_source_files(
    source: pa.NativeFile, excluded_names: pa.Array
) -> Iterator[bytes]:
    """Yield Parquet bytes one row group at a time, excluding the given ``source_file`` values."""
    parquet_file = pq.ParquetFile(source)
    buffer = io.BytesIO()
    with pq.ParquetWriter(buffer, parquet_file.schema_arrow) as writer:
        for batch in parquet_file.iter_batches():
            writer.write(
                batch.filter(pc.invert(pc.is_in(batch["source_file"], excluded_names)))
            )
            yield buffer.getvalue()
            buffer.seek(0)
            buffer.truncate()
    yield buffer.getvalue()
