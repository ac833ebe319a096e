"""Inventory job that catalogues every object in staging and bronze, regardless of who wrote it."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.keys import snapshot_key
from wakeline.runtime import materialize, qualify_path, scratch_scope
from wakeline.sources.keyed import ParquetUpsertTable
from wakeline.sources.objects import ObjectFolder, list_objects, estimate_read_tasks

_OBJECT_KEY = ["layer", "source_file"]
_FILE_VERSION_KEY = [*_OBJECT_KEY, "size_bytes", "modified_at"]
_SCHEMA = "layer string, source_file string, size_bytes bigint, modified_at timestamp, sha256 string"


def catalogue_lake(
    spark: SparkSession, staging: str, bronze: str, catalogue: str
) -> DataFrame:
    """Update the catalogue and return it in the format of :func:`read_catalogue`.

    Each folder is listed once. Objects are read only if they are new or their size or modification
    time has changed, and only the changes are written. The objects themselves are not modified.
    """
    table = ParquetUpsertTable(spark, catalogue, _SCHEMA, _OBJECT_KEY)
    folders = {"staging": staging, "bronze": bronze}
    staging_objects, bronze_objects = (
        list_objects(spark, folder).select(
            F.lit(layer), "path", "size_bytes", "modified_at"
        )
        for layer, folder in folders.items()
    )
    with scratch_scope(spark):
        listing = materialize(
            staging_objects.union(bronze_objects).toDF(*_FILE_VERSION_KEY)
        )
        existing = table.read().filter("sha256 IS NOT NULL")
        changed = materialize(listing.join(existing, _FILE_VERSION_KEY, "left_anti"))
        # Deleted objects are stored as tombstones with a null checksum.
        deleted = existing.join(listing, _OBJECT_KEY, "left_anti").select(_OBJECT_KEY)
        if not (changed.isEmpty() and deleted.isEmpty()):
            hashed = _with_checksum(changed, folders)
            table.upsert(hashed.unionByName(deleted, allowMissingColumns=True))
    return read_catalogue(spark, catalogue)


def read_catalogue(spark: SparkSession, catalogue: str) -> DataFrame:
    """Return each object's ``layer``, exact path, size, SHA-256 and snapshot key, if it has one."""
    staging_file_ts = F.when(
        F.col("layer") == "staging", snapshot_key("source_file", "xlsx")
    )
    file_ts = staging_file_ts.otherwise(snapshot_key("source_file", "csv"))
    objects = (
        ParquetUpsertTable(spark, catalogue, _SCHEMA, _OBJECT_KEY)
        .read()
        .filter("sha256 IS NOT NULL")
    )
    return objects.select(
        *_OBJECT_KEY, "size_bytes", "sha256", file_ts.alias("file_ts")
    )


def _with_checksum(objects: DataFrame, folders: dict[str, str]) -> DataFrame:
    spark = objects.sparkSession
    uris = {layer: qualify_path(spark, folder) for layer, folder in folders.items()}

    def compute_checksums(batches):
        stores = {layer: ObjectFolder(uri) for layer, uri in uris.items()}
        for batch in batches:
            digests = []
            for row in batch.select(_OBJECT_KEY).to_pylist():
                with stores[row["layer"]].open(row["source_file"]) as stream:
                    digests.append(hashlib.file_digest(stream, "sha256").hexdigest())
            yield batch.append_column("sha256", pa.array(digests, pa.string()))

    num_partitions = estimate_read_tasks(
        spark, *objects.agg(F.count("*"), F.sum("size_bytes")).first()
    )
    return objects.repartition(num_partitions, *_OBJECT_KEY).mapInArrow(
        compute_checksums, _SCHEMA
    )
