"""A sharded cuckoo-filter index of the text digests currently in a corpus."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.cuckoo import CuckooFilter
from wakeline.runtime import empty_dataframe, materialize

_SHARD_SCHEMA = (
    "shard int, filter binary, keys array<long>, copies array<long>, hits array<long>"
)

_MIN_SHARDS = 64
_PROBE_BATCH_SIZE = 1024


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the UTF-8 text as lowercase hex. Null is treated as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def index_key(digest: Column) -> Column:
    """Return the first 60 bits of a digest as its index key. Different texts may collide."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


@dataclass(frozen=True)
class DigestIndex:
    """An index with one row per shard, holding its cuckoo filter, keys and reference counts.

    Methods take DataFrames with a ``digest`` column. Updates return a new index and leave this one
    unchanged, so failed or retried tasks are safe. A *hit* is a ``key`` that is probably present:
    there are no false negatives, but only comparing the content can confirm a match.
    """

    shards: DataFrame
    n_shards: int = _MIN_SHARDS
    keys_per_shard: int = 1_000_000

    @classmethod
    def empty(cls, spark: SparkSession, **shard_config: int) -> "DigestIndex":
        return cls(empty_dataframe(spark, _SHARD_SCHEMA), **shard_config)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        index_df = spark.read.parquet(path)
        shard_config = index_df.select("n_shards", "keys_per_shard").first() or ()
        return cls(index_df.drop("n_shards", "keys_per_shard"), *shard_config)

    def save(self, path: str) -> None:
        """Write the index as Parquet to ``path``, which must not already exist."""
        shard_config = {
            "n_shards": F.lit(self.n_shards),
            "keys_per_shard": F.lit(self.keys_per_shard),
        }
        self.shards.withColumns(shard_config).write.parquet(path)

    def insert(self, digests: DataFrame) -> tuple["DigestIndex", DataFrame]:
        """Add one reference per row and return the new index and the hits found while inserting.

        A digest is a hit if it is repeated in the input or was already in the index.
        """
        key_count = self.shards.agg(F.sum(F.size("keys"))).first()[0] or 0
        updated = self._with_room(key_count + digests.count())._change(
            _count_keys_per_batch(digests), _Shard.insert
        )
        return updated, updated.shards.select(F.explode("hits").alias("key"))

    def delete(self, digests: DataFrame) -> "DigestIndex":
        """Return a new index with one reference removed per row. Absent digests are ignored."""
        return self._change(_count_keys_per_batch(digests), _Shard.delete)

    def probe(self, digests: DataFrame) -> DataFrame:
        """Return the hits among ``digests``. Reads only the filters, not the stored keys."""

        def probe_shard(shard_row: pa.Table, queries: pa.Table) -> pa.Table:
            keys = np.unique(queries["key"].to_numpy())
            if not len(shard_row):
                return pa.table({"key": keys[:0]})
            return pa.table(
                {
                    "key": keys[
                        CuckooFilter(shard_row["filter"][0].as_py()).contains(keys)
                    ]
                }
            )

        filters = self.shards.select("shard", "filter").groupBy("shard")
        return filters.cogroup(
            self._by_shard(_count_keys_per_batch(digests))
        ).applyInArrow(probe_shard, "key long")

    def _with_room(self, key_count: int) -> "DigestIndex":
        """Reshard the index if ``key_count`` keys would exceed the current shards' capacity."""
        n_shards = self.n_shards
        while n_shards * self.keys_per_shard < key_count:
            n_shards *= 2
        if n_shards == self.n_shards:
            return self
        entries = self.shards.select(F.inline(F.arrays_zip("keys", "copies"))).toDF(
            "key", "copies"
        )
        resized = replace(
            self,
            shards=empty_dataframe(entries.sparkSession, _SHARD_SCHEMA),
            n_shards=n_shards,
        )
        return resized._change(entries, _Shard.insert)

    def _by_shard(self, keys: DataFrame):
        shard_id = F.pmod(F.xxhash64("key"), F.lit(self.n_shards)).cast("int")
        return keys.withColumn("shard", shard_id).groupBy("shard")

    def _change(self, keys: DataFrame, operation: Callable) -> "DigestIndex":
        def update_shard(
            group_key: tuple, shard_row: pa.Table, changes: pa.Table
        ) -> pa.Table:
            shard = _Shard(shard_row)
            operation(shard, changes["key"].to_numpy(), changes["copies"].to_numpy())
            return shard.to_row(group_key[0])

        cogrouped = self.shards.groupBy("shard").cogroup(self._by_shard(keys))
        return replace(
            self,
            shards=materialize(cogrouped.applyInArrow(update_shard, _SHARD_SCHEMA)),
        )


def _count_keys_per_batch(digests: DataFrame) -> DataFrame:
    """Pre-aggregate ``copies`` per ``key`` within each batch to reduce skew from hot keys."""

    def count_keys(batches):
        for batch in batches:
            keys, counts = np.unique(np.asarray(batch["key"]), return_counts=True)
            yield pa.record_batch({"key": keys, "copies": counts})

    keys = digests.filter("digest IS NOT NULL").select(
        index_key(F.col("digest")).alias("key")
    )
    return keys.mapInArrow(count_keys, "key long, copies long")


class _Shard:
    """One row of the index, deserialized within a task."""

    def __init__(self, shard_row: pa.Table):
        self.keys = self.copies = self.hits = np.empty(0, np.int64)
        self.filter = CuckooFilter.holding(self.keys)
        if len(shard_row):
            self.keys, self.copies = (
                np.asarray(shard_row[name][0].values) for name in ("keys", "copies")
            )
            self.filter = CuckooFilter(shard_row["filter"][0].as_py())

    def insert(self, keys: np.ndarray, copies: np.ndarray) -> None:
        inserted_keys, hits = [self.keys], [self.hits]
        for start in range(0, len(keys), _PROBE_BATCH_SIZE):
            batch = slice(start, start + _PROBE_BATCH_SIZE)
            batch_keys, counts = _sum_copies_by_key(keys[batch], copies[batch])
            seen = self.filter.contains(batch_keys)
            hits.append(batch_keys[seen | (counts > 1)])
            self._admit(batch_keys[~seen], inserted_keys)
        self.hits = np.unique(np.concatenate(hits))
        # A false positive needs its own fingerprint, or deleting the colliding key would remove it.
        self._admit(
            np.setdiff1d(self.hits, np.concatenate(inserted_keys), assume_unique=True),
            inserted_keys,
        )
        self._store(keys, copies)

    def delete(self, keys: np.ndarray, copies: np.ndarray) -> None:
        previous_keys = self.keys
        self._store(keys, -copies)
        self.filter.delete(np.setdiff1d(previous_keys, self.keys, assume_unique=True))

    def to_row(self, shard_id: pa.Scalar) -> pa.Table:
        array_cols = {
            name: [getattr(self, name)] for name in ("keys", "copies", "hits")
        }
        return pa.table(
            {"shard": [shard_id], "filter": [self.filter.to_bytes()], **array_cols}
        )

    def _admit(self, new_keys: np.ndarray, inserted_keys: list[np.ndarray]) -> None:
        """Add keys to the filter. On overflow, rebuild it from all keys at twice the size."""
        inserted_keys.append(new_keys)
        if not self.filter.insert(new_keys):
            self.filter = CuckooFilter.holding(
                np.concatenate(inserted_keys), 2 * self.filter.buckets
            )

    def _store(self, keys: np.ndarray, copies: np.ndarray) -> None:
        keys, copies = _sum_copies_by_key(
            np.append(self.keys, keys), np.append(self.copies, copies)
        )
        self.keys, self.copies = keys[copies > 0], copies[copies > 0]


def _sum_copies_by_key(
    keys: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, copies).astype(np.int64)
