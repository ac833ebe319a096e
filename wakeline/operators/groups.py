"""Skew-aware grouped operations that stay distributed when one group holds much of the data."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.runtime import materialize

GROUP_LIMIT_SETTING = "spark.wakeline.maxGroupRows"
DEFAULT_GROUP_LIMIT = 200_000

# Number of salt values per join key. Adaptive execution splits partitions that are still too large.
_NUM_SALTS = 8

# Up to this many skewed keys are collected to the driver, so the group count runs only once.
_MAX_SKEWED_KEYS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def get_group_limit(df: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return max(
        2, int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))
    )


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    *,
    whole: Transform,
    split: Transform,
    limit: int | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply ``whole`` to groups of at most ``limit`` rows and ``split`` to larger, skewed groups.

    Both must give the same result. ``whole`` receives its rows partitioned by ``keys``, so it needs
    no further shuffle. ``split`` may shuffle repeatedly, but must never move a group into one task.

    Group sizes are counted eagerly, from ``census`` if given: a DataFrame that is cheaper to
    compute than ``df`` and never undercounts a skewed group. Keys must not be null.
    """
    keys = list(keys)
    sizes = (df if census is None else census).groupBy(keys).count()
    skewed_keys = sizes.filter(F.col("count") > (limit or get_group_limit(df))).select(
        keys
    )
    collected_keys = skewed_keys.limit(_MAX_SKEWED_KEYS + 1).toArrow()
    if not len(collected_keys):
        return whole(df.repartition(*keys))
    if len(collected_keys) <= _MAX_SKEWED_KEYS:
        skewed_keys = df.sparkSession.createDataFrame(
            collected_keys, skewed_keys.schema
        )
    else:
        skewed_keys = materialize(skewed_keys)
    unskewed_result = whole(df.join(skewed_keys, keys, "left_anti").repartition(*keys))
    return unskewed_result.unionByName(split(df.join(skewed_keys, keys, "left_semi")))


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key), salting the keys with a hash of ``salt_by``.

    Spark's skew join optimisation does not apply to a side that was just aggregated by the join
    keys, as ``lookup_df`` typically is. Adding the salt to the join keys makes it apply.
    """
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kernel: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Run a vectorised ``kernel`` over sorted groups. The caller must bound the group size.

    Unlike ``applyInArrow``, each call handles many complete groups, which avoids per-group Python
    overhead. The kernel receives the rows and each row's group id, ascending from 0.
    """
    keys = list(keys)

    def process_partition(batches):
        for table in _rebatch_by_group(batches, keys):
            yield from kernel(table, _group_numbers(table, keys)).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def group_starts(group_ids: np.ndarray) -> np.ndarray:
    """Return the index of the first row in each run of equal group ids."""
    return np.flatnonzero(np.diff(group_ids, prepend=-1))


def _group_numbers(table: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    key_changed = np.zeros(len(table), dtype=bool)
    for key in keys:
        key_changed[1:] |= np.asarray(
            pc.not_equal(table[key][1:], table[key][:-1]), dtype=bool
        )
    return np.cumsum(key_changed)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = group_starts(_group_numbers(batch, keys))[-1]
        if last_group_start:
            yield pa.Table.from_batches(
                [*pending, batch[:last_group_start]]
            ).combine_chunks()
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()
