"""Shared deduplication helpers: connected components and tiled comparison of large groups."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.components import union_sets
from wakeline.operators.groups import map_groups
from wakeline.runtime import broadcast_if_small, materialize, release

_COMPONENT_SCHEMA = "node long, component long"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node connected by edges (``a``, ``b``).

    A component's smallest node has no row. Each iteration contracts the edges in every batch to
    stars, then points each node at its grandparent (pointer jumping). The edge count never grows,
    and a star's edges are partitioned by leaf, so high-degree nodes do not cause skew.
    """

    def contract_batches(batches):
        for batch in batches:
            yield from _contract_edges(pa.table(batch)).to_batches()

    links = edges.filter("a != b").selectExpr("a AS node", "b AS component")
    links = links.mapInArrow(contract_batches, _COMPONENT_SCHEMA)
    to_release = []
    while True:
        stars = materialize(
            map_groups(links, ["node"], [], _contract_edges, _COMPONENT_SCHEMA)
        )
        release(*to_release)
        endpoints = stars.selectExpr(
            "stack(2, node, component, component, NULL) AS (component, above)"
        )
        # A node has converged if it is a root, or a leaf with exactly one parent.
        unconverged = materialize(
            endpoints.groupBy("component")
            .agg(F.min("above").alias("above"), F.count("*").alias("degree"))
            .filter("above IS NOT NULL AND degree > 1")
        )
        if unconverged.isEmpty():
            release(unconverged)
            return stars
        links = stars.join(unconverged, "component", "left").selectExpr(
            "node", "coalesce(above, component) AS component"
        )
        to_release = [stars, unconverged]


def _contract_edges(links: pa.Table, _groups: np.ndarray | None = None) -> pa.Table:
    """Link each node to the smallest node in its connected component within ``links``."""
    nodes, edge_indices = np.unique(
        [links["node"], links["component"]], return_inverse=True
    )
    roots = nodes[union_sets(np.arange(len(nodes)), *edge_indices)]
    return pa.table({"node": nodes, "component": roots}).filter(nodes != roots)


def replicate_into_tiles(
    members: DataFrame, group_col: str, member_col: str, row_weight: Column
) -> DataFrame:
    """Replicate rows into tiles so each ``probe`` is paired with every group member exactly once.

    ``row_weight`` is the fraction of a block that a row fills. A tile, keyed by ``group_col``,
    ``down`` and ``across``, holds one block of probes (``probing`` is true) and one block of all
    members. Groups without probes produce no tiles. ``members`` is scanned three times.
    """
    block_counts = members.groupBy(group_col).agg(
        F.ceil(F.sum(F.when(F.col("probe"), row_weight))).alias("downs"),
        F.ceil(F.sum(row_weight)).alias("acrosses"),
    )
    with_counts = members.join(materialize(block_counts.filter("downs > 0")), group_col)

    def assign_block(count_col):
        return F.pmod(F.xxhash64(member_col), F.col(count_col))

    def explode_blocks(count_col):
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    probes = with_counts.filter("probe").withColumns(
        {"probing": F.lit(True), "down": assign_block("downs")}
    )
    candidates = with_counts.withColumns(
        {"probing": F.lit(False), "across": assign_block("acrosses")}
    )
    return (
        probes.withColumn("across", explode_blocks("acrosses"))
        .unionByName(candidates.withColumn("down", explode_blocks("downs")))
        .drop("downs", "acrosses")
    )


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[Column], duplicate_keys: DataFrame
) -> DataFrame:
    """Keep one row per key, given a materialized table of the keys that have duplicates.

    Only rows with those keys are aggregated, so the rest skip the aggregation's shuffle.
    """
    if duplicate_keys.isEmpty():
        return df
    join_condition = [
        col.eqNullSafe(duplicate_keys[name])
        for col, name in zip(key_cols, duplicate_keys.columns)
    ]
    keys = broadcast_if_small(duplicate_keys)
    duplicates = df.join(keys, join_condition, "left_semi").select(
        F.struct(*key_cols).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = (
        duplicates.groupBy("key").agg(F.first("row").alias("row")).select("row.*")
    )
    return df.join(keys, join_condition, "left_anti").union(deduplicated)
