"""Connected components of many independent graphs of arbitrary size and depth."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.groups import apply_by_group_size, get_group_limit, map_groups
from wakeline.operators.ordered import BandedGroupOrder
from wakeline.runtime import materialize, release, scratch_scope
from wakeline.schemas import schema_ddl


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` with the smallest node reachable from it, as ``component``.

    Edges connect ``a`` and ``b``. Each distinct value of ``keys`` is a separate graph.
    """
    return _label_components(
        edges.select(*keys, "a", "b"), list(keys), _label_by_partition
    )


def relabel(
    df: DataFrame, keys: Sequence[str], column: str, components: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its component. Isolated nodes are left unchanged."""
    labelled = df.join(
        components.withColumnRenamed("node", column), [*keys, column], "left"
    )
    return labelled.withColumn(column, F.coalesce("component", column)).select(
        df.columns
    )


def union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of ``left[i]`` and ``right[i]``. A set's label is its smallest index."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _label_components(
    edges: DataFrame,
    keys: list[str],
    label_skewed: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    return apply_by_group_size(
        edges,
        keys,
        whole=lambda small_df: _label_in_tasks(small_df, keys),
        split=lambda skewed_df: label_skewed(materialize(skewed_df), keys),
    )


def _label_in_tasks(edges: DataFrame, keys: list[str]) -> DataFrame:
    def label_batch(table: pa.Table, graph_ids: np.ndarray) -> pa.Table:
        endpoints = pa.chunked_array([*table["a"].chunks, *table["b"].chunks])
        ranks = np.asarray(pc.rank(endpoints, tiebreaker="dense")).astype(np.int64)
        node_keys = np.tile(graph_ids, 2) * (len(endpoints) + 1) + ranks
        _, first_idx, node_ids = np.unique(
            node_keys, return_index=True, return_inverse=True
        )
        labels = union_sets(np.arange(len(first_idx)), *np.split(node_ids, 2))
        return (
            table.select(keys)
            .take(first_idx % len(table))
            .append_column("node", endpoints.take(first_idx))
            .append_column("component", endpoints.take(first_idx[labels]))
        )

    node_type = dict(edges.dtypes)["a"]
    schema = f"{schema_ddl(edges, *keys)}, node {node_type}, component {node_type}"
    return map_groups(edges, keys, [], label_batch, schema)


def _label_by_partition(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Label each partition of the sorted edges locally, then merge labels that share a node.

    Most edges are local to one partition, so the remaining graph of labels is usually small.
    """
    numbered = BandedGroupOrder(keys).with_position(edges, "a", "b", name="part")
    partitioned = numbered.withColumn(
        "part", F.expr(f"part DIV {get_group_limit(edges)}")
    )
    local_labels = materialize(_label_in_tasks(partitioned, [*keys, "part"]))
    node_keys = [*keys, "node"]
    min_labels = materialize(
        local_labels.groupBy(node_keys).agg(F.min("component").alias("b"))
    )
    label_edges = (
        local_labels.join(min_labels, node_keys)
        .selectExpr(*keys, "component AS a", "b")
        .filter("a != b")
    )
    merged_labels = _label_components(
        materialize(label_edges.distinct()), keys, _contract_to_stars
    )
    members = min_labels.withColumnRenamed("node", "member")
    return relabel(members, keys, "b", merged_labels).toDF(*node_keys, "component")


def _symmetrize_edges(edges: DataFrame, keys: list[str]) -> DataFrame:
    return edges.selectExpr(*keys, "stack(2, a, b, b, a) AS (a, b)")


def _min_neighbour(edges: DataFrame, keys: list[str]) -> DataFrame:
    # Materialize this join side so Spark's skew handling can split a high-degree node's edges.
    return materialize(
        edges.groupBy(*keys, "a").agg(F.least(F.min("b"), "a").alias("least"))
    )


def _contract_to_stars(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Alternate large-star and small-star steps (Kiveris et al., 2014) until only stars are left.

    The number of steps is logarithmic in component size. The neighbours of a high-degree node
    are only aggregated and joined, never collected in one task.
    """
    node_keys = [*keys, "a"]
    current_edges, to_release = edges, []
    while True:
        adjacency = _symmetrize_edges(current_edges, keys)
        with scratch_scope(edges.sparkSession) as keep:
            large_star_edges = materialize(
                adjacency.filter("b > a")
                .join(_min_neighbour(adjacency, keys), node_keys)
                .selectExpr(*keys, "b AS a", "least AS b")
                .distinct()
            )
            current_edges = keep(
                large_star_edges.join(_min_neighbour(large_star_edges, keys), node_keys)
                .selectExpr(*keys, "IF(b = least, a, b) AS a", "least AS b")
                .distinct()
            )
        release(*to_release)
        to_release = [current_edges]
        # Convergence check: in a star, a node with a smaller neighbour has no other edge.
        by_node = _symmetrize_edges(current_edges, keys).groupBy(node_keys)
        if (
            by_node.agg(F.expr("min(b) < a AND count(*) > 1 AS inside"))
            .filter("inside")
            .isEmpty()
        ):
            break
    nodes = _symmetrize_edges(edges, keys).select(node_keys).distinct()
    return nodes.join(current_edges, node_keys, "left").selectExpr(
        *keys, "a AS node", "coalesce(b, a) AS component"
    )
