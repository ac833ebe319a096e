"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

*Points* are rows with a unique ``node`` and a ``unit`` vector. The graph is an edge table of each
node's nearest ``other`` nodes. These neighbour lists are seeded from blocks of several
random-hyperplane orderings. Each iteration joins the forward and reverse lists to their members'
vectors and compares them pairwise. Vectors are shuffled in half precision, so a *link* is a pair
whose cosine similarity meets the threshold within rounding error; the caller must verify it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.words import binary_to_matrix
from wakeline.operators.groups import group_starts, map_groups
from wakeline.runtime import materialize, release

_EDGE = "node long, other long, cosine float"
_ARROW_EDGE = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "cosine": pa.float32()}
)

_ROUNDING = 0.002
_NO_BAR = -2.0
_CODE_BITS = 64

# Target probability that a pair at the threshold shares a block during one seeding pass.
_SEED_RECALL = 0.98

# Number of top candidates a node takes from each block or list, in addition to its links.
_PROPOSALS = 2

# Convergence tolerance: stop when an iteration adds no more than this fraction of the links.
_MIN_GAIN = 0.001


@dataclass(frozen=True)
class NnDescentConfig:
    """Settings for finding links with a cosine similarity of at least ``threshold``.

    A neighbour list has ``neighbours`` entries. If all are links, more may exist, so the list grows
    to hold further links. At ``max_neighbours`` it is marked *full*: the node is in a dense region
    whose remaining links the caller must find by another method.
    """

    threshold: float
    neighbours: int = 8
    max_neighbours: int = 32
    block_size: int = 512

    @property
    def floor(self) -> float:
        """The minimum half-precision cosine similarity of a true link."""
        return self.threshold - _ROUNDING


def seed_graph(
    points: DataFrame,
    graph: DataFrame | None,
    config: NnDescentConfig,
    seed: int,
    oversampling: int = 1,
) -> DataFrame:
    """Merge candidates from new hyperplane orderings into ``graph`` and materialize the result.

    Uses ``oversampling`` times the orderings needed for uniform points. Dense regions need more.
    """
    depth = math.log2(max(2 * points.count() / config.block_size, 2))
    collision_prob = (1 - math.acos(min(config.threshold, 0.999)) / math.pi) ** depth
    n_orderings = oversampling * math.ceil(
        math.log(1 - _SEED_RECALL) / math.log(1 - collision_prob)
    )

    def hash_vectors(batches):
        for batch in _split_by_dimension(batches):
            vectors = binary_to_matrix(batch["unit"], np.float16).astype(np.float32)
            dim = vectors.shape[1]
            rng = np.random.default_rng(seed)
            for ordering in range(n_orderings):
                planes = rng.standard_normal((dim, _CODE_BITS), np.float32)
                codes = np.packbits(vectors @ planes > 0, axis=1).view(">i8").ravel()
                keys = [
                    np.full(len(batch), dim * n_orderings + ordering),
                    codes.astype(np.int64),
                ]
                yield pa.record_batch(
                    [*batch.columns, *keys], ["node", "unit", "run", "code"]
                )

    def compare_within_blocks(batches):
        for batch in _split_by_dimension(batches):
            vectors = binary_to_matrix(batch["unit"], np.float16)
            nodes = np.asarray(batch["node"])
            for block in np.array_split(
                np.arange(len(batch)), -(-len(batch) // config.block_size)
            ):
                yield _propose_neighbours(
                    nodes[block][None], vectors[block][None], _NO_BAR, config
                )

    schema = "node long, unit binary, run long, code long"
    sort_keys = ["run", "code", "node"]
    hashed = points.select("node", "unit").mapInArrow(hash_vectors, schema)
    blocks = hashed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return _merge_proposals(
        graph, blocks.mapInArrow(compare_within_blocks, _EDGE), config
    )


def run_nn_descent(
    points: DataFrame, graph: DataFrame, config: NnDescentConfig
) -> DataFrame:
    """Refine a materialized graph with neighbours of neighbours until the link count converges."""
    link_count = graph.filter(F.col("cosine") >= config.floor).count()
    while True:
        graph = _run_local_join(points, graph, config)
        prev_count = link_count
        link_count = graph.filter(F.col("cosine") >= config.floor).count()
        if link_count - prev_count <= _MIN_GAIN * link_count:
            return graph


def _run_local_join(
    points: DataFrame, graph: DataFrame, config: NnDescentConfig
) -> DataFrame:
    """Run one local join, skipping neighbour lists that are full or have no new entries."""
    bidirectional_edges = graph.filter("NOT full").selectExpr(
        "stack(2, node, other, false, other, node, true) AS (hub, node, reverse)",
        "cosine",
        "fresh",
    )
    neighbour_lists = _keep_top_neighbours(
        bidirectional_edges, ["hub", "reverse"], "node", config
    )
    # Unless it is a link, a proposal must score higher than its node's last-ranked neighbour.
    cutoffs = graph.filter(F.col("place") == config.neighbours).selectExpr(
        "node", "cosine AS bar"
    )
    vectors = materialize(
        points.select("node", "unit")
        .join(cutoffs, "node", "left")
        .fillna({"bar": _NO_BAR})
    )
    members = neighbour_lists.select("hub", "node", "fresh").join(vectors, "node")
    proposals = map_groups(
        members,
        ["hub"],
        ["node"],
        lambda table, group_ids: _compare_neighbour_lists(table, group_ids, config),
        _EDGE,
    )
    refined = _merge_proposals(graph, proposals, config)
    release(vectors)
    return refined


def _keep_top_neighbours(
    edges: DataFrame,
    partition_cols: list[str],
    neighbour_col: str,
    config: NnDescentConfig,
) -> DataFrame:
    """Keep each list's top ``neighbours`` entries, plus further links up to ``max_neighbours``."""
    rank = F.row_number().over(
        Window.partitionBy(partition_cols).orderBy(F.desc("cosine"), neighbour_col)
    )
    ranked = edges.withColumn("place", rank).filter(
        F.col("place") <= config.max_neighbours
    )
    return ranked.filter(
        (F.col("place") <= config.neighbours) | (F.col("cosine") >= config.floor)
    )


def _merge_proposals(
    graph: DataFrame | None, proposals: DataFrame, config: NnDescentConfig
) -> DataFrame:
    """Materialize the top-ranked existing and proposed edges, then release the old graph."""
    edges = proposals.withColumn("fresh", F.lit(True))
    if graph is not None:
        edges = edges.union(graph.selectExpr("node", "other", "cosine", "false"))
    distinct_edges = edges.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
    )
    link_count = F.count_if(F.col("cosine") >= config.floor).over(
        Window.partitionBy("node")
    )
    neighbour_lists = _keep_top_neighbours(distinct_edges, ["node"], "other", config)
    merged = materialize(
        neighbour_lists.withColumn("full", link_count == config.max_neighbours)
    )
    if graph is not None:
        release(graph)
    return merged


def _compare_neighbour_lists(
    members: pa.Table, group_ids: np.ndarray, config: NnDescentConfig
) -> pa.Table:
    """Compare each list's members pairwise, batching same-shaped lists into one matrix product."""
    nodes = members["node"].to_numpy()
    cutoffs = members["bar"].to_numpy()
    is_active = np.bincount(group_ids, members["fresh"].to_numpy())[group_ids] > 0
    is_first_occurrence = (np.diff(group_ids, prepend=-1) != 0) | (
        nodes != np.roll(nodes, 1)
    )
    rows = np.flatnonzero(is_active & is_first_occurrence)
    starts = group_starts(group_ids[rows])
    byte_widths = pc.binary_length(members["unit"]).to_numpy()[rows[starts]]
    shapes = np.column_stack([np.diff(starts, append=len(rows)), byte_widths])
    proposals = []
    for size, width in np.unique(shapes, axis=0):
        indices = rows[
            starts[(shapes == (size, width)).all(axis=1), None] + np.arange(size)
        ]
        vectors = binary_to_matrix(
            members["unit"].take(indices.ravel()), np.float16
        ).reshape(*indices.shape, -1)
        proposals.append(
            _propose_neighbours(nodes[indices], vectors, cutoffs[indices, None], config)
        )
    return pa.Table.from_batches(proposals, _ARROW_EDGE)


def _propose_neighbours(
    nodes: np.ndarray,
    vectors: np.ndarray,
    bar: np.ndarray | float,
    config: NnDescentConfig,
) -> pa.RecordBatch:
    """Return each node's links and nearest neighbours within its group, for equal-sized groups."""
    vectors = vectors.astype(np.float32)
    cosines = vectors @ vectors.transpose(0, 2, 1)
    cosines[nodes[:, :, None] == nodes[:, None, :]] = _NO_BAR
    k = min(config.max_neighbours, nodes.shape[1])
    top_k = np.argpartition(-cosines, k - 1, axis=2)[..., :k]
    cosines = np.take_along_axis(cosines, top_k, axis=2)
    is_top_candidate = (
        cosines >= np.sort(cosines, axis=2)[..., -min(_PROPOSALS, k), None]
    )
    group, row, col = np.nonzero(
        is_top_candidate & (cosines > bar) | (cosines >= config.floor)
    )
    endpoints = [nodes[group, row], nodes[group, top_k[group, row, col]]]
    return pa.record_batch([*endpoints, cosines[group, row, col]], schema=_ARROW_EDGE)


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by the dimension of its ``unit`` vectors."""
    for batch in batches:
        byte_widths = np.asarray(pc.binary_length(batch["unit"]))
        yield from (
            batch.filter(byte_widths == width) for width in np.unique(byte_widths)
        )
