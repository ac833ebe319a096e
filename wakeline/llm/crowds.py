"""Find all similarity links of selected points exactly, without materializing the pairs.

*Points* have a ``node``, a ``vector`` with its ``norm``, and the ``first_id`` and count
(``copies``) of their source rows. The selected points are grouped into *clusters* (the ``crowd``
column) of vectors with the same dimension. Any such grouping gives the same result, but tight
clusters need the fewest comparisons.

Links are returned as a table of *link counts*. A ``node``'s ``linked`` values sum to the number of
rows of other points it is linked to. The edges from id ``a`` to id ``b`` form the same connected
components as the full set of links.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.components import union_sets
from wakeline.runtime import materialize

TILE_SIDE = 1024

_POINT_COLUMNS = ["node", "vector", "norm", "first_id", "copies"]
_LINK_COUNT_SCHEMA = "node long, linked long, a long, b long"

# Angular margin for double-precision rounding, so that borderline pairs are compared explicitly.
_TOLERANCE = 1e-5


def dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def cosine_similarities(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute pairwise cosine similarities of two bounded-size tables in double precision.

    Pairs of vectors with different dimensions get NaN.
    """
    similarities = np.full((len(left), len(right)), np.nan)
    dims = [pc.list_value_length(side["vector"]).to_numpy() for side in (left, right)]
    for dim in np.intersect1d(*dims):
        row_indices = [np.flatnonzero(side_dims == dim) for side_dims in dims]
        a, b = left.take(row_indices[0]), right.take(row_indices[1])
        x, y = (
            pc.list_flatten(side["vector"]).to_numpy().reshape(-1, dim)
            for side in (a, b)
        )
        similarities[np.ix_(*row_indices)] = x @ y.T / np.outer(a["norm"], b["norm"])
    return similarities


def compute_link_mask(left: pa.Table, right: pa.Table, threshold: float) -> np.ndarray:
    """Return a mask of the linked pairs of two bounded-size tables, excluding self-pairs."""
    is_distinct = left["node"].to_numpy()[:, None] != right["node"].to_numpy()
    return is_distinct & (cosine_similarities(left, right) >= threshold)


def count_dense_cluster_links(
    clusters: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Return link counts for all links with an endpoint in ``clusters``.

    ``clusters`` is a materialized table mapping each selected ``node`` to its ``crowd``. A
    cluster's *core* is all points within half the threshold angle of its axis. By the triangle
    inequality these are all linked, so only the remaining member-candidate pairs are compared.
    """
    points = points.select(_POINT_COLUMNS)
    candidate_nodes = _find_cluster_candidates(
        points.join(clusters, "node"), points, threshold
    )
    assigned_points = points.join(
        clusters.withColumnRenamed("crowd", "home"), "node", "left"
    )
    # Members are counted only by their own cluster, and unclustered points by every cluster for
    # which they are a candidate.
    candidates = materialize(
        candidate_nodes.join(assigned_points, "node").selectExpr(
            *_POINT_COLUMNS,
            "crowd",
            "core",
            "home <=> crowd AS member",
            "home IS NULL AS outsider"
        )
    )
    core_points = candidates.filter("core")
    core_stats = core_points.groupBy("crowd").agg(
        F.sum("copies").alias("core_rows"),
        F.sum(F.expr("IF(member, copies, 0)")).alias("member_rows"),
        F.min("first_id").alias("b"),
    )
    core_link_counts = core_points.join(materialize(core_stats), "crowd").selectExpr(
        "node",
        "IF(member, core_rows - copies, IF(outsider, member_rows, 0)) AS linked",
        "first_id AS a",
        "b",
    )

    def count_tile_links(members: pa.Table, others: pa.Table) -> pa.Table:
        link_mask = compute_link_mask(members, others, threshold)
        member_counts = link_mask @ others["copies"].to_numpy()
        other_counts = (members["copies"].to_numpy() @ link_mask) * others[
            "outsider"
        ].to_numpy()
        combined, (member_idx, other_idx) = pa.concat_tables(
            [members, others]
        ), np.nonzero(link_mask)
        ids = combined["first_id"].to_numpy()
        counts = np.append(member_counts, other_counts)
        roots = ids[
            union_sets(np.arange(len(combined)), member_idx, len(members) + other_idx)
        ]
        link_counts = pa.table(
            {"node": combined["node"], "linked": counts, "a": ids, "b": roots}
        )
        return link_counts.filter((counts > 0) | (ids != roots))

    # Compare non-core members with all candidates, and core members with non-core candidates only.
    member_core_flag = F.explode(F.expr("IF(core, array(false), array(false, true))"))
    sides = candidates.filter("member"), candidates.withColumn("core", member_core_flag)
    return core_link_counts.union(
        _compare_in_tiles(
            *sides, ["crowd", "core"], count_tile_links, _LINK_COUNT_SCHEMA
        )
    )


def _find_cluster_candidates(
    members: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Find each ``node`` that may be linked to a cluster, and flag whether it is in the ``core``.

    A candidate's angle to the cluster axis is at most the cluster radius plus the threshold angle.
    """
    threshold_angle = math.acos(min(threshold, 1))
    axes = materialize(
        members.select("crowd", "norm", F.posexplode("vector"))
        .groupBy("crowd", "pos")
        .agg(F.sum(F.col("col") / F.col("norm")).alias("along"))
        .groupBy("crowd")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "along")))["along"].alias(
                "axis"
            )
        )
        # If the member vectors cancel out, fall back to an arbitrary direction.
        .withColumn("spare", F.array_repeat(F.lit(1.0), F.size("axis")))
        .withColumn("axis", F.when(dot("axis", "axis") > _TOLERANCE, F.col("axis")))
        .selectExpr("crowd", "coalesce(axis, spare) AS axis")
        .withColumn("axis_norm", F.sqrt(dot("axis", "axis")))
    )
    axis_cosine = dot("vector", "axis") / (F.col("norm") * F.col("axis_norm"))
    radius = F.acos(F.greatest(F.least(F.min(axis_cosine), F.lit(1.0)), F.lit(-1.0)))
    radii = members.join(axes, "crowd").groupBy("crowd").agg(radius.alias("radius"))
    cones = axes.join(radii, "crowd").withColumnsRenamed(
        {"axis": "vector", "axis_norm": "norm"}
    )

    def find_tile_candidates(cone_block: pa.Table, point_block: pa.Table) -> pa.Table:
        similarities = cosine_similarities(cone_block, point_block)
        max_angle = cone_block["radius"].to_numpy() + threshold_angle + _TOLERANCE
        cone_idx, point_idx = np.nonzero(
            similarities
            >= np.where(max_angle < np.pi, np.cos(max_angle), -np.inf)[:, None]
        )
        return pa.table(
            {
                "crowd": cone_block["crowd"].take(cone_idx),
                "node": point_block["node"].take(point_idx),
                "core": np.arccos(similarities[cone_idx, point_idx].clip(-1, 1))
                < threshold_angle / 2 - _TOLERANCE,
            }
        )

    sides = materialize(cones), points.select("node", "vector", "norm")
    sides_with_dim = (side.withColumn("width", F.size("vector")) for side in sides)
    return _compare_in_tiles(
        *sides_with_dim,
        ["width"],
        find_tile_candidates,
        "crowd long, node long, core boolean"
    )


def _compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` per tile, covering each row pair with equal ``join_keys`` exactly once."""
    left_block_counts, right_block_counts = (
        side.groupBy(join_keys).agg(F.ceil(F.count("*") / TILE_SIDE).alias(count_col))
        for side, count_col in ((left, "downs"), (right, "acrosses"))
    )
    block_counts = materialize(left_block_counts.join(right_block_counts, join_keys))

    def hash_to_block(count_col):
        return F.pmod(F.xxhash64("vector"), F.col(count_col))

    def explode_blocks(count_col):
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare(
            tile.filter(tile["on_left"]), tile.filter(pc.invert(tile["on_left"]))
        )

    left_blocks = left.join(block_counts, join_keys).withColumns(
        {"on_left": F.lit(True), "down": hash_to_block("downs")}
    )
    right_blocks = right.join(block_counts, join_keys).withColumns(
        {"on_left": F.lit(False), "across": hash_to_block("acrosses")}
    )
    tiled = left_blocks.withColumn("across", explode_blocks("acrosses")).unionByName(
        right_blocks.withColumn("down", explode_blocks("downs")),
        allowMissingColumns=True,
    )
    return tiled.groupBy(*join_keys, "down", "across").applyInArrow(
        compare_tile, schema
    )
