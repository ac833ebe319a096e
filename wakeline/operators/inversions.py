"""Weighted inversion counts (discordant pairs) between two orderings, for each point in a group."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.groups import apply_by_group_size, get_group_limit, map_groups
from wakeline.operators.ordered import BandedGroupOrder
from wakeline.runtime import materialize
from wakeline.schemas import schema_ddl


def count_inversions(
    points: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Count the weighted inversions of each point, given columns ``x``, ``y`` and ``weight``.

    ``greater_before`` is the weight of the group's points with a smaller ``x`` and a greater ``y``,
    and ``smaller_after`` is the reverse; ties are not inversions. ``id_cols`` identify a point
    within its group. A point's counts may span several rows, which the caller must sum.
    """
    keys, id_cols = list(keys), list(id_cols)
    return apply_by_group_size(
        points,
        keys,
        whole=lambda small_df: _count_in_tasks(
            small_df, keys, [*keys, *id_cols, "weight"]
        ),
        split=lambda skewed_df: _count_on_grid(skewed_df, keys, id_cols),
        census=census,
    )


def _exclusive_cumsum(weights: np.ndarray) -> np.ndarray:
    return np.cumsum(weights) - weights


def _greater_before(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each entry of a permutation, sum the weights of earlier, greater entries in O(n log n).

    Uses a most-significant-bit radix sort. Among entries that share the higher bits, one with the
    current bit clear is smaller than every earlier one with that bit set.
    """
    counts = np.zeros_like(weights)
    order = np.arange(len(ranks))
    for bit in reversed(range(int(len(ranks)).bit_length())):
        prefix = ranks[order] >> bit
        is_set = prefix & 1
        set_before = _exclusive_cumsum(weights[order] * is_set)
        block_start = (prefix - is_set) << bit
        counts[order] += (set_before - set_before[block_start]) * (1 - is_set)
        order = order[np.argsort(prefix, kind="stable")]
    return counts


def _count_in_tasks(
    points: DataFrame, keys: list[str], keep_cols: list[str]
) -> DataFrame:
    def count_batch(table: pa.Table, group_ids: np.ndarray) -> pa.Table:
        weights = np.array(table["weight"])
        # Rank by group first to avoid cross-group inversions. The stable sort keeps ties in order.
        y_order = np.lexsort((np.asarray(table["y"]), group_ids))
        ranks = np.argsort(y_order)
        greater = _greater_before(ranks, weights)
        smaller = (
            greater
            - _exclusive_cumsum(weights)
            + _exclusive_cumsum(weights[y_order])[ranks]
        )
        result = table.select(keep_cols).append_column(
            "greater_before", pa.array(greater)
        )
        return result.append_column("smaller_after", pa.array(smaller))

    schema = (
        f"{schema_ddl(points, *keep_cols)}, greater_before bigint, smaller_after bigint"
    )
    return map_groups(points, keys, ["x", "y"], count_batch, schema)


def _count_on_grid(points: DataFrame, keys: list[str], id_cols: list[str]) -> DataFrame:
    """Count a skewed group's inversions on a grid of equal-frequency ``x`` columns and ``y`` rows.

    Two points share a column, or else a row, or else their order follows from their grid cells.
    Each case is the same count on far fewer points: at the default limit, a group of 100 million
    points has 250,000 cells.
    """
    bin_size = get_group_limit(points)
    keep_cols = [*keys, *id_cols, "weight"]
    ranked = BandedGroupOrder(keys).with_position(
        materialize(points), "x", "y", *id_cols, name="x_rank"
    )
    ranked = BandedGroupOrder(keys).with_position(ranked, "y", "x_rank", name="y_rank")
    grid = materialize(
        ranked.selectExpr(
            *keep_cols,
            "x_rank x",
            "y_rank y",
            f"x_rank DIV {bin_size} AS i",
            f"y_rank DIV {bin_size} AS j",
        )
    )
    cell_keys = [*keys, "i", "j"]
    cells = grid.groupBy(cell_keys).agg(F.sum("weight").alias("weight"))
    cells = cells.selectExpr("*", "i AS x", "j AS y")
    cross_cell_counts = grid.select(*keep_cols, "i", "j").join(
        _count_in_tasks(cells, keys, cell_keys), cell_keys
    )
    return (
        _count_in_tasks(grid, [*keys, "i"], keep_cols)
        .union(
            _count_in_tasks(
                grid.selectExpr(*keep_cols, "j", "i AS x", "y"), [*keys, "j"], keep_cols
            )
        )
        .unionByName(cross_cell_counts.drop("i", "j"))
    )
