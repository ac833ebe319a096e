"""Douglas-Peucker track simplification, treating longitude and latitude as planar coordinates.

The algorithm recursively splits a track at its farthest point. Tracks that fit in a task are
simplified there in batches. Longer tracks are split by aggregation, using the same rule, until
their segments fit.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.tracks import linked_fixes
from wakeline.functions.geo import dateline_shift
from wakeline.operators.groups import (
    apply_by_group_size,
    group_starts,
    join_salted,
    map_groups,
)
from wakeline.operators.ordered import (
    GroupOrder,
    BandedGroupOrder,
    WindowedGroupOrder,
    count_agg,
    total,
)
from wakeline.runtime import materialize
from wakeline.schemas import BOAT_KEY, schema_ddl

_SEGMENT_KEY = [*BOAT_KEY, "piece"]


def simplify_tracks(silver: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Simplify each track to within ``tolerance`` degrees, numbering its retained fixes from 1."""
    simplified_df = apply_by_group_size(
        silver,
        BOAT_KEY,
        whole=lambda df: _simplify_in_tasks(
            _project_to_plane(df, WindowedGroupOrder(BOAT_KEY)), BOAT_KEY, tolerance
        ),
        split=lambda df: _simplify_long_tracks(
            _project_to_plane(df, BandedGroupOrder(BOAT_KEY)), tolerance
        ),
    )
    return simplified_df.selectExpr(
        *BOAT_KEY, "report_time", "int(point_no) point_no", "latitude", "longitude"
    )


def _project_to_plane(silver: DataFrame, order: GroupOrder) -> DataFrame:
    """Return fixes numbered from 1, with longitude unwrapped across the antimeridian as ``x``."""
    lon_shift = dateline_shift(F.col("before.longitude"), F.col("longitude"))
    shifts_df = (
        linked_fixes(silver, order)
        .withColumn("turn", lon_shift)
        .drop("before", "here", "after")
    )
    numbered_df = order.with_running(
        shifts_df, "report_time", turns=total("turn"), fix_no=count_agg()
    )
    return numbered_df.selectExpr(
        *BOAT_KEY,
        "report_time",
        "latitude",
        "longitude",
        "double(longitude) + turns AS x",
        "double(latitude) AS y",
        "fix_no",
    )


def _simplify_in_tasks(
    points_df: DataFrame, keys: list[str], tolerance: float
) -> DataFrame:
    def simplify_batch(table: pa.Table, group_ids: np.ndarray) -> pa.Table:
        keep_mask = _douglas_peucker_mask(
            np.asarray(table["x"]), np.asarray(table["y"]), group_ids, tolerance
        )
        point_no = (
            np.arange(keep_mask.sum())
            - group_starts(group_ids[keep_mask])[group_ids[keep_mask]]
            + 1
        )
        return table.filter(keep_mask).append_column("point_no", pa.array(point_no))

    return map_groups(
        points_df,
        keys,
        ["report_time"],
        simplify_batch,
        f"{schema_ddl(points_df)}, point_no bigint",
    )


def _simplify_long_tracks(points_df: DataFrame, tolerance: float) -> DataFrame:
    def simplify_segments(long_segments_df: DataFrame) -> DataFrame:
        return apply_by_group_size(
            _split_segments_once(materialize(long_segments_df), tolerance),
            _SEGMENT_KEY,
            whole=lambda short_segments_df: _simplify_in_tasks(
                short_segments_df, _SEGMENT_KEY, tolerance
            ),
            split=simplify_segments,
        )

    # A segment's ID is the number of its first fix. That fix also ends the previous segment, so
    # drop the duplicate.
    simplified_df = simplify_segments(points_df.withColumn("piece", F.lit(1))).filter(
        "piece = 1 OR fix_no > piece"
    )
    simplified_df = materialize(simplified_df.select(points_df.columns))
    return BandedGroupOrder(BOAT_KEY).with_running(
        simplified_df, "report_time", point_no=count_agg()
    )


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, group_ids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep. Each pass splits all unresolved segments in every group."""
    starts = group_starts(group_ids)
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[starts] = keep_mask[starts - 1] = True
    candidates = np.flatnonzero(~keep_mask)
    while candidates.size:
        anchors = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(anchors, candidates)
        first = anchors[segment_ids - 1]
        last = anchors[segment_ids]
        dx, dy = x[last] - x[first], y[last] - y[first]
        px = x[candidates] - x[first]
        py = y[candidates] - y[first]
        length_sq = dx * dx + dy * dy
        fraction = np.clip(
            (px * dx + py * dy) / np.where(length_sq > 0, length_sq, 1), 0, 1
        )
        distance = np.sqrt((px - fraction * dx) ** 2 + (py - fraction * dy) ** 2)

        max_distance = np.zeros(len(anchors))
        np.maximum.at(max_distance, segment_ids, distance)
        needs_split = max_distance[segment_ids] > tolerance
        farthest_indices = np.flatnonzero(
            needs_split & (distance == max_distance[segment_ids])
        )
        keep_mask[
            candidates[farthest_indices[group_starts(segment_ids[farthest_indices])]]
        ] = True
        candidates = candidates[needs_split & ~keep_mask[candidates]]
    return keep_mask


def _split_segments_once(points_df: DataFrame, tolerance: float) -> DataFrame:
    """Split each segment at its farthest point, or keep only its endpoints if within tolerance."""
    point = F.struct("fix_no", "x", "y")
    endpoints_df = points_df.groupBy(_SEGMENT_KEY).agg(
        F.min(point).alias("first"), F.max(point).alias("last")
    )
    dx = F.expr("last.x - first.x")
    dy = F.expr("last.y - first.y")
    px = F.expr("x - first.x")
    py = F.expr("y - first.y")
    projection = F.try_divide(px * dx + py * dy, dx * dx + dy * dy)
    fraction = F.least(F.greatest(projection, F.lit(0)), F.lit(1))
    offset_x = px - fraction * dx
    offset_y = py - fraction * dy
    distance = F.sqrt(offset_x * offset_x + offset_y * offset_y)
    split_points_df = materialize(
        join_salted(points_df, endpoints_df, _SEGMENT_KEY, "fix_no")
        .groupBy(_SEGMENT_KEY)
        .agg(
            F.min_by("fix_no", F.struct(-distance, "fix_no")).alias("cut"),
            (F.max(distance) > tolerance).alias("splits"),
            F.max("fix_no").alias("last_no"),
        )
    )
    segment_ids = F.array(
        F.when(F.expr("NOT splits OR fix_no <= cut"), F.col("piece")),
        F.when(F.expr("splits AND fix_no >= cut"), F.col("cut")),
    )
    return (
        points_df.join(split_points_df, _SEGMENT_KEY)
        .filter("splits OR fix_no IN (piece, last_no)")
        .withColumn("piece", F.explode(F.array_compact(segment_ids)))
        .select(points_df.columns)
    )
