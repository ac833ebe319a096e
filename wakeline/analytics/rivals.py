"""Exact nearest-neighbour search between boats, with no distance limit."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.analytics.sphere import (
    AXES,
    nm_to_chord,
    chord_lengths,
    get_located_reports,
    chord_to_nm,
    sweep_keys,
    get_sweep_limit,
    to_position_vectors,
)
from wakeline.functions.geo import EARTH_RADIUS_NM
from wakeline.operators.groups import apply_by_group_size, map_groups
from wakeline.operators.ordered import BandedGroupOrder, max_agg
from wakeline.runtime import materialize
from wakeline.schemas import RACE_SNAPSHOT_KEY, silver_schema

# Rivals whose distances differ by no more than this are treated as tied.
TIE_TOLERANCE_NM = 1e-9

_REPORT_KEY = [*RACE_SNAPSHOT_KEY, "sail"]
_SCHEMA = f"{silver_schema(*_REPORT_KEY)}, rival_sail string, distance_nm double"
_CHORD_TOLERANCE = 2 * nm_to_chord(TIE_TOLERANCE_NM)

# Approximate number of pairs compared in one vectorised sweep step.
_PAIRS_PER_STEP = 1 << 16


def find_nearest_rivals(silver: DataFrame) -> DataFrame:
    """Find each located report's nearest boat in its race snapshot; ties go to the lowest sail."""
    return apply_by_group_size(
        silver,
        RACE_SNAPSHOT_KEY,
        whole=lambda df: _find_nearest_in_groups(
            get_located_reports(df), RACE_SNAPSHOT_KEY
        ),
        split=lambda df: _find_nearest_in_large_snapshots(
            materialize(get_located_reports(df))
        ),
        limit=get_sweep_limit(silver),
    )


def _sweep_nearest_neighbours(
    points: np.ndarray,
    group_ids: np.ndarray,
    boat_ids: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query, target, miles) arrays for each query's nearest other boats in its group.

    The sorted targets are scanned in both directions from each query's position, until the gap
    along the axis exceeds its shortest chord so far. The stride grows as fewer scans stay active.
    """
    key = sweep_keys(points, group_ids)
    targets = targets[np.argsort(key[targets])]
    start = np.searchsorted(key[targets], key[queries])
    active = np.tile(queries, 2)
    cursor = np.concatenate([start, start - 1])
    direction = np.repeat([1, -1], len(queries))
    min_chord = np.full(len(group_ids), np.inf)
    matches = [(queries[:0], queries[:0], np.empty(0))]
    stride = 1
    while active.size and targets.size:
        indices = cursor[:, None] + direction[:, None] * np.arange(stride)
        query, target = np.broadcast_arrays(
            active[:, None], targets.take(indices, mode="clip")
        )
        gap = key[target] - key[query]
        in_range = (indices >= 0) & (indices < len(targets)) & (gap.real == 0)
        in_range &= np.abs(gap.imag) <= min_chord[query] + _CHORD_TOLERANCE

        is_candidate = in_range & (boat_ids[query] != boat_ids[target])
        query = query[is_candidate]
        target = target[is_candidate]
        chord = chord_lengths(points, query, target)
        np.minimum.at(min_chord, query, chord)
        is_nearest = chord <= min_chord[query] + _CHORD_TOLERANCE
        matches.append((query[is_nearest], target[is_nearest], chord[is_nearest]))

        unfinished = in_range[:, -1]
        active = active[unfinished]
        cursor = (cursor + direction * stride)[unfinished]
        direction = direction[unfinished]
        stride = max(1, min(2 * stride, _PAIRS_PER_STEP // (active.size + 1)))

    query, target, chord = map(np.concatenate, zip(*matches))
    miles = chord_to_nm(chord)
    ties = miles <= chord_to_nm(min_chord[query]) + TIE_TOLERANCE_NM
    return query[ties], target[ties], miles[ties]


def _keep_first_two_per_position(
    points: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Keep the first two boats per position, in sail order; no others can be a nearest rival."""
    position_key = np.vstack([points, group_ids])
    order = np.lexsort(position_key)
    third_or_later = np.zeros(len(order), dtype=bool)
    third_or_later[2:] = (
        position_key[:, order[2:]] == position_key[:, order[:-2]]
    ).all(axis=0)
    return order[~third_or_later]


def _find_nearest_in_groups(boats: DataFrame, keys: list[str]) -> DataFrame:
    def kernel(table: pa.Table, group_ids: np.ndarray) -> pa.Table:
        points = to_position_vectors(table)
        row_ids = np.arange(len(table))
        sentinel = len(table)
        targets = _keep_first_two_per_position(points, group_ids)
        query, target, miles = _sweep_nearest_neighbours(
            points, group_ids, row_ids, row_ids, targets
        )
        rival = np.full(len(table), sentinel)
        distance = np.full(len(table), np.inf)
        np.minimum.at(rival, query, target)
        np.minimum.at(distance, query, miles)
        unmatched = rival == sentinel
        return (
            table.select(_REPORT_KEY)
            .append_column(
                "rival_sail", table["sail"].take(pa.array(rival, mask=unmatched))
            )
            .append_column("distance_nm", pa.array(distance, mask=unmatched))
        )

    return map_groups(boats, keys, ["sail"], kernel, _SCHEMA)


def _find_nearest_in_large_snapshots(boats: DataFrame) -> DataFrame:
    """Search only the first two boats per position, and reuse the second's result for the rest."""
    position_key = [*RACE_SNAPSHOT_KEY, *AXES]
    row_number = F.row_number().over(Window.partitionBy(position_key).orderBy("sail"))
    candidates = materialize(boats.withColumn("seat", row_number).filter("seat <= 2"))
    representatives = candidates.filter("seat = 2").select(
        *position_key, F.col("sail").alias("second")
    )
    nearest = _find_nearest_across_slabs(candidates.drop("seat")).withColumnRenamed(
        "sail", "asked"
    )
    return (
        boats.join(representatives, position_key, "left")
        .withColumn("asked", F.least("sail", "second"))
        .join(nearest, [*RACE_SNAPSHOT_KEY, "asked"], "left")
        .select(*_REPORT_KEY, "rival_sail", "distance_nm")
    )


def _find_nearest_across_slabs(boats: DataFrame) -> DataFrame:
    """Range-partition each snapshot into equal-count slabs and search those in each boat's range.

    The distance to a boat's nearest neighbour in its own slab bounds its search radius.
    """
    # Project onto an oblique unit axis, so boats on one parallel or meridian get different depths.
    projection = F.expr("0.48D * x + 0.6D * y + 0.64D * z")
    snapshot_order = BandedGroupOrder(RACE_SNAPSHOT_KEY)
    ranked = snapshot_order.with_position(
        boats.withColumn("depth", projection), "depth", "sail", name="slab"
    )
    targets = materialize(
        ranked.withColumn("slab", F.expr(f"slab DIV {get_sweep_limit(boats)}"))
    )

    radius = (
        F.coalesce(F.col("distance_nm") / EARTH_RADIUS_NM, F.lit(2)) + _CHORD_TOLERANCE
    )
    search_bounds = (
        targets.join(
            _find_nearest_in_groups(targets, [*RACE_SNAPSHOT_KEY, "slab"]), _REPORT_KEY
        )
        .withColumn(
            "depth",
            F.explode(F.array(F.col("depth") - radius, F.col("depth") + radius)),
        )
        .select(*_REPORT_KEY, *AXES, "depth")
    )
    # As-of join on depth: sort the bounds together with the slab starts to find each bound's slab.
    slab_starts = targets.groupBy(*RACE_SNAPSHOT_KEY, "slab").agg(
        F.min("depth").alias("depth")
    )
    bounds_and_starts = materialize(
        search_bounds.unionByName(slab_starts, allowMissingColumns=True)
    )
    bound_slab = F.zeroifnull("entered")
    queries = (
        snapshot_order.with_smaller(
            bounds_and_starts, "depth", {"entered": max_agg("slab")}, {}
        )
        .filter("sail IS NOT NULL")
        .groupBy(*_REPORT_KEY, *AXES)
        .agg(F.explode(F.sequence(F.min(bound_slab), F.max(bound_slab))).alias("slab"))
    )

    def kernel(table: pa.Table, slab_ids: np.ndarray) -> pa.Table:
        boat_ids = np.asarray(
            table["sail"].combine_chunks().dictionary_encode().indices
        )
        is_query = np.asarray(table["depth"].is_null())
        query, target, miles = _sweep_nearest_neighbours(
            to_position_vectors(table),
            slab_ids,
            boat_ids,
            np.flatnonzero(is_query),
            np.flatnonzero(~is_query),
        )
        return (
            table.select(_REPORT_KEY)
            .take(query)
            .append_column("rival_sail", table["sail"].take(target))
            .append_column("distance_nm", pa.array(miles))
        )

    search_input = targets.unionByName(queries, allowMissingColumns=True)
    return (
        map_groups(search_input, [*RACE_SNAPSHOT_KEY, "slab"], [], kernel, _SCHEMA)
        .withColumn("least", F.min("distance_nm").over(Window.partitionBy(_REPORT_KEY)))
        .filter(F.col("distance_nm") <= F.col("least") + TIE_TOLERANCE_NM)
        .groupBy(_REPORT_KEY)
        .agg(
            F.min("rival_sail").alias("rival_sail"),
            F.min("distance_nm").alias("distance_nm"),
        )
    )
