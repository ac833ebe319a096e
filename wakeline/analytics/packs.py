"""Group each snapshot's boats into packs by single-linkage clustering on distance."""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.sphere import (
    AXES,
    nm_to_chord,
    chord_lengths,
    get_located_reports,
    sweep_keys,
    get_sweep_limit,
    to_position_vectors,
)
from wakeline.operators.components import connected_components, relabel, union_sets
from wakeline.operators.groups import (
    apply_by_group_size,
    group_starts,
    join_salted,
    map_groups,
)
from wakeline.runtime import materialize, release, scratch_scope
from wakeline.schemas import RACE_SNAPSHOT_KEY, silver_schema

_REPORT_KEY = [*RACE_SNAPSHOT_KEY, "sail"]

# An unresolved box is subdivided into this many parts along each axis.
_MAX_SUBDIVISIONS = 4


def boat_packs(silver: DataFrame, radius_nm: float = 10) -> DataFrame:
    """Label each located report with its pack's lowest sail number and size.

    Two boats in the same race and snapshot are linked if they are at most ``radius_nm`` apart.
    """
    radius = nm_to_chord(radius_nm)
    return apply_by_group_size(
        silver,
        RACE_SNAPSHOT_KEY,
        whole=lambda df: _find_packs_by_sweep(get_located_reports(df), radius),
        split=lambda df: _find_packs_by_grid(
            materialize(get_located_reports(df)), radius
        ),
        limit=get_sweep_limit(silver),
    )


def _label_packs(
    points: np.ndarray, group_ids: np.ndarray, radius: float
) -> np.ndarray:
    """Label each boat with the lowest index in its pack.

    The sweep scans forward from each boat along the sorted axis, up to ``radius``. It skips runs
    of boats already in the same pack, which avoids comparing every pair in a dense fleet.
    """
    key = sweep_keys(points, group_ids)
    order = np.argsort(key)
    scan_end = np.searchsorted(
        key[order], key[order] + 1.000001j * radius, side="right"
    )
    labels = np.arange(len(order))
    current = np.arange(len(order))
    candidate, run_end = current + 1, current + 1
    while (in_range := candidate < scan_end[current]).any():
        current = current[in_range]
        candidate = candidate[in_range]
        left, right = order[current], order[candidate]
        different_pack = labels[left] != labels[right]
        left = left[different_pack]
        right = right[different_pack]
        linked = chord_lengths(points, left, right) <= radius
        if linked.any():
            labels = union_sets(labels, left[linked], right[linked])
            bounds = np.append(group_starts(labels[order]), len(order))
            run_end = np.repeat(bounds[1:], np.diff(bounds))
        candidate = np.where(different_pack, candidate + 1, run_end[candidate])
    return labels


def _find_packs_by_sweep(boats: DataFrame, radius: float) -> DataFrame:
    def kernel(table: pa.Table, snapshot_ids: np.ndarray) -> pa.Table:
        labels = _label_packs(to_position_vectors(table), snapshot_ids, radius)
        return (
            table.select(_REPORT_KEY)
            .append_column("pack_sail", table["sail"].take(labels))
            .append_column("pack_size", pa.array(np.bincount(labels)[labels]))
        )

    schema = f"{silver_schema(*_REPORT_KEY)}, pack_sail string, pack_size bigint"
    return map_groups(boats, RACE_SNAPSHOT_KEY, ["sail"], kernel, schema)


def _find_packs_by_grid(boats: DataFrame, radius: float) -> DataFrame:
    """Find packs in large snapshots by clustering grid cells instead of individual boats.

    A cell's diagonal is shorter than ``radius``, so all of its boats start in the same pack.
    """
    cell_size = 0.999999 * radius / math.sqrt(3)
    boats = boats.withColumn("pack", _box_key(cell_size).cast("string"))
    pack_key = [*RACE_SNAPSHOT_KEY, "pack"]
    cells = boats.groupBy(pack_key).agg(
        F.col("pack").alias("cell"),
        F.min("sail").alias("least_sail"),
        F.count("*").alias("boats"),
    )
    for merges in _iter_pack_merges(boats, cell_size, radius):
        cells = relabel(cells, RACE_SNAPSHOT_KEY, "pack", merges)
    cells = materialize(cells)
    packs = cells.groupBy(pack_key).agg(
        F.min("least_sail").alias("pack_sail"), F.sum("boats").alias("pack_size")
    )
    cell_packs = join_salted(cells, packs, pack_key, "cell")
    labelled = join_salted(
        boats.withColumnRenamed("pack", "cell"),
        cell_packs,
        [*RACE_SNAPSHOT_KEY, "cell"],
        "sail",
    )
    return labelled.select(*_REPORT_KEY, "pack_sail", "pack_size")


def _iter_pack_merges(
    boats: DataFrame, box_size: float, radius: float
) -> Iterator[DataFrame]:
    """Yield each iteration's merges of packs that have boats within ``radius`` of each other.

    Most pairs of nearby boxes are resolved by their extents or by one sample boat from each. An
    unresolved pair that is not otherwise connected is subdivided and tested again. In the worst
    case, this terminates when each box holds a single position. Apart from the merges, an
    iteration's materialized DataFrames are released by the end of the next one.
    """
    boxes = _aggregate_boxes(boats, box_size)
    pairs = _pair_nearby_cells(boxes)
    to_release = [boxes]
    boats_to_release = []
    while True:
        tested_pairs = _prune_box_pairs(pairs, radius)
        edges = (
            tested_pairs.filter("linked")
            .select(*RACE_SNAPSHOT_KEY, "a", "b")
            .distinct()
        )
        with scratch_scope(boats.sparkSession) as keep:
            merges = keep(connected_components(edges, RACE_SNAPSHOT_KEY))
        yield merges

        pairs = tested_pairs.filter("NOT linked")
        for endpoint in "ab":
            pairs = relabel(pairs, RACE_SNAPSHOT_KEY, endpoint, merges)
        pairs = materialize(
            pairs.filter("a != b").select(*RACE_SNAPSHOT_KEY, "box_a", "box_b")
        )
        release(tested_pairs, *to_release)
        if pairs.isEmpty():
            release(pairs, *boats_to_release)
            return

        pending_boxes = pairs.selectExpr(
            *RACE_SNAPSHOT_KEY, "explode(array(box_a, box_b)) AS box"
        )
        keyed_boats = boats.withColumn("box", _box_key(box_size))
        pending_boats = keyed_boats.join(
            pending_boxes, [*RACE_SNAPSHOT_KEY, "box"], "left_semi"
        )
        boats = materialize(relabel(pending_boats, RACE_SNAPSHOT_KEY, "pack", merges))
        box_size = box_size / _MAX_SUBDIVISIONS
        release(*boats_to_release)
        boxes = _aggregate_boxes(boats, box_size)
        to_release = [pairs, boxes]
        boats_to_release = [boats]
        for endpoint in "ab":
            children = boxes.selectExpr(
                *RACE_SNAPSHOT_KEY, f"parent AS box_{endpoint}", f"info AS {endpoint}"
            )
            pairs = pairs.join(children, [*RACE_SNAPSHOT_KEY, f"box_{endpoint}"])


def _box_key(box_size: float) -> Column:
    return F.array(*(F.floor(F.col(axis) / box_size) for axis in AXES))


def _aggregate_boxes(boats: DataFrame, box_size: float) -> DataFrame:
    """Return each non-empty box with its ``parent`` box, pack, extent and one sample position."""
    extent = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in AXES
        for agg in ("min", "max")
    ]
    info = F.struct("pack", "box", F.min(F.struct(*AXES)).alias("sample"), *extent)
    return materialize(
        boats.withColumns(
            {
                "box": _box_key(box_size),
                "parent": _box_key(box_size * _MAX_SUBDIVISIONS),
            }
        )
        .groupBy(*RACE_SNAPSHOT_KEY, "pack", "box", "parent")
        .agg(info.alias("info"))
        .drop("pack")
    )


def _pair_nearby_cells(cells: DataFrame) -> DataFrame:
    """Return unique pairs of cells at most two steps apart; each cell generates at most 62."""
    offsets = [
        list(offset) for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    neighbour = F.expr("array(box[0] + step[0], box[1] + step[1], box[2] + step[2])")
    return (
        cells.withColumn("step", F.explode(F.lit(offsets)))
        .select(*RACE_SNAPSHOT_KEY, neighbour.alias("box"), F.col("info").alias("a"))
        .join(cells.withColumnRenamed("info", "b"), [*RACE_SNAPSHOT_KEY, "box"])
    )


def _euclidean_norm(components: list[str]) -> Column:
    return F.sqrt(F.expr(" + ".join(f"({expr}) * ({expr})" for expr in components)))


def _prune_box_pairs(pairs: DataFrame, radius: float) -> DataFrame:
    """Keep box pairs whose extents are within ``radius``; flag those whose samples are too."""
    min_distance = _euclidean_norm(
        [f"greatest(0, a.min_{i} - b.max_{i}, b.min_{i} - a.max_{i})" for i in AXES]
    )
    linked = _euclidean_norm([f"a.sample.{i} - b.sample.{i}" for i in AXES]) <= radius
    return materialize(
        pairs.filter(min_distance <= radius)
        .withColumn("linked", linked)
        .selectExpr(
            *RACE_SNAPSHOT_KEY,
            "a.pack a",
            "b.pack b",
            "a.box box_a",
            "b.box box_b",
            "linked",
        )
    )
