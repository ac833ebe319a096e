"""Cluster reports into speed regimes using k-means on three speed columns."""

from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wakeline.functions.geo import MAX_SPEED_KTS
from wakeline.operators.series import reports
from wakeline.runtime import materialize
from wakeline.schemas import BOAT_KEY

_SPEED_COLUMNS = ("speed_30min", "speed_last_report", "speed_24h")

# Fitting stops once an iteration reassigns no more than this fraction of the reports.
_CONVERGENCE_FRACTION = 0.005

_MAX_HISTOGRAM_ITERATIONS = 200


def cluster_sailing_regimes(silver: DataFrame, num_regimes: int = 4) -> DataFrame:
    """Assign each report with three plausible speeds to a regime, numbered by 24-hour speed.

    Lloyd's algorithm is initialised from quantile buckets of the summed speeds, so it needs no
    random seed. No iteration can increase the squared error, so the result is no worse than that
    initial split. Each pass over the reports is one aggregation that returns a row per regime.
    """
    is_plausible = reduce(
        and_, (F.col(name).between(0, MAX_SPEED_KTS) for name in _SPEED_COLUMNS)
    )
    points = materialize(reports(silver, *_SPEED_COLUMNS).filter(is_plausible))

    prev_label = F.lit(-1)
    label = _nearest_centroid(_fit_initial_centroids(points, num_regimes))
    while True:
        clusters = _collect_cluster_stats(points, label, prev_label)
        centroids = [row.centre for row in clusters]
        splittable = [row for row in clusters if row.low != row.high]
        if len(clusters) < num_regimes and splittable:
            # Duplicate points can leave a cluster empty. Reseed it from the highest-error cluster.
            centroids.append(max(splittable, key=lambda row: row.error).high)
        elif sum(row.moved for row in clusters) <= _CONVERGENCE_FRACTION * sum(
            row.size for row in clusters
        ):
            break
        prev_label = label
        label = _nearest_centroid(centroids)

    sorted_labels = [
        row.label for row in sorted(clusters, key=lambda row: row.centre[::-1])
    ]
    regime = F.array_position(F.lit(sorted_labels).cast("array<bigint>"), label) - 1
    return points.select(*BOAT_KEY, "file_ts", regime.cast("int").alias("regime"))


def _fit_initial_centroids(points: DataFrame, num_regimes: int) -> list[list[float]]:
    """Warm-start k-means on a histogram with one-knot bins, to reduce passes over the reports.

    Speeds range from 0 to 45, so the histogram has at most 46^3 bins per initial cluster.
    """
    speed_sum = reduce(add, (F.col(name).cast("double") for name in _SPEED_COLUMNS))
    quantiles = [i / num_regimes for i in range(1, num_regimes)]
    (splits,) = points.agg(F.percentile_approx(speed_sum, quantiles)).first()
    if splits is None:
        return [[0.0] * len(_SPEED_COLUMNS)]
    initial_label = reduce(add, ((speed_sum > split).cast("int") for split in splits))
    histogram = (
        points.groupBy(initial_label.alias("label"), *map(F.floor, _SPEED_COLUMNS))
        .agg(
            F.count("*").alias("size"),
            *(F.avg(name).alias(name) for name in _SPEED_COLUMNS),
        )
        .toArrow()
    )
    means = np.column_stack([histogram[name] for name in _SPEED_COLUMNS])
    labels, counts = np.asarray(histogram["label"]), np.asarray(histogram["size"])
    for _ in range(_MAX_HISTOGRAM_ITERATIONS):
        centroids = np.array(
            [np.average(means, 0, counts * (labels == n)) for n in np.unique(labels)]
        )
        prev_labels, labels = labels, ((means[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
    return centroids.tolist()


def _collect_cluster_stats(
    points: DataFrame, label: Column, prev_label: Column
) -> list[Row]:
    """Collect each cluster's centroid, extent, squared error, size and reassignment count."""
    point = F.array(*_SPEED_COLUMNS)
    stats = points.groupBy(label.alias("label")).agg(
        F.array(*map(F.avg, _SPEED_COLUMNS)).alias("centre"),
        F.min(point).alias("low"),
        F.max(point).alias("high"),
        (reduce(add, map(F.var_pop, _SPEED_COLUMNS)) * F.count("*")).alias("error"),
        F.count("*").alias("size"),
        F.count_if(label != prev_label).alias("moved"),
    )
    return sorted(stats.collect())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to each report."""

    def squared_distance(centroid: list[float]) -> Column:
        diffs = (
            f"({name} - {value}D)" for name, value in zip(_SPEED_COLUMNS, centroid)
        )
        return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    distances = F.array(*map(squared_distance, centroids))
    return F.array_position(distances, F.array_min(distances)) - 1
