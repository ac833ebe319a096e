"""Shared helpers for the two boat proximity searches.

Positions are unit vectors. The chord length between two positions increases with their
great-circle distance and is never less than their separation along any axis. A sweep over boats
sorted along an axis can therefore stop as soon as that separation is too large.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.functions.geo import EARTH_RADIUS_NM, is_valid_position, unit_vector
from wakeline.operators.groups import get_group_limit, group_starts
from wakeline.operators.series import reports

AXES = ("x", "y", "z")

# A sweep takes superlinear time, so its group size limit is lower than a window's.
_MAX_SWEEP_BOATS = 10_000


def get_sweep_limit(df: DataFrame) -> int:
    """Return the maximum number of boats per sweep."""
    return min(_MAX_SWEEP_BOATS, get_group_limit(df))


def get_located_reports(silver: DataFrame) -> DataFrame:
    """Return reports with a valid position, converted to ``x``, ``y`` and ``z``."""
    valid_df = reports(silver, "latitude", "longitude").filter(is_valid_position())
    return valid_df.withColumns(unit_vector()).drop("latitude", "longitude")


def nm_to_chord(distance_nm: float) -> float:
    """Convert a great-circle distance in nautical miles to a unit-sphere chord length."""
    return 2 * math.sin(distance_nm / (2 * EARTH_RADIUS_NM))


def chord_to_nm(chord: np.ndarray) -> np.ndarray:
    """Convert unit-sphere chord lengths to great-circle distances in nautical miles."""
    return 2 * EARTH_RADIUS_NM * np.arcsin(np.minimum(chord / 2, 1))


def to_position_vectors(table: pa.Table) -> np.ndarray:
    """Return a batch's positions as an array with one row per axis."""
    return np.stack([np.asarray(table[axis]) for axis in AXES])


def chord_lengths(
    points: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Compute the chord length for each pair of point indices."""
    return np.sqrt(
        sum((axis[left_indices] - axis[right_indices]) ** 2 for axis in points)
    )


def sweep_keys(points: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Build complex sort keys that order points by group, then along the group's widest axis.

    NumPy sorts and searches complex numbers by real part (the group ID), then by imaginary part
    (the coordinate on the axis with the largest spread).
    """
    starts = group_starts(group_ids)
    centroids = np.add.reduceat(points, starts, axis=1) / np.diff(
        starts, append=len(group_ids)
    )
    widest_axis = np.add.reduceat(
        np.abs(points - centroids[:, group_ids]), starts, axis=1
    ).argmax(axis=0)
    return group_ids + 1j * points[widest_axis[group_ids], np.arange(len(group_ids))]
