"""Boat track analytics: legs, position spikes, line crossings and resampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import to_epoch_hour, from_epoch_hour, hours_between
from wakeline.functions.geo import (
    MAX_SPEED_KTS,
    dateline_shift,
    distance_nm,
    initial_bearing,
    wrap_longitude,
)
from wakeline.operators.ordered import GroupOrder, apply_per_group, total
from wakeline.operators.series import fixes
from wakeline.schemas import BOAT_KEY

# Legs shorter than this have no meaningful bearing.
_MIN_LEG_NM = 0.001


def linked_fixes(silver: DataFrame, along: GroupOrder) -> DataFrame:
    """Return fixes with their previous, current and next time and position.

    These are stored in the struct columns ``before``, ``here`` and ``after``.
    """
    fix = F.expr(
        "struct(report_time, double(latitude) latitude, double(longitude) longitude)"
    )
    return along.with_neighbours(fixes(silver), "report_time", fix).withColumn(
        "here", fix
    )


def _elapsed_hours(start: Column, end: Column) -> Column:
    return hours_between(start["report_time"], end["report_time"])


def _speed_kts(start: Column, end: Column) -> Column:
    return distance_nm(start, end) / _elapsed_hours(start, end)


def compute_legs(silver: DataFrame) -> DataFrame:
    """Compute distance, speed and bearing between consecutive fixes, plus cumulative distance."""
    prev_fix = F.col("before")
    curr_fix = F.col("here")
    leg_distance = F.col("distance_nm")

    def compute_leg_metrics(df: DataFrame, along: GroupOrder) -> DataFrame:
        legs_df = (
            linked_fixes(df, along)
            .filter(prev_fix.isNotNull())
            .withColumn("distance_nm", distance_nm(prev_fix, curr_fix))
            .select(
                *BOAT_KEY,
                "report_time",
                prev_fix["report_time"].alias("from_time"),
                leg_distance,
                (leg_distance / _elapsed_hours(prev_fix, curr_fix)).alias("speed_kts"),
                F.when(
                    leg_distance >= _MIN_LEG_NM, initial_bearing(prev_fix, curr_fix)
                ).alias("bearing"),
            )
        )
        return along.with_running(legs_df, "report_time", sailed_nm=total(leg_distance))

    return apply_per_group(silver, BOAT_KEY, compute_leg_metrics)


def detect_position_spikes(
    silver: DataFrame, max_kts: float = MAX_SPEED_KTS
) -> DataFrame:
    """Find isolated outlier fixes whose inbound and outbound speeds both exceed ``max_kts``.

    The speed directly between the two neighbouring fixes must be within the limit.
    """
    prev_fix = F.col("before")
    curr_fix = F.col("here")
    next_fix = F.col("after")
    return (
        apply_per_group(silver, BOAT_KEY, linked_fixes)
        .withColumns(
            {
                "speed_in": _speed_kts(prev_fix, curr_fix),
                "speed_out": _speed_kts(curr_fix, next_fix),
            }
        )
        .filter((F.col("speed_in") > max_kts) & (F.col("speed_out") > max_kts))
        .filter(_speed_kts(prev_fix, next_fix) <= max_kts)
        .select(
            *BOAT_KEY, "report_time", "latitude", "longitude", "speed_in", "speed_out"
        )
    )


def line_crossings(silver: DataFrame) -> DataFrame:
    """Find legs that cross the equator or antimeridian, with hours from leg start to crossing."""
    prev_fix = F.col("before")
    curr_fix = F.col("here")
    lat1 = prev_fix["latitude"]
    lat2 = curr_fix["latitude"]
    lon1 = prev_fix["longitude"]
    lon2 = curr_fix["longitude"]
    lon_shift = dateline_shift(lon1, lon2)

    def build_crossing(
        line_name: str, direction: Column, degrees_to_line: Column, leg_degrees: Column
    ) -> Column:
        fraction = F.when(degrees_to_line == 0, 0).otherwise(
            F.abs(degrees_to_line / leg_degrees)
        )
        return F.struct(
            F.lit(line_name).alias("line_name"),
            curr_fix["report_time"].alias("to_time"),
            direction.alias("direction"),
            (fraction * _elapsed_hours(prev_fix, curr_fix)).alias("hours_in"),
        )

    lat_direction = F.when(lat2 < 0, "south").otherwise("north")
    lon_direction = F.when(lon_shift > 0, "east").otherwise("west")
    equator = build_crossing("equator", lat_direction, lat1, lat2 - lat1)
    dateline = build_crossing(
        "antimeridian", lon_direction, 180 - F.abs(lon1), lon2 + lon_shift - lon1
    )
    crosses_equator = (lat1 < 0) != (lat2 < 0)
    crosses_dateline = lon_shift != 0
    crossings = F.array(
        F.when(crosses_equator, equator), F.when(crosses_dateline, dateline)
    )
    return (
        apply_per_group(silver, BOAT_KEY, linked_fixes)
        .filter(crosses_equator | crosses_dateline)
        .select(
            *BOAT_KEY, prev_fix["report_time"].alias("from_time"), F.inline(crossings)
        )
        .filter("line_name IS NOT NULL")
    )


def resample_hourly(silver: DataFrame, max_gap_hours: float = 12) -> DataFrame:
    """Resample each boat's position on the hour, interpolating gaps of up to ``max_gap_hours``."""
    curr_fix = F.col("here")
    next_fix = F.col("after")
    grid_time = F.col("grid_time")
    start = curr_fix["report_time"]
    gap_hours = _elapsed_hours(curr_fix, next_fix)
    lon_shift = dateline_shift(curr_fix["longitude"], next_fix["longitude"])
    interpolation_columns = {
        "end": F.when(gap_hours <= max_gap_hours, next_fix["report_time"]).otherwise(
            start
        ),
        "north_per_hour": (next_fix["latitude"] - curr_fix["latitude"]) / gap_hours,
        "east_per_hour": (next_fix["longitude"] + lon_shift - curr_fix["longitude"])
        / gap_hours,
    }

    def interpolate(axis: str, rate_column: str) -> Column:
        return curr_fix[axis] + F.zeroifnull(
            F.col(rate_column) * hours_between(start, grid_time)
        )

    return (
        apply_per_group(silver, BOAT_KEY, linked_fixes)
        .withColumns(interpolation_columns)
        .withColumn(
            "hour",
            F.explode(F.sequence(to_epoch_hour(start), to_epoch_hour(F.col("end")))),
        )
        .withColumn("grid_time", from_epoch_hour(F.col("hour")))
        .filter(
            (grid_time == start) | ((grid_time > start) & (grid_time < F.col("end")))
        )
        .select(
            *BOAT_KEY,
            grid_time,
            interpolate("latitude", "north_per_hour").alias("latitude"),
            wrap_longitude(interpolate("longitude", "east_per_hour")).alias(
                "longitude"
            ),
            (grid_time > start).alias("interpolated"),
        )
    )
