"""Queries on boat tracks: legs, position spikes, line crossings, resampling and simplification."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import simplify, tracks
from wakeline.queries.shared_sql import (
    POSITION_FIXES,
    hours_between_sql,
    distance_nm_sql,
)
from wakeline.sources.tables import read_table

# Each position fix (b) with the same boat's previous fix (a) and next fix (c).
_CONSECUTIVE_FIXES = f"""(
    SELECT race_id, sail, lag(b) OVER track AS a, b, lead(b) OVER track AS c
    FROM (
        SELECT *, struct_pack(
            report_time, latitude := latitude::DOUBLE, longitude := longitude::DOUBLE) AS b
        FROM {POSITION_FIXES})
    WINDOW track AS (PARTITION BY race_id, sail ORDER BY report_time))"""


def _speed_sql(a: str, b: str) -> str:
    return f"{distance_nm_sql(a, b)} / {hours_between_sql(f'{a}.report_time', f'{b}.report_time')}"


def track_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, speed and bearing between consecutive fixes, plus cumulative distance."""
    return tracks.compute_legs(read_table(spark, data_dir, "silver_reports"))


TRACK_LEGS_SQL = f"""
SELECT race_id, sail, b.report_time, a.report_time AS from_time, {distance_nm_sql("a", "b")} AS distance_nm,
    {_speed_sql("a", "b")} AS speed_kts,
    CASE WHEN distance_nm >= 0.001 THEN (360 + degrees(atan2(
        sin(radians(b.longitude - a.longitude)) * cos(radians(b.latitude)),
        cos(radians(a.latitude)) * sin(radians(b.latitude))
        - sin(radians(a.latitude)) * cos(radians(b.latitude))
          * cos(radians(b.longitude - a.longitude))))) % 360 END AS bearing,
    sum(distance_nm) OVER (PARTITION BY race_id, sail ORDER BY b.report_time) AS sailed_nm
FROM {_CONSECUTIVE_FIXES} WHERE a IS NOT NULL
"""


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated positions that imply an impossible speed, such as a flipped hemisphere."""
    return tracks.detect_position_spikes(read_table(spark, data_dir, "silver_reports"))


POSITION_SPIKES_SQL = f"""
SELECT race_id, sail, b.report_time, b.latitude::FLOAT AS latitude, b.longitude::FLOAT AS longitude,
    {_speed_sql("a", "b")} AS speed_in, {_speed_sql("b", "c")} AS speed_out
FROM {_CONSECUTIVE_FIXES} WHERE speed_in > 45 AND speed_out > 45 AND {_speed_sql("a", "c")} <= 45
"""


def line_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each boat's equator and antimeridian crossings."""
    return tracks.line_crossings(read_table(spark, data_dir, "silver_reports"))


LINE_CROSSINGS_SQL = f"""
WITH legs AS (SELECT *, {hours_between_sql("a.report_time", "b.report_time")} AS took FROM {_CONSECUTIVE_FIXES})
SELECT race_id, sail, a.report_time AS from_time, 'equator' AS line_name, b.report_time AS to_time,
    if(b.latitude < 0, 'south', 'north') AS direction,
    took * abs(a.latitude) / abs(b.latitude - a.latitude) AS hours_in
FROM legs WHERE (a.latitude < 0) <> (b.latitude < 0)
UNION ALL
SELECT race_id, sail, a.report_time, 'antimeridian', b.report_time,
    if(a.longitude > b.longitude, 'east', 'west'),
    if(abs(a.longitude) = 180, 0,
       took * (180 - abs(a.longitude)) / (360 - abs(b.longitude - a.longitude)))
FROM legs WHERE abs(b.longitude - a.longitude) > 180
"""


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every track to a common hourly grid for replay and comparison."""
    return tracks.resample_hourly(read_table(spark, data_dir, "silver_reports"))


RESAMPLE_TRACKS_SQL = f"""
WITH inner_hours AS (
    SELECT *,
        {hours_between_sql("a.report_time", "grid_time")} / {hours_between_sql("a.report_time", "b.report_time")} AS part,
        b.longitude - a.longitude AS step
    FROM (
        SELECT *, unnest(range(
            date_trunc('hour', a.report_time) + INTERVAL 1 HOUR, b.report_time, INTERVAL 1 HOUR))
            AS grid_time
        FROM {_CONSECUTIVE_FIXES} WHERE b.report_time <= a.report_time + INTERVAL 12 HOUR)
), positions AS (
    SELECT race_id, sail, grid_time, a.latitude + part * (b.latitude - a.latitude) AS latitude,
        a.longitude + part * if(abs(step) > 180, step - 360 * sign(step), step) AS longitude,
        true AS interpolated
    FROM inner_hours
    UNION ALL
    SELECT race_id, sail, report_time, latitude, longitude, false
    FROM {POSITION_FIXES} WHERE report_time = date_trunc('hour', report_time)
)
SELECT * REPLACE (longitude - 360 * floor((longitude + 180) / 360) AS longitude) FROM positions
"""


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track, preserving its shape within a tolerance of 0.1 degrees."""
    return simplify.simplify_tracks(read_table(spark, data_dir, "silver_reports"))
