"""Streaming queries that process all available data and return the resulting live table."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.queries.shared_sql import TYPED_ROWS
from wakeline.runtime import create_scratch_folder
from wakeline.sources.tables import stream_table
from wakeline.streaming.live import DailyRaceStats, LiveLeaderboard, ReportingSessions


def stream_live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each boat's latest report and rank from the silver stream."""
    leaderboard = LiveLeaderboard(spark, create_scratch_folder(spark))
    leaderboard.follow(stream_table(spark, data_dir, "silver_reports"))
    return leaderboard.read()


STREAM_LIVE_LEADERBOARD_SQL = """
SELECT race_id, sail, rank() OVER (PARTITION BY race_id ORDER BY dtf)::INTEGER AS place,
    file_ts, report_time, sailor, latitude, longitude, dtf
FROM (
    SELECT * FROM silver_reports WHERE sail <> '' AND isfinite(dtf)
    QUALIFY row_number() OVER (
        PARTITION BY race_id, sail ORDER BY file_ts DESC, source_file DESC, row_no DESC) = 1)
"""


def stream_daily_race_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily speed statistics per race from the bronze stream."""
    stats = DailyRaceStats(spark, create_scratch_folder(spark))
    stats.follow(stream_table(spark, data_dir, "bronze_rows"))
    return stats.read()


STREAM_DAILY_RACE_STATS_SQL = f"""
SELECT race_id, report_time::DATE AS race_day, count(*) AS reports,
    count(*) FILTER (isnan(latitude) OR isnan(longitude)) AS unlocated,
    avg(speed_30min) AS mean_speed, max(speed_30min) AS top_speed, min(dtf) AS least_dtf
FROM {TYPED_ROWS} WHERE report_time IS NOT NULL GROUP BY race_id, race_day
"""


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each boat's reports from the silver stream, with a maximum gap of eight hours."""
    sessions = ReportingSessions(spark, create_scratch_folder(spark))
    sessions.follow(stream_table(spark, data_dir, "silver_reports"))
    return sessions.read()


STREAM_REPORTING_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, report_time > INTERVAL 8 HOUR
        + lag(report_time) OVER (PARTITION BY race_id, sail ORDER BY report_time) AS after_gap
    FROM (SELECT DISTINCT race_id, sail, report_time FROM silver_reports)
    WHERE sail <> '' AND report_time IS NOT NULL
), sessions AS (
    SELECT *,
        count(*) FILTER (after_gap) OVER (PARTITION BY race_id, sail ORDER BY report_time) AS n
    FROM gaps
)
SELECT race_id, sail, min(report_time) AS first_time, max(report_time) AS last_time,
    count(*) AS reports
FROM sessions GROUP BY race_id, sail, n
"""
