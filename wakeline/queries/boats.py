"""Queries for statistics by boat, nation and sea area."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import boats, fleet, identities
from wakeline.queries.shared_sql import POSITION_FIXES, REPORTS, TYPED_ROWS
from wakeline.sources.tables import read_table


def boat_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boat's sailor and team history with validity intervals (SCD Type 2)."""
    return boats.build_name_history(read_table(spark, data_dir, "silver_reports"))


BOAT_NAME_HISTORY_SQL = f"""
WITH changes AS (
    SELECT *, [sailor, team] IS DISTINCT FROM
        lag([sailor, team]) OVER (PARTITION BY race_id, sail ORDER BY file_ts) AS changed
    FROM {REPORTS} WHERE sailor <> ''
), versions AS (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY race_id, sail ORDER BY file_ts)::INTEGER
        AS version_no
    FROM changes
)
SELECT race_id, sail, version_no, sailor, team, min(file_ts) AS valid_from,
    lead(min(file_ts)) OVER (PARTITION BY race_id, sail ORDER BY version_no) AS valid_to,
    count(*) AS reports
FROM versions GROUP BY race_id, sail, version_no, sailor, team
"""


def boat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sailor, reporting period, speed and distance in one row per race and boat."""
    return boats.summary(read_table(spark, data_dir, "silver_reports"))


BOAT_SUMMARY_SQL = f"""
WITH reports AS {REPORTS}
SELECT race_id, sail,
    (SELECT o.sailor FROM reports o
     WHERE o.race_id = r.race_id AND o.sail = r.sail AND o.sailor <> ''
     GROUP BY o.sailor ORDER BY count(*) DESC, o.sailor LIMIT 1) AS sailor,
    count(*) AS reports, min(file_ts) AS first_ts, max(file_ts) AS last_ts,
    avg(speed_30min) AS mean_speed, max(speed_30min) AS top_speed,
    sum(distance_last_report) AS logged_nm, arg_max(dtf, file_ts) AS last_dtf
FROM reports r GROUP BY race_id, sail
"""


def daily_boat_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each boat's daily progress toward the finish, in nautical miles."""
    return boats.compute_daily_progress(read_table(spark, data_dir, "silver_reports"))


DAILY_BOAT_PROGRESS_SQL = f"""
WITH days AS (
    SELECT race_id, sail, report_time::DATE AS race_day, count(*) AS reports,
        avg(speed_30min) AS mean_speed, arg_max(dtf, file_ts) AS closing_dtf
    FROM {REPORTS} WHERE report_time IS NOT NULL GROUP BY ALL
)
SELECT a.*, b.closing_dtf::DOUBLE - a.closing_dtf AS gained_nm
FROM days a LEFT JOIN days b
    ON a.race_id = b.race_id AND a.sail = b.sail AND b.race_day = a.race_day - 1
"""


def best_24h_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three boats in each race by longest 24-hour distance."""
    return boats.get_top_day_runs(read_table(spark, data_dir, "silver_reports"))


BEST_24H_RUNS_SQL = f"""
SELECT race_id,
    row_number() OVER (PARTITION BY race_id ORDER BY distance_24h DESC, file_ts, sail)::INTEGER
        AS place,
    sail, file_ts, distance_24h
FROM (
    SELECT * FROM {REPORTS} WHERE distance_24h > 0 AND distance_24h <= 1080
    QUALIFY row_number() OVER (PARTITION BY race_id, sail ORDER BY distance_24h DESC, file_ts) = 1)
QUALIFY place <= 3
"""


def rolling_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each boat's mean and maximum speed over a trailing 24-hour window."""
    return boats.rolling_speed(read_table(spark, data_dir, "silver_reports"))


ROLLING_SPEED_SQL = f"""
WITH reports AS {REPORTS}
SELECT a.race_id, a.sail, a.file_ts, a.report_time, count(b.speed_30min) AS samples,
    avg(b.speed_30min) AS mean_speed, max(b.speed_30min) AS top_speed
FROM reports a JOIN reports b ON a.race_id = b.race_id AND a.sail = b.sail
    AND b.report_time > a.report_time - INTERVAL 24 HOUR AND b.report_time <= a.report_time
GROUP BY ALL
"""


def stall_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a boat stayed below two knots for at least two consecutive reports."""
    return boats.detect_stalls(read_table(spark, data_dir, "silver_reports"))


STALL_EPISODES_SQL = f"""
WITH reports AS {REPORTS}
SELECT race_id, sail, min(file_ts) AS first_ts, max(file_ts) AS last_ts, count(*) AS reports,
    avg(speed_30min) AS mean_speed, resumed_ts
FROM (
    SELECT *, (SELECT min(o.file_ts) FROM reports o WHERE o.race_id = r.race_id AND o.sail = r.sail
               AND o.file_ts > r.file_ts AND o.speed_30min >= 2) AS resumed_ts
    FROM reports r WHERE speed_30min < 2)
GROUP BY race_id, sail, resumed_ts HAVING count(*) >= 2
"""


def nation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up entry counts and mean speed by nation and race, with subtotals and a grand total."""
    return fleet.aggregate_by_nation(read_table(spark, data_dir, "silver_reports"))


NATION_ROLLUP_SQL = f"""
SELECT ['nation_race', 'nation', NULL, 'total'][grouping(nation_code, race_id) + 1] AS grain,
    nation_code, race_id, count(*) AS reports, count(DISTINCT (race_id, sail)) AS boats,
    count(DISTINCT nullif(sailor, '')) AS sailors, avg(speed_24h) AS mean_speed
FROM {REPORTS} GROUP BY ROLLUP (nation_code, race_id) HAVING count(*) > 0
"""


def sea_area_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, speed and mean heading across all races on a five-degree grid."""
    return fleet.aggregate_by_sea_area(read_table(spark, data_dir, "silver_reports"))


SEA_AREA_GRID_SQL = f"""
SELECT * EXCLUDE (east, north),
    CASE WHEN sqrt(east ^ 2 + north ^ 2) >= 1e-6
         THEN round((degrees(atan2(east, north)) + 360) % 360, 2) % 360 END AS mean_heading
FROM (
    SELECT (floor(latitude::DOUBLE / 5) * 5)::INTEGER AS cell_lat,
        (floor(longitude::DOUBLE / 5) * 5)::INTEGER AS cell_lon,
        count(*) AS fixes, count(DISTINCT (race_id, sail)) AS boats,
        avg(speed_30min) FILTER (isfinite(speed_30min)) AS mean_speed,
        avg(sin(radians(heading_30min))) FILTER (heading_30min BETWEEN 0 AND 360) AS east,
        avg(cos(radians(heading_30min))) FILTER (heading_30min BETWEEN 0 AND 360) AS north
    FROM {POSITION_FIXES} GROUP BY cell_lat, cell_lon)
"""


def resolve_boat_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve sail number variants linked by shared sailors to one canonical sail number."""
    bronze_df = read_table(spark, data_dir, "bronze_rows")
    return identities.resolve_boats(
        bronze_df, read_table(spark, data_dir, "long_names")
    )


RESOLVE_BOAT_IDENTITIES_SQL = f"""
WITH RECURSIVE entries AS (
    SELECT race_id, sail, sailor, count(*) AS n FROM {TYPED_ROWS} WHERE sail <> '' GROUP BY ALL
), sails AS (
    SELECT race_id, sail, sum(n)::BIGINT AS row_count FROM entries GROUP BY ALL
), reached AS (
    SELECT race_id, sail, row_count, sail AS other FROM sails
    UNION
    SELECT r.race_id, r.sail, r.row_count, b.sail FROM reached r
    JOIN entries a ON a.race_id = r.race_id AND a.sail = r.other AND a.sailor <> ''
    JOIN entries b ON b.race_id = r.race_id AND b.sailor = a.sailor
)
SELECT r.race_id, r.sail, r.row_count, first(other ORDER BY s.row_count DESC, other) AS main_sail,
    count(*) AS spellings
FROM reached r JOIN sails s ON s.race_id = r.race_id AND s.sail = r.other GROUP BY ALL
"""
