"""Queries comparing boats by leaderboard rank and geographic proximity."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import packs, rivals, standings
from wakeline.queries.shared_sql import (
    VALID_COORDINATES,
    REPORTS,
    hours_between_sql,
    distance_nm_sql,
)
from wakeline.sources.tables import read_table

_REPORTS_WITH_DTF = f"(SELECT * FROM {REPORTS} WHERE dtf IS NOT NULL)"
_REPORTS_WITH_POSITION = f"(SELECT * FROM {REPORTS} WHERE {VALID_COORDINATES})"


def race_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boats in each race snapshot across fleets, with gaps and places gained."""
    return standings.compute_standings(read_table(spark, data_dir, "silver_reports"))


RACE_STANDINGS_SQL = f"""
WITH contenders AS {_REPORTS_WITH_DTF}
SELECT *, lag(place) OVER (PARTITION BY race_id, sail ORDER BY file_ts) - place AS places_gained
FROM (
    SELECT race_id, file_ts, a.sail, a.dtf, (1 + count(*) FILTER (b.dtf < a.dtf))::INTEGER AS place,
        count(*) AS boats, a.dtf::DOUBLE - min(b.dtf) AS gap_leader,
        a.dtf::DOUBLE - max(b.dtf) FILTER (b.dtf < a.dtf) AS gap_ahead
    FROM contenders a JOIN contenders b USING (race_id, file_ts)
    GROUP BY race_id, file_ts, a.sail, a.dtf)
"""


def lead_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period in which a boat led a race, with its maximum margin."""
    return standings.lead_spells(read_table(spark, data_dir, "silver_reports"))


LEAD_SPELLS_SQL = f"""
WITH leaders AS (
    SELECT race_id, file_ts, first(sail ORDER BY dtf, sail) AS sail,
        list(dtf::DOUBLE ORDER BY dtf)[2] - min(dtf) AS margin
    FROM {_REPORTS_WITH_DTF} GROUP BY race_id, file_ts
), changes AS (
    SELECT *,
        sail IS DISTINCT FROM lag(sail) OVER (PARTITION BY race_id ORDER BY file_ts) AS changed
    FROM leaders
), spells AS (
    SELECT *,
        sum(changed::INTEGER) OVER (PARTITION BY race_id ORDER BY file_ts)::INTEGER AS spell_no
    FROM changes
)
SELECT race_id, spell_no, sail, min(file_ts) AS first_ts, max(file_ts) AS last_ts,
    count(*) AS snapshots, max(margin) AS best_margin
FROM spells GROUP BY race_id, spell_no, sail
"""


def overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each boat overtook a rival and how often it was overtaken."""
    return standings.overtakes(read_table(spark, data_dir, "silver_reports"))


OVERTAKES_SQL = f"""
WITH steps AS (
    SELECT race_id, sail, dtf, dense_rank() OVER (PARTITION BY race_id ORDER BY file_ts) AS step
    FROM {_REPORTS_WITH_DTF}
), moves AS (
    SELECT a.*, b.dtf AS was FROM steps a
    LEFT JOIN steps b ON a.race_id = b.race_id AND a.sail = b.sail AND b.step = a.step - 1
)
SELECT race_id, a.sail, count(*) FILTER (a.was > b.was AND a.dtf < b.dtf) AS passes_made,
    count(*) FILTER (a.was < b.was AND a.dtf > b.dtf) AS passes_suffered
FROM moves a JOIN moves b USING (race_id, step) GROUP BY race_id, a.sail
"""


def time_behind_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours since the race leader first reached each boat's distance to finish."""
    return standings.time_behind_leader(read_table(spark, data_dir, "silver_reports"))


TIME_BEHIND_LEADER_SQL = f"""
SELECT race_id, sail, file_ts, front.report_time AS reached_at, front.sail AS first_sail,
    {hours_between_sql("front.report_time", "report_time")} AS hours_behind
FROM (
    SELECT *,
        min(struct_pack(report_time, dtf, sail)) OVER (PARTITION BY race_id ORDER BY dtf) AS front
    FROM {_REPORTS_WITH_DTF} WHERE report_time IS NOT NULL)
"""


def nearest_rival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each boat's nearest rival by great-circle distance in every snapshot."""
    return rivals.find_nearest_rivals(read_table(spark, data_dir, "silver_reports"))


NEAREST_RIVAL_SQL = f"""
WITH located AS {_REPORTS_WITH_POSITION}, nearest AS (
    SELECT race_id, file_ts, a.sail, b.sail AS rival, {distance_nm_sql("a", "b")} AS apart
    FROM located a JOIN located b USING (race_id, file_ts) WHERE a.sail <> b.sail
    QUALIFY apart <= min(apart) OVER (PARTITION BY race_id, file_ts, a.sail) + 1e-9
)
SELECT race_id, file_ts, sail, min(rival) AS rival_sail, min(apart) AS distance_nm
FROM located LEFT JOIN nearest USING (race_id, file_ts, sail) GROUP BY ALL
"""


def boat_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each snapshot's packs: connected components of boats linked within 10 nautical miles."""
    return packs.boat_packs(read_table(spark, data_dir, "silver_reports"))


BOAT_PACKS_SQL = f"""
WITH RECURSIVE located AS {_REPORTS_WITH_POSITION}, links AS (
    SELECT race_id, file_ts, a.sail, b.sail AS other
    FROM located a JOIN located b USING (race_id, file_ts) WHERE {distance_nm_sql("a", "b")} <= 10
), reached AS (
    SELECT * FROM links
    UNION
    SELECT race_id, file_ts, r.sail, l.other
    FROM reached r JOIN links l USING (race_id, file_ts) WHERE l.sail = r.other
)
SELECT race_id, file_ts, sail, min(other) AS pack_sail, count(*) AS pack_size
FROM reached GROUP BY ALL
"""
