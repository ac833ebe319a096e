"""Boat rankings by distance to finish, across all fleets in a race."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import hours_between
from wakeline.operators.groups import join_salted
from wakeline.operators.inversions import count_inversions
from wakeline.operators.ordered import (
    GroupOrder,
    WindowedGroupOrder,
    max_agg,
    least,
    apply_per_group,
    count_agg,
    with_run_number,
)
from wakeline.operators.series import reports
from wakeline.runtime import materialize
from wakeline.schemas import BOAT_KEY, RACE_SNAPSHOT_KEY


def _get_reports_with_dtf(silver: DataFrame, *columns: str) -> DataFrame:
    return reports(silver, "dtf", *columns).filter("dtf IS NOT NULL")


def compute_standings(silver: DataFrame) -> DataFrame:
    """Compute each boat's rank and gaps per snapshot, and places gained since its last report."""

    def rank_boats(df: DataFrame, order: GroupOrder) -> DataFrame:
        ranked_df = order.with_smaller(
            _get_reports_with_dtf(df),
            "dtf",
            smaller={"ahead": count_agg(), "next_dtf": max_agg("dtf")},
            overall={"boats": count_agg(), "leader_dtf": least("dtf")},
        )
        return ranked_df.selectExpr(
            *RACE_SNAPSHOT_KEY,
            "sail",
            "dtf",
            "int(coalesce(ahead, 0) + 1) AS place",
            "boats",
            "double(dtf) - leader_dtf AS gap_leader",
            "double(dtf) - next_dtf AS gap_ahead",
        )

    def add_places_gained(df: DataFrame, order: GroupOrder) -> DataFrame:
        lagged_df = order.with_neighbours(df, "file_ts", F.col("place"))
        return lagged_df.selectExpr(
            *standings_df.columns, "before - place AS places_gained"
        )

    standings_df = apply_per_group(silver, RACE_SNAPSHOT_KEY, rank_boats)
    return apply_per_group(standings_df, BOAT_KEY, add_places_gained, census=silver)


def lead_spells(silver: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots with the same leader, and each run's largest margin.

    Each task emits only its top two boats per snapshot, so a large snapshot is never shuffled
    whole into one partition. The per-race window then processes one row per snapshot.
    """
    place = F.row_number().over(
        Window.partitionBy(RACE_SNAPSHOT_KEY).orderBy("dtf", "sail")
    )
    margin = F.when(F.count("*") > 1, F.max("dtf").cast("double") - F.min("dtf"))
    leaders_df = (
        _get_reports_with_dtf(silver)
        .withColumn("place", place)
        .filter("place <= 2")
        .groupBy(RACE_SNAPSHOT_KEY)
        .agg(F.min_by("sail", "place").alias("sail"), margin.alias("margin"))
    )
    return (
        with_run_number(
            leaders_df,
            WindowedGroupOrder(["race_id"]),
            "file_ts",
            F.col("sail"),
            "spell_no",
        )
        .groupBy("race_id", "spell_no", "sail")
        .agg(
            F.min("file_ts").alias("first_ts"),
            F.max("file_ts").alias("last_ts"),
            F.count("*").alias("snapshots"),
            F.max("margin").alias("best_margin"),
        )
    )


def overtakes(silver: DataFrame) -> DataFrame:
    """Count how often each boat overtook a rival or was overtaken between consecutive snapshots.

    An overtake is an inversion between the previous and current rankings, so overtakes are
    counted by sorting, without generating pairs of boats.
    """

    def add_previous_report(df: DataFrame, order: GroupOrder) -> DataFrame:
        return order.with_neighbours(
            _get_reports_with_dtf(df), "file_ts", F.struct("file_ts", "dtf")
        )

    reports_df = materialize(apply_per_group(silver, BOAT_KEY, add_previous_report))
    # This per-race window processes only one row per snapshot.
    previous_snapshot_ts = F.lag("file_ts").over(
        Window.partitionBy("race_id").orderBy("file_ts")
    )
    snapshots_df = (
        reports_df.select(RACE_SNAPSHOT_KEY)
        .distinct()
        .withColumn("race_before", previous_snapshot_ts)
    )
    transitions_df = join_salted(
        reports_df, snapshots_df, RACE_SNAPSHOT_KEY, "sail"
    ).selectExpr(
        *RACE_SNAPSHOT_KEY,
        "sail",
        "coalesce(before.dtf, dtf) AS x",
        "dtf AS y",
        # Exclude boats missing from the race's previous snapshot from this comparison.
        "IF(before.file_ts = race_before, 1L, 0L) AS weight",
    )
    return (
        count_inversions(transitions_df, RACE_SNAPSHOT_KEY, ["sail"], census=reports_df)
        .groupBy(BOAT_KEY)
        .agg(
            F.sum(F.expr("weight * greater_before")).alias("passes_made"),
            F.sum(F.expr("weight * smaller_after")).alias("passes_suffered"),
        )
    )


def time_behind_leader(silver: DataFrame) -> DataFrame:
    """Find when each report's distance to finish was first reached, and by which boat.

    This is the running minimum of report time within a race, ordered by ascending distance.
    """

    def add_earliest_report(df: DataFrame, order: GroupOrder) -> DataFrame:
        timestamped_df = _get_reports_with_dtf(df, "report_time").filter(
            "report_time IS NOT NULL"
        )
        earliest = least(F.struct("report_time", "dtf", "sail"))
        return order.with_running(
            timestamped_df, "dtf", "report_time", "sail", "file_ts", front=earliest
        )

    reached_at = F.col("front.report_time")
    return apply_per_group(silver, ["race_id"], add_earliest_report).select(
        *BOAT_KEY,
        "file_ts",
        reached_at.alias("reached_at"),
        F.col("front.sail").alias("first_sail"),
        hours_between(reached_at, F.col("report_time")).alias("hours_behind"),
    )
