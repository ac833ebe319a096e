"""Curation job that builds cleaned, ranked reports and a boat dimension from silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.analytics.boats import build_name_history
from wakeline.analytics.tracks import detect_position_spikes
from wakeline.functions.geo import MAX_SPEED_KTS, is_valid_position
from wakeline.operators.ordered import (
    GroupOrder,
    max_agg,
    least,
    apply_per_group,
    count_agg,
)
from wakeline.operators.quality import with_repaired_time
from wakeline.operators.series import reports
from wakeline.runtime import children, exists, scratch_scope
from wakeline.schemas import (
    BOAT_KEY,
    NUMERIC_COLUMNS,
    HEADING_COLUMNS,
    POSITION_COLUMNS,
    RACE_SNAPSHOT_KEY,
    SPEED_COLUMNS,
)

_FIGURES = (
    "local_time",
    "utc_time",
    *POSITION_COLUMNS,
    *NUMERIC_COLUMNS,
    "place",
    "gap_leader",
)


class CuratedReports:
    """A versioned star schema in Parquet: a ``reports`` fact table and a ``boats`` dimension.

    Each build writes a new version, which becomes visible once its reports are committed. Readers
    therefore always see a consistent pair of tables, even after an interrupted build.
    """

    def __init__(self, spark: SparkSession, gold: str):
        self._spark, self._root = spark, f"{gold}/curated"

    def build(self, silver: DataFrame) -> None:
        """Write a new version with one report for every boat and snapshot in ``silver``.

        Report times are repaired and also given in UTC. Invalid positions, position spikes and
        out-of-range headings and speeds are set to null without dropping the report. Boats are
        ranked across all fleets.
        """
        last_version = max(
            map(int, filter(str.isdigit, children(self._spark, self._root))), default=0
        )
        version_path = f"{self._root}/{last_version + 1:06d}"
        with scratch_scope(self._spark):
            build_name_history(silver).write.parquet(f"{version_path}/boats")
            facts = _facts(silver, self._spark.read.parquet(f"{version_path}/boats"))
            writer = facts.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(f"{version_path}/reports")

    def boats(self) -> DataFrame:
        """Return each version of a boat's sailor and team with its validity period (SCD type 2)."""
        return self._spark.read.parquet(f"{self._edition()}/boats")

    def read(self) -> DataFrame:
        """Return the reports joined to the sailor and team of the boat version they reference."""
        version_path = self._edition()
        join_keys = [*BOAT_KEY, "version_no"]
        facts, boats = (
            self._spark.read.parquet(f"{version_path}/{table}")
            for table in ("reports", "boats")
        )
        enriched = facts.join(
            boats.select(*join_keys, "sailor", "team"), join_keys, "left"
        )
        return enriched.select(
            *BOAT_KEY, "file_ts", "version_no", "sailor", "team", *_FIGURES
        )

    def _edition(self) -> str:
        for version in reversed(children(self._spark, self._root)):
            if exists(self._spark, f"{self._root}/{version}/reports/_SUCCESS"):
                return f"{self._root}/{version}"
        raise FileNotFoundError(f"{self._root} holds no complete edition")


def _facts(silver: DataFrame, boats: DataFrame) -> DataFrame:
    def add_ranking_stats(df: DataFrame, order: GroupOrder) -> DataFrame:
        boat_reports = reports(df, "report_time", *POSITION_COLUMNS, *NUMERIC_COLUMNS)
        nulls_last = boat_reports.withColumn(
            "to_go", F.coalesce("dtf", F.lit(float("inf")))
        )
        return order.with_smaller(
            nulls_last, "to_go", {"ahead": count_agg()}, {"best": least("dtf")}
        )

    def forward_fill_version(df: DataFrame, order: GroupOrder) -> DataFrame:
        return order.with_running(df, "file_ts", version_no=max_agg("begins"))

    version_starts = boats.selectExpr(
        *BOAT_KEY, "valid_from AS file_ts", "version_no AS begins"
    )
    ranked = apply_per_group(silver, RACE_SNAPSHOT_KEY, add_ranking_stats).join(
        version_starts, [*BOAT_KEY, "file_ts"], "left"
    )
    spike_join_keys = [*BOAT_KEY, "report_time", *POSITION_COLUMNS]
    validity_checks = {
        **dict.fromkeys(
            POSITION_COLUMNS, is_valid_position() & F.col("speed_in").isNull()
        ),
        **{name: F.col(name).between(0, 360) for name in HEADING_COLUMNS},
        **{name: F.col(name).between(0, MAX_SPEED_KTS) for name in SPEED_COLUMNS},
    }
    return (
        with_repaired_time(
            apply_per_group(ranked, BOAT_KEY, forward_fill_version, census=silver)
        )
        .join(detect_position_spikes(silver), spike_join_keys, "left")
        .withColumns(
            {
                name: F.when(check, F.col(name))
                for name, check in validity_checks.items()
            }
        )
        .withColumn(
            "place", F.expr("IF(dtf IS NULL, NULL, int(coalesce(ahead, 0) + 1))")
        )
        .withColumn("gap_leader", F.expr("double(dtf) - best"))
        .select(*BOAT_KEY, "file_ts", "version_no", *_FIGURES)
    )
