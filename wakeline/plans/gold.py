"""Gold tables that are updated incrementally with each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.analytics.fleet import estimate_active_boats, build_daily_boat_sketches
from wakeline.functions.geo import is_valid_position
from wakeline.functions.keys import key_to_day
from wakeline.operators.series import deduplicate_lines, latest_per_key
from wakeline.runtime import materialize
from wakeline.schemas import BOAT_KEY, LINE_KEY, silver_schema
from wakeline.sources.keyed import ParquetUpsertTable

_POSITION_COLUMNS = (
    *BOAT_KEY,
    "file_ts",
    "report_time",
    "latitude",
    "longitude",
    "speed_30min",
    "dtf",
)

_RACE_DAY = ["race_id", "race_day"]
_SUMMARY_INPUTS = ("race_id", "file_ts", "sail", "speed_30min", "dtf")
_SUMMARY_SCHEMA = (
    "race_id bigint, race_day string, reports bigint, snapshots bigint, boats bigint, "
    "mean_speed double, top_speed float, least_dtf float"
)


class LatestPositions:
    """The latest known position of each boat."""

    def __init__(self, spark: SparkSession, gold: str):
        schema = silver_schema(*_POSITION_COLUMNS)
        self._table = ParquetUpsertTable(
            spark, f"{gold}/latest_positions", schema, BOAT_KEY
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def start_from(self, silver: DataFrame) -> None:
        """Initialise the table from silver if it does not exist yet."""
        if self._table.revision() < 0:
            self._table.upsert(_get_latest_positions(silver))

    def merge(self, increment: DataFrame) -> DataFrame:
        """Upsert positions from typed reports and return the table with each boat's ``outcome``.

        A position from an older snapshot never overwrites one from a newer snapshot.
        """
        existing = self.read().select(*BOAT_KEY, F.col("file_ts").alias("held_ts"))
        changes = self._table.upsert(
            _get_latest_positions(increment)
            .join(existing, BOAT_KEY, "left")
            .filter("held_ts IS NULL OR file_ts >= held_ts")
            .selectExpr(
                *_POSITION_COLUMNS,
                "IF(held_ts IS NULL, 'inserted', 'updated') AS outcome",
            )
        )
        outcomes = changes.select(*BOAT_KEY, "outcome")
        return (
            self.read()
            .join(outcomes, BOAT_KEY, "left")
            .fillna({"outcome": "unchanged"})
        )


class DailySummary:
    """Report counts, boat counts, speeds and progress per race and snapshot day."""

    def __init__(self, spark: SparkSession, gold: str):
        self._table = ParquetUpsertTable(
            spark, f"{gold}/daily_summary", _SUMMARY_SCHEMA, _RACE_DAY
        )

    def read(self) -> DataFrame:
        # A day with no remaining reports is stored as a tombstone with null metrics.
        return self._table.read().filter("reports > 0")

    def start_from(self, silver: DataFrame) -> None:
        """Initialise the table from silver if it does not exist yet."""
        if self._table.revision() < 0:
            self._table.upsert(_summarise_by_day(silver))

    def refresh(
        self, silver: DataFrame, files: DataFrame, increment: DataFrame
    ) -> DataFrame:
        """Recompute only the days affected when ``increment`` replaces ``files`` in ``silver``.

        Works whether or not ``silver`` already contains the increment. Returns the table, with
        ``refreshed`` flagging the days that have reports from the increment.
        """
        existing = _with_race_day(silver).withColumn("refreshed", F.lit(False))
        incoming = _with_race_day(increment).withColumn("refreshed", F.lit(True))
        affected_days = materialize(
            incoming.union(existing.join(files, "source_file", "left_semi"))
            .groupBy(_RACE_DAY)
            .agg(F.bool_or("refreshed").alias("refreshed"))
        )
        retained = existing.join(affected_days, _RACE_DAY, "left_semi").join(
            files, "source_file", "left_anti"
        )
        self._table.upsert(
            affected_days.join(
                _summarise_by_day(incoming.unionByName(retained)), _RACE_DAY, "left"
            )
        )
        return (
            self.read()
            .join(affected_days, _RACE_DAY, "left")
            .fillna({"refreshed": False})
        )


class BoatCounts:
    """Daily sketches for estimating distinct boats over any date range without reading silver."""

    def __init__(self, spark: SparkSession, gold: str):
        schema = "day date, row_count bigint, sketch binary"
        self._table = ParquetUpsertTable(
            spark, f"{gold}/boat_sketches", schema, ["day"]
        )

    def read(self) -> DataFrame:
        """Return row counts and estimated boat counts per day, per month and overall."""
        return estimate_active_boats(self._table.read())

    def update(self, silver: DataFrame) -> None:
        """Upsert a sketch for each day in ``silver``, which must contain all rows of those days."""
        self._table.upsert(build_daily_boat_sketches(silver))


def update_gold(
    gold: str, silver: DataFrame, files: DataFrame, increment: DataFrame
) -> None:
    """Merge a load of ``files`` into the position and summary tables, creating them if needed."""
    positions = LatestPositions(silver.sparkSession, gold)
    positions.start_from(silver)
    positions.merge(increment)

    summary = DailySummary(silver.sparkSession, gold)
    summary.start_from(silver)
    # Parquet statistics let this filter skip all silver data before the increment's first day.
    (first_day,) = files.agg(key_to_day(F.min("file_ts"))).first()
    summary.refresh(silver.filter(F.col("file_ts") >= first_day), files, increment)


def _get_latest_positions(reports: DataFrame) -> DataFrame:
    valid_reports = reports.filter("sail != ''").filter(is_valid_position())
    return latest_per_key(valid_reports, BOAT_KEY, ["file_ts", *LINE_KEY]).select(
        *_POSITION_COLUMNS
    )


def _with_race_day(reports: DataFrame) -> DataFrame:
    return reports.select(
        *LINE_KEY, *_SUMMARY_INPUTS, key_to_day("file_ts").alias("race_day")
    )


def _summarise_by_day(reports: DataFrame) -> DataFrame:
    return (
        _with_race_day(deduplicate_lines(reports, *_SUMMARY_INPUTS))
        .groupBy(_RACE_DAY)
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("file_ts").alias("snapshots"),
            F.count_distinct(F.nullif("sail", F.lit(""))).alias("boats"),
            F.avg("speed_30min").alias("mean_speed"),
            F.max("speed_30min").alias("top_speed"),
            F.min("dtf").alias("least_dtf"),
        )
    )
