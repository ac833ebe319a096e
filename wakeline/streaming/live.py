"""Live tables updated from a stream of reports. Each table is stored in its own directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.clock import hours_between
from wakeline.functions.parsing import finite_or_null
from wakeline.operators.ordered import (
    GroupOrder,
    max_agg,
    apply_per_group,
    count_agg,
    total,
)
from wakeline.operators.spans import filter_to_increment_range
from wakeline.operators.typed import with_snapshot_key, with_typed
from wakeline.runtime import exists, materialize
from wakeline.schemas import BOAT_KEY, LINE_KEY, schema_ddl, silver_schema
from wakeline.sources.journal import read_journal
from wakeline.sources.keyed import ParquetUpsertTable
from wakeline.sources.silver import with_partition
from wakeline.streaming.sinks import start, start_upserts

SESSION_GAP_HOURS = 8

_LEADERBOARD_VALUES = (
    "file_ts",
    "report_time",
    "sailor",
    "latitude",
    "longitude",
    "dtf",
)


class LiveLeaderboard:
    """The latest report for each boat. Late or replayed rows never overwrite a newer report."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = ParquetUpsertTable(
            spark, path, silver_schema(*BOAT_KEY, *_LEADERBOARD_VALUES), BOAT_KEY
        )

    def follow(
        self, silver_stream: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Update the table from a stream of silver rows, keeping one row of state per boat."""
        latest_report = F.max_by(
            F.struct(*_LEADERBOARD_VALUES), F.struct("file_ts", *LINE_KEY)
        )
        latest_reports_df = (
            silver_stream.filter(
                (F.col("sail") != "") & finite_or_null("dtf").isNotNull()
            )
            .groupBy(BOAT_KEY)
            .agg(latest_report.alias("latest"))
            .select(*BOAT_KEY, "latest.*")
        )
        return start_upserts(latest_reports_df, self._table, every)

    def read(self) -> DataFrame:
        """Return boats with ``place``, computed on read since one report can change every rank."""
        ranked_df = apply_per_group(
            self._table.read(),
            ["race_id"],
            lambda df, group_order: group_order.with_smaller(
                df, "dtf", {"ahead": count_agg()}, {}
            ),
        )
        place_expr = "int(coalesce(ahead, 0) + 1) AS place"
        return ranked_df.selectExpr(*BOAT_KEY, place_expr, *_LEADERBOARD_VALUES)


class DailyRaceStats:
    """Report counts, speeds and progress, aggregated by race and report date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "race_id bigint, race_day date, reports bigint, unlocated bigint, "
            "mean_speed double, top_speed float, least_dtf float"
        )
        self._table = ParquetUpsertTable(spark, path, schema, ["race_id", "race_day"])

    def follow(
        self, bronze_stream: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Parse a stream of bronze rows into typed columns and upsert the daily aggregates."""
        value_columns = ("report_time", "latitude", "longitude", "speed_30min", "dtf")
        daily_stats_df = (
            with_typed(with_snapshot_key(bronze_stream), *value_columns)
            .groupBy("race_id", F.col("report_time").cast("date").alias("race_day"))
            .agg(
                F.count("*").alias("reports"),
                F.count_if(F.isnan("latitude") | F.isnan("longitude")).alias(
                    "unlocated"
                ),
                F.avg("speed_30min").alias("mean_speed"),
                F.max("speed_30min").alias("top_speed"),
                F.min("dtf").alias("least_dtf"),
            )
        )
        # Drop null report times after aggregation (one group per race) to avoid parsing twice.
        return start_upserts(
            daily_stats_df, self._table, every, lambda df: df.dropna(subset="race_day")
        )

    def read(self) -> DataFrame:
        return self._table.read()


class ReportingSessions:
    """Sessions of continuous reporting per boat. Gaps between sessions indicate beacon outages."""

    def __init__(
        self, spark: SparkSession, path: str, gap_hours: float = SESSION_GAP_HOURS
    ):
        schema = (
            "race_id bigint, sail string, first_time timestamp_ntz, last_time timestamp_ntz, "
            "reports bigint"
        )
        self._table = ParquetUpsertTable(spark, path, schema, BOAT_KEY)
        self._gap_hours = gap_hours

    def follow(
        self, silver_stream: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Update the table from a stream of silver rows.

        Spark's session windows require a watermark or complete output mode, and late rows must be
        counted. The query is therefore stateless: each batch deduplicates its report times against
        a stored table of seen times and merges the new ones into each boat's sessions.
        """

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > self._table.revision():
                self._table.upsert(
                    self._merged(self._unseen(batch_df, batch_id)), batch_id
                )

        report_times_df = silver_stream.filter(
            "sail != '' AND report_time IS NOT NULL"
        ).select(*BOAT_KEY, "report_time")
        return start(
            report_times_df, merge_batch, f"{self._table.path}/_checkpoint", every
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _unseen(self, report_times_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the report times not seen in earlier batches and record them under ``batch_id``.

        Only stored times within the batch's race and date range are read.
        """
        seen_path = f"{self._table.path}/_seen/times"
        partition_column = "report_month"
        new_df = materialize(
            with_partition(report_times_df.distinct(), partition_column)
        )
        if exists(new_df.sparkSession, seen_path):
            seen_df = read_journal(
                new_df.sparkSession, seen_path, f"batch_id bigint, {schema_ddl(new_df)}"
            )
            previous_df = filter_to_increment_range(
                seen_df, new_df, "race_id", "report_time", partition_column
            )
            previous_df = previous_df.filter(F.col("batch_id") < batch_id)
            new_df = materialize(new_df.join(previous_df, new_df.columns, "left_anti"))
        journal_df = new_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        journal_df.write.mode("append").partitionBy(partition_column).parquet(seen_path)
        return new_df

    def _merged(self, new_times_df: DataFrame) -> DataFrame:
        new_intervals_df = new_times_df.selectExpr(
            *BOAT_KEY,
            "report_time AS first_time",
            "report_time AS last_time",
            "1L AS reports",
        )
        intervals_df = new_intervals_df.unionByName(
            self.read().join(new_intervals_df, BOAT_KEY, "left_semi")
        )
        return apply_per_group(intervals_df, BOAT_KEY, self._sessions)

    def _sessions(self, intervals_df: DataFrame, group_order: GroupOrder) -> DataFrame:
        gap = hours_between(F.col("reached"), F.col("first_time"))
        boundary_count = total(F.when(gap > self._gap_hours, 1).otherwise(0))
        intervals_df = group_order.with_smaller(
            intervals_df, "first_time", {"reached": max_agg("last_time")}, {}
        )
        return (
            group_order.with_running(intervals_df, "first_time", session=boundary_count)
            .groupBy(*BOAT_KEY, "session")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("reports").alias("reports"),
            )
            .drop("session")
        )
