"""Each boat's own story: its names, its speed and its progress."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import MICROS_PER_DAY, to_wall_clock_micros
from wakeline.functions.geo import MAX_DAY_RUN_NM
from wakeline.operators.ordered import GroupOrder, apply_per_group, with_run_number
from wakeline.operators.series import reports
from wakeline.schemas import BOAT_KEY


def _partition_reports_by_boat(silver: DataFrame, *columns: str) -> DataFrame:
    """The reports, so partitioned that work by boat needs no second shuffle unless one is hot."""
    return apply_per_group(
        silver, BOAT_KEY, lambda rows, _along: reports(rows, *columns)
    )


def _latest_dtf() -> Column:
    return F.max_by("dtf", F.when(F.col("dtf").isNotNull(), F.col("file_ts")))


def build_name_history(silver: DataFrame) -> DataFrame:
    """One row per run of a boat's reports with the same sailor and team, with its span."""

    def versions(rows: DataFrame, along: GroupOrder) -> DataFrame:
        named = reports(rows, "sailor", "team").filter("sailor != ''")
        return (
            with_run_number(
                named, along, "file_ts", F.struct("sailor", "team"), "version_no"
            )
            .groupBy(*BOAT_KEY, "version_no", "sailor", "team")
            .agg(
                F.min("file_ts").alias("valid_from"),
                F.max_by("next", "file_ts").alias("valid_to"),
                F.count("*").alias("reports"),
            )
        )

    return apply_per_group(silver, BOAT_KEY, versions)


def summary(silver: DataFrame) -> DataFrame:
    """Per boat: who mostly sailed it, from when to when, how fast and how far."""
    return (
        _partition_reports_by_boat(
            silver, "sailor", "speed_30min", "distance_last_report", "dtf"
        )
        .groupBy(BOAT_KEY)
        .agg(
            F.mode(F.nullif("sailor", F.lit("")), deterministic=True).alias("sailor"),
            F.count("*").alias("reports"),
            F.min("file_ts").alias("first_ts"),
            F.max("file_ts").alias("last_ts"),
            F.avg("speed_30min").alias("mean_speed"),
            F.max("speed_30min").alias("top_speed"),
            F.sum("distance_last_report").alias("logged_nm"),
            _latest_dtf().alias("last_dtf"),
        )
    )


def compute_daily_progress(silver: DataFrame) -> DataFrame:
    """Per boat and day: its closing distance to the finish, and the gain on the day before."""
    by_day = Window.partitionBy(BOAT_KEY).orderBy("race_day")
    follows_on = F.lag("race_day").over(by_day) == F.date_sub("race_day", 1)
    gain = F.lag("closing_dtf").over(by_day).cast("double") - F.col("closing_dtf")
    return (
        _partition_reports_by_boat(silver, "report_time", "speed_30min", "dtf")
        .filter("report_time IS NOT NULL")
        .groupBy(*BOAT_KEY, F.col("report_time").cast("date").alias("race_day"))
        .agg(
            F.count("*").alias("reports"),
            F.avg("speed_30min").alias("mean_speed"),
            _latest_dtf().alias("closing_dtf"),
        )
        .withColumn("gained_nm", F.when(follows_on, gain))
    )


def get_top_day_runs(silver: DataFrame, places: int = 3) -> DataFrame:
    """Each race's boats with the longest plausible 24-hour runs; the earlier run wins a tie."""
    run = F.col("distance_24h")
    podium = Window.partitionBy("race_id").orderBy(run.desc(), "file_ts", "sail")
    return (
        _partition_reports_by_boat(silver, "distance_24h")
        .filter((run > 0) & (run <= MAX_DAY_RUN_NM))
        .groupBy(BOAT_KEY)
        .agg(
            F.min_by("file_ts", F.struct(-run, "file_ts")).alias("file_ts"),
            F.max(run).alias("distance_24h"),
        )
        .select(
            "race_id",
            F.row_number().over(podium).alias("place"),
            "sail",
            "file_ts",
            run,
        )
        .filter(F.col("place") <= places)
    )


def rolling_speed(silver: DataFrame) -> DataFrame:
    """For each report, the count, mean and top of the boat's speeds over the trailing 24 hours.

    A sliding frame is aggregated anew for every row, which is slow when reports are dense. The
    trailing day is instead put together from two growing frames: today up to this time of day,
    and yesterday after it. So each report is also listed as an echo on the following day.
    """
    micros = F.col("micros")
    rows = (
        _partition_reports_by_boat(silver, "report_time", "speed_30min")
        .filter("report_time IS NOT NULL")
        .withColumn("micros", to_wall_clock_micros(F.col("report_time")))
        .withColumn("echo", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("day", F.date_add(F.col("report_time").cast("date"), "echo"))
        .withColumn("micros", F.pmod(micros, F.lit(MICROS_PER_DAY)))
    )
    day = Window.partitionBy(*BOAT_KEY, "day")
    frames = (
        day.orderBy(micros).rangeBetween(Window.unboundedPreceding, Window.currentRow),
        day.orderBy(micros.desc()).rangeBetween(Window.unboundedPreceding, -1),
    )
    speeds = [F.when(F.col("echo") == echo, F.col("speed_30min")) for echo in (0, 1)]

    def halves(aggregate):
        return [aggregate(speed).over(frame) for speed, frame in zip(speeds, frames)]

    counts = halves(F.count)
    sums = [F.zeroifnull(half) for half in halves(F.sum)]
    return (
        rows.withColumns(
            {
                "samples": counts[0] + counts[1],
                "speed_sum": sums[0] + sums[1],
                "top_speed": F.greatest(*halves(F.max)),
            }
        )
        .filter("echo = 0")
        .withColumn("mean_speed", F.try_divide("speed_sum", "samples"))
        .select(
            *BOAT_KEY, "file_ts", "report_time", "samples", "mean_speed", "top_speed"
        )
    )


def detect_stalls(
    silver: DataFrame, below_kts: float = 2, min_reports: int = 2
) -> DataFrame:
    """Runs of consecutive slow reports, in which a boat was becalmed or stopped."""
    slow = F.col("speed_30min") < below_kts

    def spells(rows: DataFrame, along: GroupOrder) -> DataFrame:
        speeds = reports(rows, "speed_30min").filter("speed_30min IS NOT NULL")
        return (
            with_run_number(speeds, along, "file_ts", slow, "run")
            .filter(slow)
            .groupBy(*BOAT_KEY, "run")
            .agg(
                F.min("file_ts").alias("first_ts"),
                F.max("file_ts").alias("last_ts"),
                F.count("*").alias("reports"),
                F.avg("speed_30min").alias("mean_speed"),
                F.max_by("next", "file_ts").alias("resumed_ts"),
            )
        )

    return (
        apply_per_group(silver, BOAT_KEY, spells)
        .filter(F.col("reports") >= min_reports)
        .drop("run")
    )
