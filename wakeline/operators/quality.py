"""Checks on bronze and silver: what typing loses, what is implausible, and what is not loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import add_hours, hours_between
from wakeline.functions.geo import MAX_SPEED_KTS, is_valid_position
from wakeline.functions.keys import key_to_time
from wakeline.functions.parsing import parse_time_of_day
from wakeline.operators.ordered import GroupOrder, max_agg, least, apply_per_group
from wakeline.operators.series import deduplicate_lines
from wakeline.operators.typed import with_snapshot_key, with_typed
from wakeline.runtime import materialize
from wakeline.schemas import (
    NUMERIC_COLUMNS,
    HEADING_COLUMNS,
    LINE_KEY,
    MEASURE_COLUMNS,
    POSITION_COLUMNS,
    SPEED_COLUMNS,
)

RACE_TIME_ZONE = "Europe/Paris"

# How far published figures may disagree through being given to one decimal.
GAP_TOLERANCE_NM = 0.25
RUN_TOLERANCE_NM = 0.125


def _parse_loss_counts_sql(column: str) -> str:
    """SQL for one column's counts, over rows with its parsed value and its text in ``raw``."""
    lost = f"isnan({column})" if column in POSITION_COLUMNS else f"isnull({column})"
    signed = f"contains(raw.{column}, '-') OR contains(raw.{column}, ',')"
    altered = (
        f"count_if(({signed}) AND NOT {lost})" if column in MEASURE_COLUMNS else "0L"
    )
    missing = f"count(*) - count(raw.{column})"
    return f"""struct(
        '{column}' AS column_name, count(*) AS total_rows, {missing} AS missing,
        count_if({lost}) - ({missing}) AS failed, {altered} AS altered)"""


def profile_parse_losses(bronze: DataFrame) -> DataFrame:
    """Per race and column: the values that are missing, unreadable, or lose a sign or comma.

    All columns are counted in one aggregation, and only its totals are turned into rows.
    """
    numbers = (*POSITION_COLUMNS, *NUMERIC_COLUMNS)
    texts = {
        "raw": F.struct("time_text", *numbers),
        "time_text": parse_time_of_day("time_text"),
    }
    counts = F.array(
        *(F.expr(_parse_loss_counts_sql(column)) for column in ("time_text", *numbers))
    )
    return (
        with_typed(bronze.withColumns(texts), *numbers)
        .groupBy("race_id")
        .agg(counts.alias("counts"))
        .select("race_id", F.inline("counts"))
    )


def with_failed_checks(bronze: DataFrame) -> DataFrame:
    """Add ``reasons`` to raw bronze rows: the failed checks joined by commas, empty if none."""
    listed = with_typed(with_snapshot_key(bronze), "sail")
    # Few boats are listed twice. Once stored, their number is known and they can be broadcast.
    doubled = materialize(
        listed.filter("sail != ''")
        .groupBy("source_file", "sail")
        .agg(F.min("row_no").alias("first_row"), F.count("*").alias("listings"))
        .filter("listings > 1")
    )
    checked = ("report_time", *POSITION_COLUMNS, *HEADING_COLUMNS, *SPEED_COLUMNS)
    failures = {
        "time": F.isnull("report_time"),
        "sail": F.col("sail") == "",
        "position": ~is_valid_position(),
        "heading": (F.least(*HEADING_COLUMNS) < 0)
        | (F.greatest(*HEADING_COLUMNS) > 360),
        "speed": F.greatest(*SPEED_COLUMNS) > MAX_SPEED_KTS,
        "repeat": F.expr("row_no > first_row"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in failures.items())
    )
    return (
        listed.join(doubled, ["source_file", "sail"], "left")
        .withColumn("raw", F.struct(*bronze.columns))
        .transform(with_typed, *checked)
        .select("raw.*", reasons.alias("reasons"))
    )


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per file in either layer: how its lines differ between the two, and the ``state`` that shows.

    Line numbers are compared as 64-bit masks, so that one row per 64 lines is shuffled.
    """

    def lines(rows: DataFrame, in_silver: bool) -> DataFrame:
        return rows.selectExpr(
            "source_file",
            "shiftright(row_no, 6) AS block",
            "shiftleft(1L, row_no & 63) AS bit",
            f"{in_silver} AS in_silver",
        )

    def bits(mask: str) -> Column:
        return F.sum(F.bit_count(F.expr(mask)))

    blocks = (
        lines(bronze, False)
        .union(lines(silver, True))
        .groupBy("source_file", "block")
        .agg(
            F.expr("count_if(NOT in_silver) AS bronze_count"),
            F.expr("count_if(in_silver) AS silver_count"),
            F.expr("bit_or(IF(in_silver, 0L, bit)) AS bronze"),
            F.expr("bit_or(IF(in_silver, bit, 0L)) AS silver"),
        )
    )
    files = blocks.groupBy("source_file").agg(
        F.sum("bronze_count").alias("bronze_count"),
        F.sum("silver_count").alias("silver_count"),
        (F.sum("silver_count") - bits("silver")).alias("silver_repeats"),
        bits("bronze & ~silver").alias("only_bronze"),
        bits("silver & ~bronze").alias("only_silver"),
    )
    state = (
        F.when(F.expr("silver_count = 0"), "not_loaded")
        .when(F.expr("silver_repeats > 0"), "repeated")
        .when(F.expr("bronze_count = 0"), "no_source")
        .when(F.expr("only_bronze + only_silver > 0"), "mismatch")
        .otherwise("complete")
    )
    return files.withColumn("state", state)


def repair_report_times(silver: DataFrame, zone: str = RACE_TIME_ZONE) -> DataFrame:
    """Per line: the report time moved to the day nearest its snapshot, and that time in UTC."""
    repaired = with_repaired_time(
        deduplicate_lines(silver, "file_ts", "report_time"), zone
    )
    return repaired.select(*LINE_KEY, "day_shift", "local_time", "utc_time")


def with_repaired_time(reports: DataFrame, zone: str = RACE_TIME_ZONE) -> DataFrame:
    """Add the ``day_shift`` that brings a report nearest its snapshot, and the times it gives.

    Silver joins the file's date to the report's time of day, which is a day off when the two lie
    on different sides of midnight. A time that occurs twice in autumn takes the earlier instant.
    """
    lead = F.col("lead_hours")
    day_shift = F.when(lead > 12, -1).when(lead < -12, 1).when(lead.isNotNull(), 0)
    report_time = F.col("report_time")
    return (
        reports.withColumn(
            "lead_hours", hours_between(key_to_time(F.col("file_ts")), report_time)
        )
        .withColumn("day_shift", day_shift)
        .withColumn("local_time", add_hours(report_time, F.col("day_shift") * 24))
        .withColumn(
            "utc_time", F.convert_timezone(F.lit(zone), F.lit("UTC"), "local_time")
        )
        .drop("lead_hours")
    )


def audit_figures(silver: DataFrame) -> DataFrame:
    """One row per line and failed check, with the ``published`` and the ``expected`` figure.

    The gap to the leader must follow from the distances to the finish, the half-hour run from
    the speed, and no boat may be nearer the finish than one that is ranked before it.
    """
    unranked = 10**9
    rank = F.regexp_extract("rank_text", r"\A\d{1,9}\z", 0).try_cast("int")

    def with_file_figures(rows: DataFrame, in_file: GroupOrder) -> DataFrame:
        lines = deduplicate_lines(
            rows, "rank_text", "dtf", "dtl", "speed_30min", "distance_30min"
        )
        return in_file.with_smaller(
            lines.withColumn("rank", F.coalesce(rank, F.lit(unranked))).drop(
                "rank_text"
            ),
            "rank",
            smaller={"dtf_ranked_before": max_agg("dtf")},
            overall={"leader_dtf": least("dtf")},
        )

    def check(
        name: str, published: str, expected: Column, tolerance: float | None
    ) -> Column:
        figure = F.col(published).cast("double")
        due = expected.cast("double")
        failed = figure < due if tolerance is None else F.abs(figure - due) > tolerance
        finding = F.struct(
            F.lit(name).alias("check_name"),
            figure.alias("published"),
            due.alias("expected"),
        )
        return F.when(failed, finding)

    findings = F.array(
        check("dtl", "dtl", F.expr("double(dtf) - leader_dtf"), GAP_TOLERANCE_NM),
        check(
            "distance_30min",
            "distance_30min",
            F.col("speed_30min") / 2,
            RUN_TOLERANCE_NM,
        ),
        check(
            "rank",
            "dtf",
            F.when(F.col("rank") < unranked, F.col("dtf_ranked_before")),
            None,
        ),
    )
    compared = apply_per_group(silver, ["source_file"], with_file_figures)
    return compared.select(*LINE_KEY, F.inline(findings)).filter(
        "check_name IS NOT NULL"
    )
