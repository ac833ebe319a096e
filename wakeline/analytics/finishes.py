"""Estimate finish times for boats still racing, based on earlier finishers.

The baseline is distance to finish divided by pace. A linear model of the baseline's log error
corrects it, with a weight that grows with the number of finished boats. One model is fitted per
day from cumulative sums over earlier days' finishes, which avoids look-ahead bias.
"""

import math
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.analytics.forecasts import MEAN_SPEED_COLUMNS, has_plausible_speeds
from wakeline.functions.clock import add_hours, hours_between
from wakeline.functions.geo import MAX_SPEED_KTS
from wakeline.functions.keys import key_to_time
from wakeline.operators.groups import join_salted
from wakeline.operators.ordered import GroupOrder, apply_per_group, count_agg, total
from wakeline.operators.series import latest_per_key, reports
from wakeline.runtime import materialize
from wakeline.schemas import BOAT_KEY

# Target coverage of the prediction interval.
INTERVAL_COVERAGE = 0.8

# A boat last reported within this many sailing hours of the finish line is treated as finished.
_FINAL_APPROACH_HOURS = 6

# The baseline acts as a prior, with this weight (in finished boats) and this interval factor.
_PRIOR_BOAT_COUNT = 3
_PRIOR_INTERVAL_FACTOR = 1.5

_REGRESSION_TERMS = ("one", "log_dtf", "log_pace", "log_day_speed", "log_speed_now")
_RIDGE_PENALTY = 1e-3


def estimate_finish_times(
    silver: DataFrame, finishers: DataFrame, retirements: DataFrame
) -> DataFrame:
    """Estimate the finish time of each boat still racing, with an 80% prediction interval.

    A boat is still racing if it is in neither ``finishers`` nor ``retirements`` and has reported
    within a day of its race's latest report. A boat has finished if it has an ``arrived_at`` in
    ``finishers`` or was last seen on its final approach. ``finished_boats`` is the number of boats
    the model was trained on; ``method`` is ``pace`` if there were none and ``learnt`` otherwise.
    """
    features = materialize(apply_per_group(silver, BOAT_KEY, _build_passage_features))
    latest = materialize(latest_per_key(features, BOAT_KEY, ["file_ts"]))
    latest_race_times = latest.groupBy("race_id").agg(
        F.max("as_of").alias("race_clock")
    )
    active_boats = materialize(
        join_salted(latest, latest_race_times, ["race_id"], "sail")
        .join(
            finishers.select(BOAT_KEY).union(retirements.select(BOAT_KEY)),
            BOAT_KEY,
            "left_anti",
        )
        .filter(hours_between(F.col("as_of"), F.col("race_clock")) <= 24)
        .filter(~_is_on_final_approach() | F.expr("as_of = race_clock"))
        .withColumn("day", F.col("as_of").cast("date"))
    )
    models = materialize(
        _fit_daily_models(
            _build_training_examples(features, latest, finishers), active_boats
        )
    )

    correction = sum(
        F.col(term) * F.col("weights")[i] for i, term in enumerate(_REGRESSION_TERMS)
    )
    log_hours = F.expr("log_dtf - log_pace") + correction
    spread = F.col("spread")

    def finish_time(log_offset: Column) -> Column:
        return add_hours(F.col("as_of"), F.exp(log_hours + log_offset))

    return active_boats.join(models, "day").select(
        *BOAT_KEY,
        "as_of",
        "dtf",
        F.exp(log_hours).alias("hours_to_go"),
        finish_time(F.lit(0)).alias("expected_finish"),
        finish_time(-spread).alias("earliest_finish"),
        finish_time(spread).alias("latest_finish"),
        "finished_boats",
        F.expr("IF(finished_boats > 0, 'learnt', 'pace') AS method"),
    )


def _is_on_final_approach() -> Column:
    return F.col("dtf") <= F.col("avg_speed_last_report") * _FINAL_APPROACH_HOURS


def _build_passage_features(silver: DataFrame, along: GroupOrder) -> DataFrame:
    """Filter to plausible reports and add the model's point-in-time features."""
    valid_reports = (
        reports(silver, "dtf", *MEAN_SPEED_COLUMNS)
        .withColumn("as_of", key_to_time(F.col("file_ts")))
        .filter(F.expr("as_of IS NOT NULL AND dtf > 0") & has_plausible_speeds())
    )
    running_aggs = {"seen": count_agg(), "made_good": total("avg_speed_last_report")}
    speeds = {
        "log_pace": F.expr("made_good / seen"),
        "log_day_speed": "avg_speed_24h",
        "log_speed_now": "avg_speed_30min",
    }
    return (
        along.with_running(
            _drop_distance_outliers(valid_reports, along), "file_ts", **running_aggs
        )
        .withColumns({"one": F.lit(1.0), "log_dtf": F.log("dtf")})
        .withColumns(
            {name: F.log(F.greatest(speed, F.lit(1))) for name, speed in speeds.items()}
        )
        .drop(*running_aggs)
    )


def _drop_distance_outliers(df: DataFrame, along: GroupOrder) -> DataFrame:
    """Drop reports whose distance implies an impossible speed relative to both adjacent reports.

    For a boat's first or last report one jump is enough, unless the neighbour is the outlier. If
    there are only two reports and they conflict, the first is kept.
    """

    def is_jump(neighbour: str) -> Column:
        hours = F.abs(hours_between(F.col("as_of"), F.col(neighbour)["as_of"]))
        return F.abs(F.col(neighbour)["dtf"] - F.col("dtf")) > MAX_SPEED_KTS * hours

    with_neighbours = along.with_neighbours(df, "file_ts", F.struct("as_of", "dtf"))
    jump_flags = F.struct(
        is_jump("before").alias("into"), is_jump("after").alias("out")
    ).alias("jumps")
    flagged = along.with_neighbours(
        with_neighbours.select(*df.columns, jump_flags), "file_ts", F.col("jumps")
    )
    is_outlier = """CASE WHEN before IS NULL THEN jumps.out AND NOT after.out
                   WHEN after IS NULL THEN jumps.into AND before.into IS NOT TRUE
                   ELSE jumps.into AND jumps.out END"""
    return flagged.filter(f"({is_outlier}) IS NOT TRUE").select(df.columns)


def _build_training_examples(
    features: DataFrame, latest: DataFrame, finishers: DataFrame
) -> DataFrame:
    """Label finished boats' reports with the finish ``day`` and the baseline's log ``error``."""
    remaining_hours = F.try_divide("dtf", "avg_speed_last_report")
    inferred_arrivals = latest.filter(_is_on_final_approach()).select(
        *BOAT_KEY, add_hours(F.col("as_of"), remaining_hours).alias("inferred_at")
    )
    arrivals = finishers.select(*BOAT_KEY, "arrived_at").join(
        inferred_arrivals, BOAT_KEY, "full"
    )
    finished_at = F.coalesce("arrived_at", "inferred_at")
    hours = hours_between(F.col("as_of"), finished_at)
    return (
        features.join(arrivals, BOAT_KEY)
        .filter(F.try_divide("dtf", hours).between(1, MAX_SPEED_KTS))
        .withColumn("day", finished_at.cast("date"))
        .withColumn("error", F.log(hours) - F.expr("log_dtf - log_pace"))
    )


def _fit_daily_models(examples: DataFrame, active_boats: DataFrame) -> DataFrame:
    """Fit ``weights`` and the interval's log ``spread`` for each ``day`` in ``active_boats``."""
    columns = (*_REGRESSION_TERMS, "error")
    products = {
        f"{a}_by_{b}": F.col(a) * F.col(b)
        for a, b in combinations_with_replacement(columns, 2)
    }
    daily_sums = examples.groupBy("day").agg(
        F.count_distinct(*BOAT_KEY).alias("boats"),
        *(F.sum(product).alias(name) for name, product in products.items()),
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    prior_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    running_sums = {
        name: F.coalesce(F.sum(name).over(prior_days), F.lit(0))
        for name in ("boats", *products)
    }
    prediction_days = active_boats.selectExpr("day", "true AS asked").distinct()
    moments = (
        daily_sums.join(prediction_days, "day", "full")
        .withColumns(running_sums)
        .filter("asked")
    )
    product_cols = list(products)

    def fit_batches(batches):
        for batch in filter(len, batches):
            rows = batch.select(["boats", *product_cols]).to_pylist()
            weights, spreads = zip(
                *(
                    _solve_ridge(row["boats"], [row[c] for c in product_cols])
                    for row in rows
                )
            )
            arrays = [
                batch["day"],
                batch["boats"],
                pa.array(weights),
                pa.array(spreads),
            ]
            yield pa.record_batch(
                arrays, ["day", "finished_boats", "weights", "spread"]
            )

    schema = "day date, finished_boats bigint, weights array<double>, spread double"
    return moments.mapInArrow(fit_batches, schema)


def _solve_ridge(boat_count: int, sums: list[float]) -> tuple[np.ndarray, float]:
    """Solve ridge regression from the Gram matrix's upper triangle, shrunk toward the baseline."""
    moments = np.zeros((len(_REGRESSION_TERMS) + 1,) * 2)
    moments[np.triu_indices_from(moments)] = np.divide(sums, max(sums[0], 1))
    moments += np.triu(moments, 1).T
    penalty = np.diag([0, *[_RIDGE_PENALTY] * (len(_REGRESSION_TERMS) - 1)])
    blend_factor = boat_count / (boat_count + _PRIOR_BOAT_COUNT)
    weights = (
        blend_factor * np.linalg.lstsq(moments[:-1, :-1] + penalty, moments[:-1, -1])[0]
    )
    residual_coeffs = np.append(weights, -1)
    rmse = math.sqrt(max(residual_coeffs @ moments @ residual_coeffs, 0))
    fitted_spread = rmse * NormalDist().inv_cdf((1 + INTERVAL_COVERAGE) / 2)
    return weights, blend_factor * fitted_spread + (1 - blend_factor) * math.log(
        _PRIOR_INTERVAL_FACTOR
    )
