"""Forecast each boat's progress over the next 24 hours with a model trained on the reports."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import MICROS_PER_DAY, to_wall_clock_micros
from wakeline.functions.geo import MAX_DAY_RUN_NM, MAX_SPEED_KTS
from wakeline.functions.keys import key_to_time
from wakeline.operators.ordered import apply_per_group
from wakeline.operators.series import reports
from wakeline.runtime import materialize
from wakeline.schemas import BOAT_KEY

MEAN_SPEED_COLUMNS = ("avg_speed_30min", "avg_speed_last_report", "avg_speed_24h")


def has_plausible_speeds() -> Column:
    return reduce(
        and_, (F.col(name).between(0, MAX_SPEED_KTS) for name in MEAN_SPEED_COLUMNS)
    )


def _fit_linear(examples: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit a lightly regularised linear model in one pass, and return it as a column expression."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled = assembler.transform(examples.select(*features, label.alias("label")))
    model = LinearRegression(regParam=1e-3, solver="normal").fit(assembled)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def forecast_daily_progress(silver: DataFrame) -> DataFrame:
    """Return the predicted and actual miles gained in the next 24 hours.

    The model is trained on the first half of every race and applied to the second half. Its
    features are a boat's three average speeds and, as a proxy for weather, the mean speed of its
    race at that time. Without training data, it extrapolates the last 24 hours' average speed.
    """
    samples = _build_progress_samples(silver)
    training = samples.filter(F.col("past_cutoff") <= -MICROS_PER_DAY)
    forecast = F.col("avg_speed_24h").cast("double") * 24
    if not training.isEmpty():
        prediction = _fit_linear(
            training, (*MEAN_SPEED_COLUMNS, "race_speed"), F.col("actual_nm")
        )
        forecast = F.greatest(
            F.least(prediction, F.col("dtf"), F.lit(MAX_DAY_RUN_NM)), F.lit(0)
        )
    return samples.filter("past_cutoff > 0").select(
        *BOAT_KEY, "file_ts", "actual_nm", forecast.alias("predicted_nm")
    )


def _build_progress_samples(silver: DataFrame) -> DataFrame:
    """Return reports with a plausible 24-hour gain, and their offset from the race's midpoint."""
    labelled = materialize(
        apply_per_group(silver, BOAT_KEY, lambda df, _along: _with_day_gain(df))
    )
    race_window = Window.partitionBy("race_id")
    micros = F.col("micros")
    cutoff = (F.min(micros).over(race_window) + F.max(micros).over(race_window)) / 2
    snapshots = materialize(
        labelled.groupBy("race_id", "micros")
        .agg(
            F.avg(F.when(has_plausible_speeds(), F.col("avg_speed_30min"))).alias(
                "race_speed"
            )
        )
        .withColumn("past_cutoff", micros - cutoff)
    )
    samples = labelled.filter(
        F.col("actual_nm").between(0, MAX_DAY_RUN_NM) & has_plausible_speeds()
    )
    return samples.join(snapshots, ["race_id", "micros"])


def _with_day_gain(silver: DataFrame) -> DataFrame:
    # Reports whole days apart share a time of day, so partition by it to keep the windows small.
    daily_window = Window.partitionBy(*BOAT_KEY, F.substring("file_ts", -6, 6)).orderBy(
        "micros"
    )
    next_day_dtf = F.max("dtf").over(
        daily_window.rangeBetween(MICROS_PER_DAY, MICROS_PER_DAY)
    )
    return (
        reports(silver, "dtf", *MEAN_SPEED_COLUMNS)
        .withColumn("micros", to_wall_clock_micros(key_to_time(F.col("file_ts"))))
        .filter("micros IS NOT NULL")
        .withColumn("actual_nm", F.col("dtf").cast("double") - next_day_dtf)
    )
