"""Sailor speed ratings, adjusted for each race's overall pace and the strength of its field.

A sailor's pace in a race is modelled as a race effect (``level``) plus the sailor's rating, fitted
by least squares with an L2 penalty on the ratings. Given the levels, each rating is the sailor's
summed residual divided by their race count plus one. That leaves a positive definite system in
the levels, which is solved by the preconditioned conjugate gradient method.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import MAX_SPEED_KTS
from wakeline.operators.series import reports
from wakeline.runtime import materialize, release

# The solver stops once the weighted mean square of the preconditioned residuals is below this.
_CONVERGENCE_TOLERANCE = 1e-24


def compute_sailor_ratings(silver: DataFrame) -> DataFrame:
    """Compute each sailor's number of ``races`` and ``speed_factor``, where 1 matches the field.

    Reports are pre-aggregated to one pace per race and sailor, and each solver iteration joins
    against those entries.
    """
    speed = F.col("avg_speed_24h")
    entries = materialize(
        reports(silver, "sailor", "avg_speed_24h")
        .filter((F.col("sailor") != "") & (speed > 0) & (speed <= MAX_SPEED_KTS))
        .groupBy("race_id", "sailor")
        .agg(F.log(F.avg(speed)).alias("pace"))
    )
    return _solve_conjugate_gradient(entries).select(
        "sailor", "races", F.exp("rating").alias("speed_factor")
    )


def _aggregate_ratings(entries: DataFrame) -> DataFrame:
    race_count = F.count("*")
    return entries.groupBy("sailor").agg(
        race_count.alias("races"), (F.sum("value") / (race_count + 1)).alias("rating")
    )


def _compute_race_residuals(entries: DataFrame, output_col: str) -> DataFrame:
    """Sum ``value`` per race after subtracting each sailor's best-fit rating."""
    return (
        entries.join(_aggregate_ratings(entries), "sailor")
        .groupBy("race_id")
        .agg(
            F.sum(F.expr("value - rating")).alias(output_col),
            F.count("*").alias("field"),
        )
    )


def _solve_conjugate_gradient(entries: DataFrame) -> DataFrame:
    """Run conjugate gradient with one state row per race. Only a few sums reach the driver."""
    level = F.col("level")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("response")
    field_size = F.col("field")
    state = _compute_race_residuals(
        entries.withColumnRenamed("pace", "value"), "residual"
    ).select(
        "race_id",
        F.lit(0.0).alias("level"),
        residual,
        (residual / field_size).alias("direction"),
    )
    to_release = []
    while True:
        entry_directions = entries.join(
            state.select("race_id", direction.alias("value")), "race_id"
        )
        state = materialize(
            state.join(_compute_race_residuals(entry_directions, "response"), "race_id")
        )
        release(*to_release)
        to_release = [state]
        entry_count, norm_sq, curvature, cross_term, matvec_norm_sq = state.agg(
            F.sum(field_size),
            F.sum(residual * residual / field_size),
            F.sum(direction * matvec),
            F.sum(residual * matvec / field_size),
            F.sum(matvec * matvec / field_size),
        ).first()
        if not entry_count or norm_sq <= _CONVERGENCE_TOLERANCE * entry_count:
            break
        step = norm_sq / curvature
        next_norm_sq = norm_sq - 2 * step * cross_term + step * step * matvec_norm_sq
        next_residual = residual - step * matvec
        state = state.select(
            "race_id",
            (level + step * direction).alias("level"),
            next_residual.alias("residual"),
            (next_residual / field_size + next_norm_sq / norm_sq * direction).alias(
                "direction"
            ),
        )
    return _aggregate_ratings(
        entries.join(state, "race_id").withColumn("value", F.col("pace") - level)
    )
