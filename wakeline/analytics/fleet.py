"""Fleet-wide aggregates across races: by nation, by sea area and by period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import compass_degrees
from wakeline.operators.series import deduplicate_lines, fixes, reports
from wakeline.schemas import BOAT_KEY

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Log2 of the number of registers in a boat-count HLL sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def _partial_mean_aggs(value: Column | str, name: str) -> tuple[Column, Column]:
    return F.sum(value).alias(f"{name}_sum"), F.count(value).alias(f"{name}_count")


def _merge_partial_means(name: str) -> Column:
    return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))


def aggregate_by_nation(silver: DataFrame) -> DataFrame:
    """Compute entry counts and mean 24-hour speed per nation and race, per nation, and in total.

    Reports are pre-aggregated per boat and sailor, so the rollup only expands those rows.
    """
    entries = (
        reports(silver, "nation_code", "sailor", "speed_24h")
        .groupBy("nation_code", *BOAT_KEY, "sailor")
        .agg(F.count("*").alias("reports"), *_partial_mean_aggs("speed_24h", "speed"))
    )
    grain = (
        F.when(F.grouping("nation_code") == 1, "total")
        .when(F.grouping("race_id") == 1, "nation")
        .otherwise("nation_race")
    )
    return (
        entries.rollup("nation_code", "race_id")
        .agg(
            grain.alias("grain"),
            F.sum("reports").alias("reports"),
            F.count_distinct(*BOAT_KEY).alias("boats"),
            F.count_distinct(F.nullif("sailor", F.lit(""))).alias("sailors"),
            _merge_partial_means("speed").alias("mean_speed"),
        )
        .select(
            "grain",
            "nation_code",
            "race_id",
            "reports",
            "boats",
            "sailors",
            "mean_speed",
        )
    )


def aggregate_by_sea_area(silver: DataFrame, degrees: int = 5) -> DataFrame:
    """Compute traffic, mean speed and mean heading per grid cell, keyed by its south-west corner.

    Headings use a circular mean, so 350 and 10 give 0, and opposite headings give null.
    """
    cell_columns = {
        name: (F.floor(F.col(coordinate) / degrees) * degrees).cast("int")
        for name, coordinate in (("cell_lat", "latitude"), ("cell_lon", "longitude"))
    }
    heading = F.col("heading_30min")
    heading_rad = F.radians(F.when(heading.between(0, 360), heading))
    boat_cell_stats = (
        fixes(silver, "speed_30min", "heading_30min")
        .withColumns(cell_columns)
        .groupBy(*cell_columns, *BOAT_KEY)
        .agg(
            F.count("*").alias("fixes"),
            *_partial_mean_aggs("speed_30min", "speed"),
            *_partial_mean_aggs(F.sin(heading_rad), "east"),
            *_partial_mean_aggs(F.cos(heading_rad), "north"),
        )
    )
    east = _merge_partial_means("east")
    north = _merge_partial_means("north")
    direction = F.round(compass_degrees(east, north), 2) % 360
    mean_heading = F.when(F.hypot(east, north) >= 1e-6, direction)
    return boat_cell_stats.groupBy(*cell_columns).agg(
        F.sum("fixes").alias("fixes"),
        F.count("*").alias("boats"),
        _merge_partial_means("speed").alias("mean_speed"),
        mean_heading.alias("mean_heading"),
    )


def estimate_speed_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of speed, per race and over all races."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    speed = F.col("speed_30min").cast("double")
    return (
        deduplicate_lines(silver, "race_id", "speed_30min")
        .filter(speed.isNotNull())
        .rollup("race_id")
        .agg(
            F.when(F.grouping("race_id") == 1, "total")
            .otherwise("race")
            .alias("grain"),
            F.count("*").alias("samples"),
            F.percentile_approx(
                speed, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .select(
            "grain",
            "race_id",
            "samples",
            *(F.get("estimates", i).alias(name) for i, name in enumerate(quantiles)),
        )
    )


def build_daily_boat_sketches(silver: DataFrame) -> DataFrame:
    """Compute each day's row count and a mergeable HLL sketch of the boats that reported."""
    return (
        silver.filter("sail != '' AND report_time IS NOT NULL")
        .groupBy(F.col("report_time").cast("date").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*BOAT_KEY), SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_active_boats(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct boats per day, per month and overall (``all``)."""
    day = F.col("day").cast("string")
    time_spans = F.array(day, F.substring(day, 1, 7), F.lit("all"))
    return (
        sketches.withColumn("time_span", F.explode(time_spans))
        .groupBy("time_span")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("boats"),
        )
    )
