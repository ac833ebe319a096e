"""Queries based on sketches and ML models.

Results are approximate, so tests measure their accuracy instead of comparing with reference SQL.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import finishes, fleet, forecasts, names, ratings, regimes
from wakeline.operators.sheets import finishers, status_log
from wakeline.plans.gold import BoatCounts
from wakeline.runtime import materialize, create_scratch_folder
from wakeline.sources.tables import read_table


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of boat speed, per race and overall."""
    return fleet.estimate_speed_quantiles(read_table(spark, data_dir, "silver_reports"))


def approx_active_boats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting boats per day, per month and overall from stored sketches."""
    boat_counts = BoatCounts(spark, create_scratch_folder(spark))
    boat_counts.update(read_table(spark, data_dir, "silver_reports"))
    return boat_counts.read()


def sailor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate sailors by speed across races, adjusting for race pace and opponent strength."""
    return ratings.compute_sailor_ratings(read_table(spark, data_dir, "silver_reports"))


def sailing_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report to one of four speed clusters, ordered from slowest to fastest."""
    return regimes.cluster_sailing_regimes(
        read_table(spark, data_dir, "silver_reports")
    )


def forecast_daily_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual miles gained in the next 24 hours, for each race's second half."""
    return forecasts.forecast_daily_progress(
        read_table(spark, data_dir, "silver_reports")
    )


def estimate_finish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a finish time and interval for each boat still racing, based on earlier finishes."""
    sheet_df, silver_df = (
        read_table(spark, data_dir, name) for name in ("sheet_rows", "silver_reports")
    )
    return finishes.estimate_finish_times(
        silver_df, materialize(finishers(sheet_df)), status_log(sheet_df)
    )


def discover_long_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sailor names of more than two words missing from ``long_names``, with the evidence."""
    bronze_df = read_table(spark, data_dir, "bronze_rows")
    return names.discover_long_names(
        bronze_df, read_table(spark, data_dir, "long_names")
    )
