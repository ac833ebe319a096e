"""Temporary copies of a dataset, so that jobs can run without modifying the original."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.lake import Lake
from wakeline.plans.state import StatePaths
from wakeline.runtime import create_scratch_folder, spread
from wakeline.sources.objects import write_objects
from wakeline.sources.silver import with_partition
from wakeline.sources.tables import read_table
from wakeline.sources.url_lists import import_url_lists


def _copy_silver(df: DataFrame, path: str, partition_col: str = "report_month") -> None:
    with_partition(spread(df), partition_col).write.partitionBy(partition_col).parquet(
        path
    )


def create_scratch_lake(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    """Copy the named tables to a lake in shared scratch space, in the formats that jobs use."""
    lake = Lake(create_scratch_folder(spark))
    writers = {
        "url_queues": lambda df: import_url_lists(df, StatePaths(lake.state).url_lists),
        "staged_files": lambda df: write_objects(df, lake.staging),
        "bronze_files": lambda df: write_objects(df, lake.bronze),
        "silver_reports": lambda df: _copy_silver(df, lake.silver),
        "waterlines": lambda df: df.write.parquet(StatePaths(lake.state).waterlines),
    }
    for name in table_names:
        writers[name](read_table(spark, data_dir, name))
    return lake
