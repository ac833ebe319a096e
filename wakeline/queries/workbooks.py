"""Jobs that read binary workbooks, which SQL cannot decode."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.keys import bronze_key
from wakeline.plans import convert, lake
from wakeline.plans.load import LoadOptions
from wakeline.queries.working_copy import create_scratch_lake
from wakeline.runtime import create_scratch_folder, spread
from wakeline.schemas import BRONZE_COLUMNS
from wakeline.sources.bronze import read_bronze_by_workbook
from wakeline.sources.silver import SilverTable
from wakeline.sources.tables import read_table
from wakeline.sources.web import RecordedSite
from wakeline.streaming.layers import stream_to_bronze


def _read_stored_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return read_bronze_by_workbook(spark, bronze_path).select(
        "source_file",
        bronze_key("source_file").alias("bronze_key"),
        "row_no",
        *BRONZE_COLUMNS,
    )


def decode_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the first sheet of every readable staged workbook into rows of text cells."""
    staged_df = spread(read_table(spark, data_dir, "staged_files"))
    return convert.decode_workbooks(staged_df, create_scratch_folder(spark))


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for every staged object and quarantine unusable workbooks."""
    staged_df = spread(read_table(spark, data_dir, "staged_files"))
    return convert.validate_workbooks(
        staged_df, f"{create_scratch_folder(spark)}/quarantine"
    )


def workbooks_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the conversion job on a staging folder, and read the bronze CSV files back."""
    paths = create_scratch_lake(spark, data_dir, "staged_files")
    convert.workbooks_to_bronze(spark, paths.staging, paths.bronze, paths.state)
    return _read_stored_bronze(spark, paths.bronze)


def stream_workbooks_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming conversion on all staged files, and read the bronze CSV files back."""
    paths = create_scratch_lake(spark, data_dir, "staged_files")
    stream_to_bronze(spark, paths.staging, paths.bronze, paths.state)
    return _read_stored_bronze(spark, paths.bronze)


def site_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download from the recorded site, convert and load, and read the silver table back."""
    paths = create_scratch_lake(spark, data_dir, "url_queues", "staged_files")
    site = RecordedSite(read_table(spark, data_dir, "site_responses"))
    long_names_df = read_table(spark, data_dir, "long_names")
    options = LoadOptions(long_names=long_names_df, layout="report_month")
    lake.site_to_silver(read_table(spark, data_dir, "feeds"), paths.root, site, options)
    return SilverTable(spark, paths.silver).read().drop("race_id")
