"""List the raw downloaded workbooks in the staging directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources.objects import list_objects, stream_objects

WORKBOOK_SUFFIX = ".xlsx"


def scan_staged(spark: SparkSession, staging: str) -> DataFrame:
    """Recursively list all workbooks in staging, including empty files."""
    return list_objects(spark, staging).filter(
        F.col("source_file").endswith(WORKBOOK_SUFFIX)
    )


def stream_staged(spark: SparkSession, staging: str, **options: str) -> DataFrame:
    """Stream listing rows for workbooks as they arrive in staging."""
    return stream_objects(spark, staging, f"*{WORKBOOK_SUFFIX}", **options)
