"""Schemas and readers for a dataset: a directory with one Parquet table per data lake stage."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.schemas import BRONZE_ROWS_SCHEMA, SILVER_SCHEMA, WATERMARK_SCHEMA

_OBJECT_BASE_SCHEMA = "source_file string, race_id bigint, modified_at timestamp_ntz"

TABLE_SCHEMAS = {
    "feeds": (
        "feed_id bigint, race_id bigint, url_template string, "
        "start_key string, end_key string, step_hours int"
    ),
    "url_queues": "feed_id bigint, urls string",
    "site_responses": "url string, attempt int, status int, body binary",
    "staged_files": f"{_OBJECT_BASE_SCHEMA}, content binary",
    "sheet_rows": "source_file string, row_idx int, race_id bigint, cells array<string>",
    "bronze_files": f"{_OBJECT_BASE_SCHEMA}, content string",
    "bronze_rows": BRONZE_ROWS_SCHEMA,
    "silver_reports": SILVER_SCHEMA,
    "waterlines": WATERMARK_SCHEMA,
    "long_names": "sailor string",
    "official_arrivals": "race_id bigint, sail string, place int, arrived_at timestamp_ntz",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a dataset table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a stream with its declared schema."""
    # The file stream source needs a directory or a glob; braces turn a single file name into a glob.
    pattern = table_path(data_dir, f"{{{table_name}}}")
    return spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(pattern)
