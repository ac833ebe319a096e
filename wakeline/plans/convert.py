"""Jobs that convert staged workbooks to sheet rows and bronze CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.layout import STANDARD_FORMAT, SheetFormat, is_accepted
from wakeline.operators.sheets import extract_racing_rows, detect_layouts
from wakeline.operators.workbooks import (
    convert_workbooks,
    explode_grid_rows,
    is_workbook,
    parse_workbooks,
    build_conversion_log,
)
from wakeline.plans.state import StatePaths
from wakeline.runtime import exists, materialize, small_batches_conf
from wakeline.sources.bronze import write_bronze
from wakeline.sources.journal import append_new
from wakeline.sources.objects import read_objects
from wakeline.sources.staging import scan_staged

# Columns that identify a version of a workbook.
_FILE_VERSION_KEY = ["source_file", "size_bytes", "modified_at"]


def workbooks_to_bronze(
    spark: SparkSession,
    staging: str,
    bronze: str,
    state: str,
    *,
    form: SheetFormat = STANDARD_FORMAT,
    again: bool = False,
) -> DataFrame:
    """Convert new or changed workbooks in staging, or all of them if ``again`` is set.

    Logs and returns a conversion record per workbook. Staging is not modified. A record with a
    ``bronze_key`` means the CSV was written, so the owner of staging can expire that workbook.
    """
    return convert_listed_workbooks(
        scan_staged(spark, staging), staging, bronze, state, form, again
    )


def convert_listed_workbooks(
    listing: DataFrame,
    staging: str,
    bronze: str,
    state: str,
    form: SheetFormat,
    again: bool = False,
) -> DataFrame:
    """Like :func:`workbooks_to_bronze`, for a file listing. Skips logged workbooks by default."""
    spark = listing.sparkSession
    log_path = StatePaths(state).receipts
    if not again and exists(spark, log_path):
        listing = listing.join(
            spark.read.parquet(log_path), _FILE_VERSION_KEY, "left_anti"
        )
    pending = materialize(listing)
    converted = publish_workbooks(pending, staging, bronze, state, form)
    append_new(
        converted.join(pending.select("source_file", "modified_at"), "source_file"),
        log_path,
    )
    return converted


def publish_workbooks(
    listing: DataFrame,
    staging: str,
    bronze: str,
    state: str,
    form: SheetFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Write each accepted workbook as CSV and log the rejected ones. This is idempotent."""
    parts = convert_workbooks(read_objects(listing, staging), form)
    conversion_log = build_conversion_log(write_bronze(parts, bronze))
    _report_rejects(conversion_log, state)
    return conversion_log


def decode_workbooks(files: DataFrame, state: str) -> DataFrame:
    """Return the sheet rows of every readable workbook in ``files`` and log the corrupt ones."""
    with small_batches_conf(files.sparkSession):
        parts = materialize(parse_workbooks(files), "json")
    unreadable = parts.filter("error IS NOT NULL")
    _report_rejects(unreadable.withColumn("verdict", F.lit("corrupt")), state)
    return explode_grid_rows(parts)


def extract_racing_table(
    sheet_rows: DataFrame, state: str, form: SheetFormat = STANDARD_FORMAT
) -> DataFrame:
    """Extract bronze rows from already decoded sheets and log the rejected sheets."""
    layouts = materialize(detect_layouts(sheet_rows, form))
    _report_rejects(layouts.withColumn("error", F.lit(None).cast("string")), state)
    return extract_racing_rows(sheet_rows, layouts, form)


def validate_workbooks(
    files: DataFrame, quarantine_path: str, form: SheetFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return a ``verdict`` per file, and copy rejects and their verdicts to ``quarantine_path``."""
    with small_batches_conf(files.sparkSession):
        results = materialize(build_conversion_log(convert_workbooks(files, form)))
    rejects = results.filter(~is_accepted()).select("source_file", "verdict", "error")
    append_new(
        files.select("source_file", "content").join(rejects, "source_file"),
        quarantine_path,
    )
    ignored = files.filter(~is_workbook()).selectExpr(
        "source_file", "bigint(length(content)) AS size_bytes", "'ignored' AS verdict"
    )
    return results.drop("error").unionByName(ignored, allowMissingColumns=True)


def _report_rejects(results: DataFrame, state: str) -> None:
    rejects = results.filter(~is_accepted()).select("source_file", "verdict", "error")
    append_new(rejects, StatePaths(state).rejects)
