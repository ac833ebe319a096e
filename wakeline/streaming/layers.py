"""Streaming staging-to-bronze and bronze-to-silver jobs that track files, not a high-water mark.

Each stream contains only the listing of new files; each micro-batch then reads the files it lists.
Spark's file source skips empty and hidden files, so those are processed once at stream startup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.keys import INITIAL_HIGH_WATER_MARK
from wakeline.operators.layout import STANDARD_FORMAT, SheetFormat
from wakeline.plans.convert import convert_listed_workbooks, publish_workbooks
from wakeline.plans.increment import from_files
from wakeline.plans.load import DEFAULT_OPTIONS, LoadOptions, store_increment
from wakeline.runtime import make_folder, materialize, scratch_scope
from wakeline.sources.bronze import list_bronze_files
from wakeline.sources.objects import stream_objects, filter_empty_or_hidden
from wakeline.sources.staging import scan_staged, stream_staged
from wakeline.streaming.sinks import start

DEFAULT_BATCH_BYTES = 8 << 30


def _source_options(batch_bytes: int) -> dict[str, str]:
    # By default, the file source ignores files more than a week older than the newest file.
    return {"maxFileAge": "36500d", "maxBytesPerTrigger": str(batch_bytes)}


def stream_to_bronze(
    spark: SparkSession,
    staging: str,
    bronze: str,
    state: str,
    *,
    form: SheetFormat = STANDARD_FORMAT,
    every: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> StreamingQuery:
    """Convert each workbook once, as it lands in staging. A replayed batch rewrites its CSV files.

    A backlog is processed in micro-batches of about ``batch_bytes``.
    """

    def convert_batch(files_df: DataFrame, _batch_id: int) -> None:
        publish_workbooks(materialize(files_df), staging, bronze, state, form)

    make_folder(spark, staging)
    with scratch_scope(spark):
        empty_or_hidden_df = materialize(
            filter_empty_or_hidden(scan_staged(spark, staging))
        )
        if not empty_or_hidden_df.isEmpty():
            convert_listed_workbooks(empty_or_hidden_df, staging, bronze, state, form)
    file_stream = stream_staged(spark, staging, **_source_options(batch_bytes))
    return start(file_stream, convert_batch, f"{state}/checkpoints/to_bronze", every)


def stream_to_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    state: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    every: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> StreamingQuery:
    """Load each bronze CSV file once, including late-arriving files. Batch replays are idempotent.

    A backlog is processed in micro-batches of about ``batch_bytes``.
    """

    def load_batch(files_df: DataFrame, _batch_id: int | None = None) -> None:
        increment = from_files(
            files_df,
            bronze,
            options.races,
            INITIAL_HIGH_WATER_MARK,
            F.isnotnull("file_ts"),
        )
        store_increment(increment, silver, state, options)

    make_folder(spark, bronze)
    with scratch_scope(spark):
        empty_or_hidden_df = materialize(
            filter_empty_or_hidden(list_bronze_files(spark, bronze))
        )
        if not empty_or_hidden_df.isEmpty():
            load_batch(empty_or_hidden_df)
    file_stream = stream_objects(spark, bronze, **_source_options(batch_bytes))
    return start(file_stream, load_batch, f"{state}/checkpoints/to_silver", every)
