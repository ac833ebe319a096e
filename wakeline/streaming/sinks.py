"""``foreachBatch`` sinks shared by the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wakeline.runtime import small_files_conf, scratch_scope
from wakeline.sources.keyed import ParquetUpsertTable


def start(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Run ``batch_handler``, which must be idempotent, on each batch's new or updated rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with small_files_conf(stream.sparkSession):
        query = writer.start(checkpointLocation=checkpoint_path)
        if not every:
            query.awaitTermination()
    return query


def start_upserts(
    stream: DataFrame,
    table: ParquetUpsertTable,
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and upsert the result into ``table`` exactly once.

    Batch IDs are used as table revisions, so the checkpoint is stored in the table's directory.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.revision():
            table.upsert(transform(batch_df), batch_id)
        else:
            # The table already has this batch, but it must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return start(stream, upsert_batch, f"{table.path}/_checkpoint", every)
