"""Exactly-once micro-batch writes to a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gleanery.sources.store import Commit, TableStore


def start(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, Commit], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch and commits its writes atomically.

    With a `trigger_interval` such as '1 minute', the query keeps running. Otherwise it processes the
    available data and stops. Spark replays interrupted batches; replays are idempotent because the
    store records which batches have already been committed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"micro-batch-{batch_id}"
        if batch_name in store.batches:
            # Stateful operators advance their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch_name) as commit:
            process_batch(batch_df, commit)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{store.root}/_stream").start()
