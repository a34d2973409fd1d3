"""Write a stream to a store with exactly-once semantics. The checkpoint is stored alongside the stream's tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tenderloom.storage.scratch import temporary_scratch
from tenderloom.storage.store import Store, Writer

_BATCHES_PER_COMPACTION = 8


def commit_each_batch(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Writer], object],
) -> DataStreamWriter:
    """Run `process_batch` on each micro-batch and commit its writes atomically with the batch ID.

    An interrupted batch leaves no visible changes and is reprocessed. A batch replayed after it was committed is not
    written again, but is still evaluated because the streaming state depends on it.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.last_batch()
        if batch_id == last_batch_id:
            batch_df.write.format("noop").mode("append").save()
        elif batch_id == last_batch_id + 1:
            with temporary_scratch(store.spark), store.transaction(
                batch=batch_id
            ) as write:
                process_batch(batch_df, write)
        else:
            raise RuntimeError(
                f"The checkpoint is at batch {batch_id}, but {store.folder} ends with batch {last_batch_id}."
            )
        compact_when_due(store, batch_id)

    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.folder}/_checkpoint"
    )


def compact_when_due(store: Store, batch_id: int) -> None:
    """Compact tables that span multiple folders after every eighth batch, to keep reads cheap.

    Each compaction is a separate commit that changes no rows. If interrupted, the replayed batch compacts the rest.
    """
    if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
        for name in store.read_all():
            if len(store.folders(name)) > 1:
                store.compact(name)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
