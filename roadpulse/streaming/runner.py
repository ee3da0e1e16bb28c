"""Running streaming queries: micro-batches on a processing-time trigger in
production, or ``availableNow`` to drain what is there (backfills, tests).

Every query has its own checkpoint folder, so a stopped query resumes where
it left off without losing or repeating a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """``every`` like ``'5 seconds'``; ``None`` drains available input and stops."""
    if every:
        return writer.trigger(processingTime=every)
    return writer.trigger(availableNow=True)


def run_micro_batches(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, every: str | None = None, name: str | None = None) -> StreamingQuery:
    """Apply a table operation to each micro-batch (``fn(batch_df, batch_id)``)."""
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, every).start()


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
