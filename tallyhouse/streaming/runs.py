"""Helpers for starting and awaiting streaming queries.

Every stream takes a trigger interval. A value such as ``"15 minutes"`` keeps it running on a
processing-time trigger, while ``None`` processes the available data and stops. Both modes resume
from the same checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BatchHandler = Callable[[DataFrame, int], object]


def build_stream_writer(
    df: DataFrame, checkpoint_path: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Return a stream writer with its checkpoint location and trigger configured."""
    writer = df.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    df: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch. A failed batch is replayed with the same data and ID."""
    writer = build_stream_writer(df, checkpoint_path, trigger_interval)
    return writer.outputMode(output_mode).foreachBatch(handler).start()


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
