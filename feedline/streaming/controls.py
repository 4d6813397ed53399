"""Trigger, checkpoint and output-mode settings shared by every streaming sink."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Landing jobs fire every 20 seconds; relays and upserts use Spark's default
# (the next micro-batch starts as soon as the previous one ends).
LANDING_INTERVAL = "20 seconds"

FILE_SINK_FORMATS = ("parquet", "orc", "json", "csv", "text")


def with_trigger(writer: DataStreamWriter, interval: str | None = None,
                 drain: bool = False) -> DataStreamWriter:
    """Fire every ``interval``; with ``drain``, process what is available and stop."""
    if drain:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def with_checkpoint(writer: DataStreamWriter, path: str) -> DataStreamWriter:
    """Keep progress in ``path`` so a restart resumes after committed offsets."""
    if not path:
        raise ValueError("every streaming sink needs its own checkpoint folder")
    return writer.option("checkpointLocation", path)


def with_output_mode(writer: DataStreamWriter, mode: str, sink_format: str) -> DataStreamWriter:
    """Set the output mode; file sinks accept only ``append``.

    Without an aggregation every mode emits the same rows, so ``update`` and
    ``complete`` map to ``append`` on file sinks.
    """
    if sink_format in FILE_SINK_FORMATS:
        mode = "append"
    return writer.outputMode(mode)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query started with ``drain`` to finish; re-raise its failure."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise error
    return query
