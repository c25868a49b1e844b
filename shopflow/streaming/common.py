"""Shared pieces of the streaming jobs: triggers and running queries to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
REPLAY_TRIGGER = {"availableNow": True}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger (5 s processing time by default)."""
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None,
              fmt: str = "parquet", partition_by: list[str] | None = None) -> StreamingQuery:
    """Append-only output with the file sink's exactly-once commit log."""
    writer = df.writeStream.format(fmt).outputMode("append").option("path", path) \
        .option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, trigger).start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for availableNow queries to drain; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def persisted_nonempty(batch: DataFrame) -> bool:
    """Cache a micro-batch for several writes and tell whether it has rows."""
    batch.persist()
    return not batch.isEmpty()
