"""Streaming sources and sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_landed(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = 1) -> DataFrame:
    """Stream a folder of landed parquet files, oldest file first (None: all new files at once)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def start_append(df: DataFrame, sink: str, checkpoint: str, partition_by: Sequence[str] = (),
                 available_now: bool = True) -> StreamingQuery:
    """Append to a parquet sink with exactly-once file commits."""
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` per micro-batch; ``fn`` must be idempotent per batch id."""
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for a query (an available-now run ends when the input is consumed)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
