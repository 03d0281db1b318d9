"""Run streaming queries over all available files, resuming from the last checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reelward.sources.deliveries import UpsertTable
from reelward.sources.workspace import ScratchSpace

# Maximum input files per micro-batch, which limits the work lost on failure.
FILES_PER_BATCH = 10_000


def catch_up(writer: DataStreamWriter, folder: str, name: str) -> None:
    """Process all available data and stop, checkpointing to ``folder/_checkpoints/name``."""
    writer = writer.option("checkpointLocation", f"{folder}/_checkpoints/{name}")
    writer.trigger(availableNow=True).start().awaitTermination()


def append_stream(
    stream_df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to ``folder/name`` with exactly-once semantics and return the table."""
    path = f"{folder}/{name}"
    writer = stream_df.writeStream.format("parquet").partitionBy(*partition_by)
    catch_up(writer.option("path", path), folder, name)
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def upsert_stream(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str, name: str
) -> DataFrame:
    """Upsert a streaming aggregate into ``folder/name`` and return the table.

    Each micro-batch writes only the keys that it changed. There is no watermark, because late
    data must never be dropped.
    """
    table = UpsertTable(
        aggregated_df.sparkSession, f"{folder}/{name}", aggregated_df.schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(str(batch_id)):
            # A replayed batch must still be fully consumed, or its state is not committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(str(batch_id), batch_df)

    catch_up(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        name,
    )
    return table.read()


def accumulate_stream(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    folder: str,
    name: str,
) -> DataFrame:
    """Add each micro-batch's aggregates to running totals in ``folder/name`` and return the table.

    The aggregation runs as a batch query so that AQE can split skewed join keys, which it does
    not do in a stateful stream.
    """
    spark = stream_df.sparkSession
    schema = aggregate_batch(spark.createDataFrame([], stream_df.schema)).schema
    table = UpsertTable(spark, f"{folder}/{name}", schema, keys)

    def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(spark) as scratch:
            table.add(str(batch_id), aggregate_batch(scratch.hold(batch_df)))

    catch_up(
        stream_df.writeStream.outputMode("update").foreachBatch(accumulate_batch),
        folder,
        name,
    )
    return table.read()
