"""Helpers for reading, starting and draining streams."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType, StructType

from layover.sinks.folders import HadoopPath
from layover.sinks.versions import TablePathResolver, VersionedLake

# The first second of the year 9000, later than any real event time.
_DRAIN_EPOCH_SECONDS = 221_845_392_000


@dataclass(frozen=True)
class Trigger:
    """Trigger settings: run at a fixed interval or, with ``catch_up``, process all available data and stop."""

    interval_seconds: int = 60
    catch_up: bool = False


EVERY_MINUTE = Trigger()
CATCH_UP = Trigger(catch_up=True)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start_query(
    writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    trigger_kwargs = (
        {"availableNow": True}
        if trigger.catch_up
        else {"processingTime": f"{trigger.interval_seconds} seconds"}
    )
    return (
        writer.option("checkpointLocation", f"{checkpoint}/query")
        .trigger(**trigger_kwargs)
        .start()
    )


def start_append_stream(
    df: DataFrame, path: str, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once.

    Readers of the table rely on Spark's file sink metadata log, so batch jobs must not append to the same directory.
    """
    return _start_query(
        df.writeStream.format("parquet").option("path", path), checkpoint, trigger
    )


def start_foreach_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its ID. An interrupted batch is retried on restart."""
    return _start_query(
        df.writeStream.outputMode(mode).foreachBatch(write_batch), checkpoint, trigger
    )


def start_versioned_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, TablePathResolver], None],
    root: str,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Publish the tables that ``write_batch`` writes for each micro-batch as one lake version, exactly once.

    A batch is identified by its checkpoint's query ID and its batch ID, so the lake can detect a retry after a restart.
    """
    lake = VersionedLake(df.sparkSession, root)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        lake.publish(f"stream-{query_id}-{batch_id}", partial(write_batch, batch))

    return start_foreach_batch(df, publish_batch, checkpoint, trigger)


def with_drainable_watermark(
    df: DataFrame, time_col: str, delay_seconds: int, checkpoint: str
) -> DataFrame:
    """Add a watermark that :func:`drain` can advance to close all open windows and sessions.

    A drain signal becomes a sentinel row with a far-future event time. The watermark advances toward that time but
    never passes it, so the sentinel stays in state and is never emitted.
    """
    signal_dir = HadoopPath(df.sparkSession, checkpoint) / "drain"
    signal_dir.make_folder()
    empty_string_cols = [
        F.lit("").alias(field.name)
        for field in df.schema
        if field.dataType == StringType()
    ]
    sentinels = df.sparkSession.readStream.text(signal_dir.uri).select(
        F.timestamp_seconds(F.lit(_DRAIN_EPOCH_SECONDS)).alias(time_col),
        *empty_string_cols,
    )
    return df.unionByName(sentinels, allowMissingColumns=True).withWatermark(
        time_col, f"{delay_seconds} seconds"
    )


def drain(spark: SparkSession, checkpoint: str) -> None:
    """Signal the end of a stream's input, so its next micro-batch flushes all open windows and sessions.

    This is irreversible: rows that arrive afterwards are treated as late data. Call it only when the next batch can
    consume all remaining input.
    """
    (HadoopPath(spark, checkpoint) / "drain" / "signal").touch("end\n")
