"""Streaming readers for the raw feeds and a `foreachBatch` helper."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from touchledger.sources import schemas
from touchledger.sources.scratch import scratch_scope
from touchledger.sources.uploads import read_lines

# Sets `maxFileAge`: a stream tracks files within this age of its newest file and ignores older
# ones. The default is effectively unlimited. If modification times reflect upload time, a few
# days is safe and keeps the set of tracked files bounded.
FILE_MEMORY_SETTING = "spark.touchledger.rememberFilesFor"
DEFAULT_FILE_MEMORY = "36500d"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", "true")
    reader = reader.option(
        "maxFileAge", spark.conf.get(FILE_MEMORY_SETTING, DEFAULT_FILE_MEMORY)
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def event_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw events from Parquet files under `folder`."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schemas.WEB_EVENTS)
        .parquet(folder)
    )


def spend_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw ad spend from Parquet files under `folder`."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schemas.AD_SPEND)
        .parquet(folder)
    )


def line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream non-blank lines from text files under `folder`."""
    return read_lines(_create_stream_reader(spark, files_per_batch), folder)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query that calls `process_batch` with each micro-batch and its ID."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_in_scratch_scope
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
