"""Append-only streams that ingest uploaded event files and clean raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchledger.operators.cleaning import clean_events
from touchledger.plans.live import LiveWarehouse
from touchledger.relational import union_by_name
from touchledger.sources import schemas
from touchledger.sources.tables import read_source, create_local_dataframe, table_path
from touchledger.sources.uploads import (
    LoadResult,
    parse_event_lines,
    split_rejected_lines,
)
from touchledger.streaming.feeds import for_each_batch

INGESTED_TABLES = ("raw_web_events", "rejected_event_lines")


def ingest_event_files(
    lines: DataFrame, target_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of JSON lines to `raw_web_events` and `rejected_event_lines`.

    Each micro-batch overwrites its own partition in both tables, so retries are idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for name, df in zip(
            INGESTED_TABLES,
            split_rejected_lines(parse_event_lines(batch_df)),
            strict=True,
        ):
            df.write.mode("overwrite").parquet(
                f"{table_path(target_dir, name)}/batch={batch_id}"
            )

    return for_each_batch(
        lines, write_batch, f"{target_dir}/_progress/ingest", interval
    )


def read_ingested(spark: SparkSession, target_dir: str) -> LoadResult:
    """Read the raw events and rejected lines written by `ingest_event_files`."""
    return LoadResult(
        *[read_source(spark, target_dir, name) for name in INGESTED_TABLES]
    )


def summarize_ingested_files(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return loaded and rejected row counts and the event timestamp range for each file."""
    loaded_df, rejected_df = read_ingested(spark, target_dir)
    return (
        union_by_name(
            loaded_df.select("file_name", "event_timestamp"),
            rejected_df.select("file_name"),
        )
        .groupBy("file_name")
        .agg(
            F.count("event_timestamp").alias("loaded_rows"),
            F.count_if(F.isnull("event_timestamp")).alias("rejected_rows"),
            F.min("event_timestamp").alias("first_event_timestamp"),
            F.max("event_timestamp").alias("last_event_timestamp"),
        )
    )


def append_clean_events(
    raw_events: DataFrame, target_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated events to `clean_events`, keeping the first copy to arrive.

    A replayed batch adds no rows because all of its keys already exist.
    """

    def append_batch(batch_df: DataFrame, _: int) -> None:
        warehouse = LiveWarehouse(batch_df.sparkSession, target_dir)
        warehouse.merge_events(batch_df, append_only=True)
        warehouse.compact(only_if_due=True)

    return for_each_batch(
        raw_events, append_batch, f"{target_dir}/_progress/clean_events", interval
    )


def read_clean_events(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return the events written by `append_clean_events`, or an empty DataFrame if none exist."""
    events_table = LiveWarehouse(spark, target_dir).events
    if events_table.version is None:
        return clean_events(create_local_dataframe(spark, [], schemas.WEB_EVENTS))
    return events_table.read().drop("utc_day")
