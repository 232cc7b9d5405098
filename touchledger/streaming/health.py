"""Hourly data quality metrics for events without a user, session or recognized channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchledger.functions.aggregates import sum_columns
from touchledger.functions.dates import utc_hour_start
from touchledger.functions.values import is_purchase
from touchledger.operators.cleaning import flatten_events
from touchledger.relational import union_by_name
from touchledger.sources.keyed import KeyedTable
from touchledger.streaming.feeds import for_each_batch
from touchledger.vocabulary import CHANNELS


def hourly_tracking_health(raw_events: DataFrame) -> DataFrame:
    """Count raw events per UTC hour, including duplicates. Supports batch and streaming input."""
    is_classified = F.coalesce(F.col("channel").isin(*CHANNELS), F.lit(False))
    return (
        flatten_events(raw_events)
        .groupBy(utc_hour_start(F.col("event_timestamp")).alias("hour_start"))
        .agg(
            F.count("*").alias("received"),
            F.count_if(is_purchase()).alias("purchases"),
            F.count_if(F.isnull("user_pseudo_id")).alias("without_user"),
            F.count_if(F.isnull("ga_session_id")).alias("without_session"),
            F.count_if(~is_classified).alias("unclassified"),
        )
    )


def maintain_tracking_health(
    raw_events: DataFrame, target_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the hourly counts in the `tracking_health` table.

    The table is the only state: each micro-batch adds its counts to it. The batch ID is used as the
    table version, so a replayed batch is not double-counted.
    """

    def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
        table = _table(batch_df.sparkSession, target_dir)
        hourly_df = hourly_tracking_health(batch_df)
        if table.version is None:
            table.write_snapshot(hourly_df, batch_id)
        elif table.version < batch_id:
            totals_df = (
                union_by_name(table.read(), hourly_df)
                .groupBy("hour_start")
                .agg(*sum_columns(hourly_df.columns[1:]))
            )
            table.write_snapshot(totals_df, batch_id)

    return for_each_batch(
        raw_events, merge_counts, f"{target_dir}/_progress/tracking_health", interval
    )


def read_tracking_health(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the current hourly counts."""
    return _table(spark, target_dir).read()


def _table(spark: SparkSession, target_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{target_dir}/tracking_health", ["hour_start"], "hour_start"
    )
