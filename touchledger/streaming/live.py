"""Streaming jobs that incrementally refresh `LiveWarehouse` tables.

Each job merges events into its warehouse, so each needs its own target directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchledger.operators.report import join_spend_and_revenue
from touchledger.plans.live import LiveWarehouse
from touchledger.relational import union_by_name
from touchledger.session import run_concurrently
from touchledger.streaming.feeds import for_each_batch


def _start_refresh_stream(
    stream_df: DataFrame,
    refresh: Callable[[LiveWarehouse, DataFrame], None],
    target_dir: str,
    interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse = LiveWarehouse(batch_df.sparkSession, target_dir)
        refresh(warehouse, batch_df)
        warehouse.compact(only_if_due=True)

    return for_each_batch(
        stream_df, process_batch, f"{target_dir}/_progress/live", interval
    )


def maintain_sessions(
    raw_events: DataFrame, target_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the sessions affected by each micro-batch. Late events can always update a session."""

    def refresh(warehouse: LiveWarehouse, batch_df: DataFrame) -> None:
        warehouse.merge_events(batch_df)
        warehouse.refresh_sessions()

    return _start_refresh_stream(raw_events, refresh, target_dir, interval)


def read_sessions(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the latest version of each session."""
    return LiveWarehouse(spark, target_dir).sessions.read()


def maintain_attribution(
    raw_events: DataFrame, target_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Update attributed revenue per channel and touch date, retracting stale credit."""

    def refresh(warehouse: LiveWarehouse, batch_df: DataFrame) -> None:
        warehouse.merge_events(batch_df)
        warehouse.refresh_daily_credit()

    return _start_refresh_stream(raw_events, refresh, target_dir, interval)


def read_attribution(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the current revenue for each attribution model by channel and `touch_date`."""
    totals_df = LiveWarehouse(spark, target_dir).daily_credit.read()
    return totals_df.withColumnRenamed("date_day", "touch_date").drop("touches")


def maintain_spend_vs_revenue(
    raw_events: DataFrame,
    raw_spend: DataFrame,
    target_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update spend and purchase revenue per channel and day, regardless of arrival order.

    Both feeds run in a single query, so they share a checkpoint and avoid write conflicts.
    """
    combined_df = union_by_name(
        raw_events.select(F.struct("*").alias("event")),
        raw_spend.select(F.struct("*").alias("cost")),
    )

    def refresh(warehouse: LiveWarehouse, batch_df: DataFrame) -> None:
        def process_events() -> None:
            warehouse.merge_events(
                batch_df.where("event IS NOT NULL").select("event.*")
            )
            warehouse.refresh_daily_sessions()

        def process_spend() -> None:
            warehouse.merge_spend(batch_df.where("cost IS NOT NULL").select("cost.*"))
            warehouse.refresh_daily_spend()

        run_concurrently(warehouse.spark, process_events, process_spend)
        joined_df = join_spend_and_revenue(
            warehouse.daily_sessions.read(), warehouse.daily_spend.read()
        )
        warehouse.spend_vs_revenue.write_snapshot(joined_df)

    return _start_refresh_stream(combined_df, refresh, target_dir, interval)


def read_spend_vs_revenue(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the daily spend and revenue per channel written by `maintain_spend_vs_revenue`."""
    return LiveWarehouse(spark, target_dir).spend_vs_revenue.read()
