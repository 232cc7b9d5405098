"""Incrementally apply late-arriving events and spend revisions to stored tables.

Each query runs an initial load from the raw tables and then applies the later batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.cleaning import flatten_events
from touchledger.operators.sessions import SESSION_ID_COLUMNS, filter_identified_events
from touchledger.plans.live import LiveWarehouse
from touchledger.relational import union_by_name
from touchledger.session import run_concurrently
from touchledger.sources.tables import read_source


def merge_late_events(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge each batch of late events in order and return the updated clean events table."""
    warehouse = LiveWarehouse(spark, target_dir)
    warehouse.merge_events(read_source(spark, source_dir, "raw_web_events"))
    late_events = read_source(spark, source_dir, "late_web_events")
    pending_events = late_events
    while (
        batch_number := pending_events.agg(F.min("batch_number")).first()[0]
    ) is not None:
        warehouse.merge_events(late_events.where(F.col("batch_number") == batch_number))
        pending_events = late_events.where(F.col("batch_number") > batch_number)
    return warehouse.events.read().drop("utc_day")


def refresh_sessions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply late events and return all sessions, labeled 'inserted', 'refreshed' or 'kept'."""
    warehouse = LiveWarehouse(spark, target_dir)
    warehouse.merge_events(read_source(spark, source_dir, "raw_web_events"))
    warehouse.refresh_sessions()
    initial_version = warehouse.sessions.version
    late_events = read_source(spark, source_dir, "late_web_events")
    warehouse.merge_events(late_events)
    warehouse.refresh_sessions()

    late_keys = filter_identified_events(flatten_events(late_events)).select(
        *SESSION_ID_COLUMNS
    )
    changes = warehouse.sessions.changes(since=initial_version).select(
        *SESSION_ID_COLUMNS, "change_type"
    )
    change_type = F.expr(
        "IF(bool_or(change_type = 'inserted'), 'inserted', 'refreshed')"
    )
    affected_sessions = (
        union_by_name(late_keys, changes)
        .groupBy(*SESSION_ID_COLUMNS)
        .agg(change_type.alias("change_type"))
    )
    sessions = warehouse.sessions.read()
    return sessions.join(
        affected_sessions, list(SESSION_ID_COLUMNS), "left"
    ).selectExpr(*sessions.columns, "coalesce(change_type, 'kept') AS change_type")


def restate_attribution(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Restate stored attribution credit after late events and return the changed rows."""
    warehouse = LiveWarehouse(spark, target_dir)
    warehouse.merge_events(read_source(spark, source_dir, "raw_web_events"))
    warehouse.restate_credit()
    initial_version = warehouse.credit.version
    warehouse.merge_events(read_source(spark, source_dir, "late_web_events"))
    warehouse.restate_credit()

    diff_columns = {
        "channel": "channel",
        "credit": "credit",
        "revenue_usd": "attributed_revenue_usd",
    }
    diff_exprs = []
    for alias, column in diff_columns.items():
        diff_exprs.append(f"previous.{column} AS old_{alias}")
        diff_exprs.append(f"IF(change_type = 'deleted', NULL, {column}) AS new_{alias}")
    return warehouse.credit.changes(since=initial_version).selectExpr(
        "credit_key", "change_type", *diff_exprs
    )


def upsert_spend_revisions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert vendor revisions, keeping the latest per key, and return the clean spend table."""
    warehouse = LiveWarehouse(spark, target_dir)
    for source_table in ("raw_ad_spend", "ad_spend_revisions"):
        warehouse.merge_spend(read_source(spark, source_dir, source_table))
    return warehouse.spend.read()


def refresh_report(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Recompute the days affected by late events and spend revisions, and return the report."""
    warehouse = LiveWarehouse(spark, target_dir)

    def process_batch(events_table: str, spend_table: str) -> None:
        run_concurrently(
            spark,
            lambda: warehouse.merge_events(
                read_source(spark, source_dir, events_table)
            ),
            lambda: warehouse.merge_spend(read_source(spark, source_dir, spend_table)),
        )
        warehouse.refresh_report()

    process_batch("raw_web_events", "raw_ad_spend")
    process_batch("late_web_events", "ad_spend_revisions")
    return warehouse.report.read()
