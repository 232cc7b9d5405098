"""Marketing metrics computed from the stored report.

If `target_dir` contains a report, no raw tables are read. Otherwise it is built there first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import metrics
from touchledger.plans.direct import RawTables
from touchledger.queries.warehouse import marketing_performance
from touchledger.sources.tables import Warehouse


def metrics_query(
    spark: SparkSession,
    source_dir: str,
    names: Sequence[str] = ("total_spend", "roas_last_touch"),
    group_by: Sequence[str] = ("marketing_performance__channel_name",),
    target_dir: str | None = None,
) -> DataFrame:
    """Compute metrics by the given dimensions; defaults to spend and last-touch ROAS per channel.

    Unknown metric or dimension names are rejected before any data is read.
    """
    metrics.resolve_request(names, group_by)
    return metrics.query_metrics(
        _get_report(spark, source_dir, target_dir), names, group_by
    )


def metrics_overall(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute all 18 metrics over the entire report."""
    return metrics.query_metrics(_get_report(spark, source_dir, target_dir))


def metrics_by_dimension(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute all 18 metrics by channel, by channel type, by month name and by weekday."""
    return metrics.metrics_by_dimension(_get_report(spark, source_dir, target_dir))


def metrics_by_time(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute all 18 metrics per day, week, month, quarter and year, overall and by channel type."""
    return metrics.metrics_by_time(_get_report(spark, source_dir, target_dir))


def describe_metrics(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the definition of each of the 18 metrics and its date coverage in the report."""
    return metrics.describe_metrics(_get_report(spark, source_dir, target_dir))


def campaign_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cost per click, click-through rate and share of channel spend for each campaign."""
    return metrics.campaign_metrics(RawTables(spark, source_dir).spend())


def _get_report(
    spark: SparkSession, source_dir: str, target_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, target_dir)
    report_table = warehouse.table("marketing_performance")
    if report_table.is_complete():
        return report_table.read()
    return marketing_performance(spark, source_dir, warehouse.root)
