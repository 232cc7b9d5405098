"""Queries that audit the raw sources for data quality issues and measure their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import audits
from touchledger.plans.direct import RawTables


def source_defect_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count occurrences of each of the nine known defects in the raw sources."""
    raw = RawTables(spark, source_dir)
    return audits.source_defect_report(
        raw.table("raw_web_events"), raw.table("raw_ad_spend")
    )


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the events, purchases and revenue dropped between the raw export and the report."""
    return audits.revenue_bridge(RawTables(spark, source_dir).table("raw_web_events"))


def event_param_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile event parameters, including their value types and when they were first seen."""
    return audits.event_param_profile(
        RawTables(spark, source_dir).table("raw_web_events")
    )


def repeated_event_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate event keys and report whether their rows conflict."""
    return audits.repeated_event_keys(
        RawTables(spark, source_dir).table("raw_web_events")
    )


def repeated_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find transaction ids shared by multiple purchases, and the resulting overstated revenue."""
    return audits.repeated_transactions(RawTables(spark, source_dir).events())


def suspect_spend_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find rows for the vendor to correct: missing or negative spend, or an invalid channel."""
    return audits.suspect_spend_rows(RawTables(spark, source_dir).table("raw_ad_spend"))


def spend_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find date ranges where missing spend inflates a channel's reported performance."""
    raw = RawTables(spark, source_dir)
    return audits.spend_coverage_gaps(raw.sales_report(), raw.table("raw_ad_spend"))


def orphan_device_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find CRM sign-ins that reference a nonexistent customer or user."""
    raw = RawTables(spark, source_dir)
    table_names = ("crm_device_links", "crm_customers", "raw_web_events")
    return audits.orphan_device_links(*map(raw.table, table_names))
