"""Queries that attribute revenue to channels using rule-based models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import attribution, customers, identity, paths, products
from touchledger.plans.direct import RawTables
from touchledger.session import run_concurrently


def revenue_by_channel_and_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue per channel for first-touch, last-touch, linear and position-based models."""
    return attribution.revenue_by_channel(RawTables(spark, source_dir).stored_visits())


def lookback_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the four attribution models with lookback windows of 1, 7 and 30 days."""
    return attribution.lookback_attribution(
        RawTables(spark, source_dir).stored_visits()
    )


def last_non_direct_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each conversion to its latest touch from a known channel other than Direct."""
    return attribution.last_non_direct_attribution(
        RawTables(spark, source_dir).stored_visits()
    )


def time_decay_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute revenue by channel and touch date using time decay with a seven-day half-life."""
    return attribution.time_decay_attribution(
        RawTables(spark, source_dir).stored_visits()
    )


def attribution_uncertainty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return attributed revenue and its standard error per channel and model."""
    return attribution.attribution_uncertainty(
        RawTables(spark, source_dir).stored_visits()
    )


def conversion_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the channel sequences that lead to purchases, with frequency, revenue and duration."""
    return paths.conversion_paths(RawTables(spark, source_dir).stored_visits())


def assisted_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which channels assist conversions closed by other channels."""
    return paths.assisted_conversions(RawTables(spark, source_dir).stored_visits())


def attribution_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return attributed revenue by channel and number of days from touch to purchase."""
    return paths.attribution_lag(RawTables(spark, source_dir).stored_visits())


def product_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute product sales to channels under each model."""
    raw = RawTables(spark, source_dir)
    units = products.extract_purchased_units(raw.table("raw_web_events"))
    return products.product_attribution(units, raw.stored_visits())


def lifetime_value_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute customer lifetime value to the channels that led to the first purchase."""
    raw = RawTables(spark, source_dir)
    visits = raw.stored_visits()
    return customers.lifetime_value_attribution(
        _load_first_conversions(raw, visits), visits
    )


def customer_acquisition_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute spend per new customer by channel, using CRM data to identify returning customers."""
    raw = RawTables(spark, source_dir)
    visits = raw.stored_visits()
    return customers.customer_acquisition_cost(
        _load_first_conversions(raw, visits), visits, raw.spend()
    )


def stitch_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group devices into households, the connected components of the sign-in graph."""
    return identity.stitch_identities(
        RawTables(spark, source_dir).table("crm_device_links")
    )


def cross_device_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the four attribution models to journeys spanning all devices in a household."""
    raw = RawTables(spark, source_dir)
    visits, households = run_concurrently(
        spark, raw.stored_visits, lambda: stitch_identities(spark, source_dir)
    )
    return identity.cross_device_attribution(visits, households)


def _load_first_conversions(raw: RawTables, visits: DataFrame) -> DataFrame:
    crm_tables = (raw.table("crm_customers"), raw.table("crm_device_links"))
    return customers.get_first_conversions(visits, *crm_tables)
