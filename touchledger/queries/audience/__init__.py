"""Audience queries by channel, location and device, using exact counts or sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import audience, sketches
from touchledger.operators.cleaning import flatten_events
from touchledger.plans.direct import RawTables
from touchledger.sources.tables import Warehouse


def distinct_users_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exact distinct user counts per week, month and all time, by channel and overall."""
    return audience.distinct_users_by_period(RawTables(spark, source_dir).visits())


def acquisition_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weekly user retention and revenue by acquisition week and channel."""
    return audience.acquisition_cohorts(RawTables(spark, source_dir).visits())


def purchase_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the sessions per channel that reach each of the eight funnel steps."""
    events = RawTables(spark, source_dir).session_events(needed_up_to="channel")
    return audience.purchase_funnel(events)


def device_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return engagement and conversion metrics by device category, operating system and browser."""
    return audience.device_performance(RawTables(spark, source_dir).session_events())


def local_hour_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return traffic and purchases by country and the visitor's local hour of day."""
    raw = RawTables(spark, source_dir)
    events = raw.session_events(needed_up_to="city")
    return audience.local_hour_performance(events, raw.table("geo_timezones"))


def approx_users_rollup(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write a user sketch per channel and day, then merge them to estimate longer periods."""
    daily_sketches = sketches.daily_user_sketches(RawTables(spark, source_dir).visits())
    stored_sketches = Warehouse(spark, target_dir).store(
        "daily_user_sketches", daily_sketches
    )
    return sketches.approx_users_by_period(stored_sketches)


def approx_audience_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of channels."""
    return sketches.approx_audience_overlap(RawTables(spark, source_dir).visits())


def approx_session_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of session length, engagement and order value."""
    return sketches.approx_session_quantiles(RawTables(spark, source_dir).sessions())


def approx_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the users, referrer hosts and pages that account for at least 0.2% of raw traffic."""
    events = flatten_events(RawTables(spark, source_dir).table("raw_web_events"))
    return sketches.approx_heavy_hitters(events)
