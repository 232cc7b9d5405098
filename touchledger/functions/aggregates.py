"""Aggregates with constant state per group, allowing partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def earliest_value(value: Column) -> Column:
    """Return the earliest non-null value by `event_timestamp`, breaking ties by smallest value."""
    timestamped_value = F.struct("event_timestamp", value.alias("value"))
    return F.min(F.when(value.isNotNull(), timestamped_value))["value"]


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def precise_sum(value: Column | str) -> Column:
    """Sum monetary amounts with negligible order-dependent rounding error, even in the billions.

    Whole dollars sum exactly in a double. Summing the fractional parts separately keeps their
    total small, which preserves precision.
    """
    amount = F.col(value) if isinstance(value, str) else value
    return F.sum(F.rint(amount)) + F.sum(amount - F.rint(amount))


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum of each column, aliased to its original name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def session_metrics() -> list[Column]:
    """Return aggregates for session count, purchasing session count and purchase revenue."""
    return [
        F.count("*").alias("sessions"),
        F.count_if("has_purchase").alias("purchasing_sessions"),
        F.sum("purchase_revenue_usd").alias("purchase_revenue_usd"),
    ]
