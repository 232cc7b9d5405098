"""The reporting table: spend, sessions and attributed revenue for every channel on every day.

Attributed revenue is reported on the touch date so that it can be compared with spend. Ratios are
not stored because they are non-additive; see `touchledger.operators.metrics`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.aggregates import session_metrics, sum_or_zero, sum_columns
from touchledger.functions.credit import REVENUE_COLUMNS
from touchledger.functions.dates import calendar_parts
from touchledger.functions.keys import channel_key
from touchledger.operators.attribution import revenue_postings
from touchledger.operators.journeys import build_journey_timeline
from touchledger.operators.star import (
    SPEND_MEASURES,
    build_channel_attributes,
    build_date_spine,
)
from touchledger.relational import union_by_name
from touchledger.vocabulary import DEFAULT_CHANNEL_TYPES, ChannelTypes

SESSION_MEASURES = ("sessions", "purchasing_sessions", "purchase_revenue_usd")


def marketing_performance(
    channels: DataFrame,
    calendar: DataFrame,
    session_fact: DataFrame,
    spend_fact: DataFrame,
) -> DataFrame:
    """Build the report from the materialized star schema.

    Attributed revenue comes from running sums over the sessions. The report therefore does not
    depend on the credit fact, which is quadratic in a user's sessions, and can be reconciled
    against it.
    """
    sessions = session_fact.withColumnRenamed("channel_key", "channel")
    revenue_totals = union_by_name(
        session_totals(sessions), compute_attributed_totals(sessions)
    )
    totals = union_by_name(
        spend_fact.selectExpr("channel_key", "spend_date AS date_day", *SPEND_MEASURES),
        revenue_totals.withColumnRenamed("channel", "channel_key"),
    )
    return _aggregate_over_date_spine(channels, calendar, totals)


def session_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, purchases and revenue by channel and `date_day`."""
    day = F.col("session_date").alias("date_day")
    return sessions.groupBy("channel", day).agg(*session_metrics())


def compute_attributed_totals(
    sessions: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Sum touches and per-model revenue by channel and `date_day` from materialized `sessions`."""
    postings = revenue_postings(build_journey_timeline(sessions), keep=per)
    day = F.col("touch_date").alias("date_day")
    return postings.groupBy(*per, "channel", day).agg(
        *sum_columns(["touches", *REVENUE_COLUMNS])
    )


def spend_totals(spend: DataFrame) -> DataFrame:
    """Sum spend, impressions and clicks by channel and `date_day`."""
    day = F.col("spend_date").alias("date_day")
    return spend.groupBy("channel", day).agg(*sum_columns(SPEND_MEASURES))


def join_spend_and_revenue(
    daily_sessions: DataFrame, daily_spend: DataFrame
) -> DataFrame:
    """Combine `session_totals` and `spend_totals` into one row per channel-day in either input.

    Rows with a null channel are dropped.
    """
    return (
        union_by_name(daily_sessions, daily_spend)
        .where("channel IS NOT NULL")
        .groupBy("channel", "date_day")
        .agg(
            *sum_columns(["spend", "clicks"]),
            sum_or_zero("sessions").alias("sessions"),
            sum_or_zero("purchasing_sessions").alias("converting_sessions"),
            sum_or_zero("purchase_revenue_usd").alias("purchase_revenue_usd"),
        )
    )


def build_report_from_totals(
    totals: DataFrame, channel_types: ChannelTypes = DEFAULT_CHANNEL_TYPES
) -> DataFrame:
    """Build the report from a materialized union of session, attributed and spend totals.

    This never expands journeys into individual touches. Measures missing from `totals` are omitted.
    """
    channels = (
        totals.select("channel")
        .distinct()
        .select(*build_channel_attributes(channel_types))
    )
    return _aggregate_over_date_spine(
        channels, totals, totals.withColumn("channel_key", channel_key("channel"))
    )


def _aggregate_over_date_spine(
    channels: DataFrame, dates: DataFrame, totals: DataFrame
) -> DataFrame:
    """Sum `totals` for each channel and day of the date spine. Rows with a null key are dropped."""
    spine = channels.select(
        "channel_key",
        F.explode(build_date_spine(dates).scalar()).alias("date_day"),
        "channel_name",
        "channel_type",
    )
    zero_fill_columns = [
        m for m in (*SESSION_MEASURES, *REVENUE_COLUMNS) if m in totals.columns
    ]
    filled = (
        spine.join(totals, ["channel_key", "date_day"], "left")
        .groupBy(*spine.columns)
        .agg(
            *sum_columns(SPEND_MEASURES),
            *[sum_or_zero(name).alias(name) for name in zero_fill_columns],
        )
    )
    date_parts = calendar_parts("date_day")
    date_columns = [
        date_parts[n].alias(n)
        for n in ("month_name", "day_of_week_name", "week_start_date")
    ]
    return filled.select(
        *spine.columns, *date_columns, *SPEND_MEASURES, *zero_fill_columns
    )
