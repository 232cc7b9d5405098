"""The star schema: channel-day rollups, two conformed dimensions and three facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.aggregates import sum_columns
from touchledger.functions.dates import calendar_parts, duration_seconds
from touchledger.functions.keys import channel_key, dimension_channel_key
from touchledger.functions.values import channel_type
from touchledger.relational import union_by_name
from touchledger.vocabulary import DEFAULT_CHANNEL_TYPES, ChannelTypes

SPEND_MEASURES = ("spend", "impressions", "clicks")


def channel_daily_spend(spend: DataFrame) -> DataFrame:
    """Aggregate campaign spend per channel and day. Missing spend stays null, not zero."""
    return spend.groupBy("spend_date", "channel").agg(
        *sum_columns(SPEND_MEASURES),
        # Cleaned spend has one row per campaign, channel and day, so no distinct count is needed.
        F.count("campaign").alias("campaign_count"),
    )


def channel_daily_sessions(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, users, first visits and purchases per channel and day.

    User counts are non-additive.
    """
    return sessions.groupBy("session_date", "channel").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_if(F.col("ga_session_number") == 1).alias("first_sessions"),
        F.count_if("has_purchase").alias("converting_sessions"),
        *sum_columns(["purchase_revenue_usd"]),
    )


def build_channel_attributes(channel_types: ChannelTypes) -> list[Column]:
    """Return the channel key, name and type columns derived from the `channel` column."""
    return [
        dimension_channel_key("channel").alias("channel_key"),
        F.col("channel").alias("channel_name"),
        channel_type("channel", channel_types).alias("channel_type"),
    ]


def dim_channel(
    daily_sessions: DataFrame,
    daily_spend: DataFrame,
    channel_types: ChannelTypes = DEFAULT_CHANNEL_TYPES,
) -> DataFrame:
    """Build the channel dimension from both sources. A null channel gets a row with both flags false."""
    source_channels = union_by_name(
        daily_sessions.selectExpr("channel", "channel AS visited"),
        daily_spend.selectExpr("channel", "channel AS billed"),
    )
    channel_flags = source_channels.groupBy("channel").agg(
        (F.count("visited") > 0).alias("has_sessions"),
        (F.count("billed") > 0).alias("has_ad_spend"),
    )
    return channel_flags.select(
        *build_channel_attributes(channel_types), "has_sessions", "has_ad_spend"
    )


def build_date_spine(dates: DataFrame) -> DataFrame:
    """Return one row with a `days` array spanning min to max `date_day`, null if there are no dates."""
    return dates.agg(F.sequence(F.min("date_day"), F.max("date_day")).alias("days"))


def dim_date(daily_sessions: DataFrame, daily_spend: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day in the combined date range of both sources."""
    dates = union_by_name(
        daily_sessions.selectExpr("session_date AS date_day"),
        daily_spend.selectExpr("spend_date AS date_day"),
    )
    calendar = build_date_spine(dates).select(F.explode("days").alias("date_day"))
    return calendar.withColumns(calendar_parts("date_day"))


def fact_sessions(sessions: DataFrame) -> DataFrame:
    """Return one row per session, with its channel key and duration."""
    return sessions.select(
        "session_key",
        channel_key("channel").alias("channel_key"),
        "session_date",
        "user_pseudo_id",
        "session_start_ts",
        "session_end_ts",
        duration_seconds("session_start_ts", "session_end_ts").alias(
            "session_duration_seconds"
        ),
        "ga_session_number",
        "traffic_source",
        "device_category",
        "country",
        "event_count",
        "page_view_count",
        "engagement_time_msec",
        "transaction_count",
        "purchase_revenue_usd",
        "has_purchase",
    )


def fact_ad_spend(daily_spend: DataFrame) -> DataFrame:
    """Return one row per channel key and day for which vendors reported data."""
    return daily_spend.select(
        channel_key("channel").alias("channel_key"),
        "spend_date",
        *SPEND_MEASURES,
        "campaign_count",
    )


def fact_channel_credit(credit: DataFrame) -> DataFrame:
    """Return one row per conversion, model and credited channel key, regardless of journey length."""
    return credit.select(
        F.col("session_key").alias("conversion_session_key"),
        channel_key("channel").alias("channel_key"),
        "attribution_model",
        "credit",
        F.expr("credit * purchase_revenue_usd").alias("attributed_revenue_usd"),
    )


def fact_attribution_credit(credit: DataFrame) -> DataFrame:
    """Return one row per conversion, model and credited touch, with its channel key and date."""
    return credit.select(
        "credit_key",
        "conversion_session_key",
        "touch_session_key",
        channel_key("channel").alias("channel_key"),
        "touch_date",
        "attribution_model",
        "touch_position",
        "touch_count",
        "credit",
        "attributed_revenue_usd",
    )
