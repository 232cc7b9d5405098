"""Sessionization: group events by user and tracker-supplied session id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.aggregates import earliest_value, sum_or_zero
from touchledger.functions.dates import parse_compact_date
from touchledger.functions.keys import session_key
from touchledger.functions.values import is_purchase
from touchledger.operators.cleaning import clean_events

SESSION_ID_COLUMNS = ("ga_session_id", "user_pseudo_id")
IS_IDENTIFIED = "user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL"


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Keep events with a user id and a session id. Other events cannot be assigned to a journey."""
    return events.where(IS_IDENTIFIED)


def session_events(raw_events: DataFrame, needed_up_to: str | None = None) -> DataFrame:
    """Return the rows of `clean_events` that have a user id and a session id.

    Events are partitioned by event key, so the query plan is the same for any session length.
    """
    return filter_identified_events(clean_events(raw_events, needed_up_to))


def session_rollup(events: DataFrame, **extra: Column) -> DataFrame:
    """Aggregate the cleaned `events` to one row per session, appending any `extra` aggregates.

    Channel, source, device and country each take the earliest value reported in the session. The
    session date is its start date in the shop's time zone. Every aggregate is combined map-side
    before the shuffle, so sessions of any length are safe. Aggregates that the caller drops are
    pruned from the plan.
    """
    is_purchase_event = is_purchase()
    attribute_columns = ("channel", "traffic_source", "device_category", "country")
    aggregates = {
        "ga_session_number": F.min("ga_session_number"),
        "session_date": F.expr(parse_compact_date("min(event_date)")),
        "session_start_ts": F.timestamp_micros(F.min("event_timestamp")),
        "session_end_ts": F.timestamp_micros(F.max("event_timestamp")),
        **{name: earliest_value(events[name]) for name in attribute_columns},
        "event_count": F.count("*"),
        "page_view_count": F.count_if(events.event_name == "page_view"),
        "engagement_time_msec": sum_or_zero("engagement_time_msec"),
        "has_purchase": F.count_if(is_purchase_event) > 0,
        "transaction_count": F.count_distinct(
            F.when(is_purchase_event, events.transaction_id)
        ),
        "purchase_revenue_usd": sum_or_zero(
            F.when(is_purchase_event, events.purchase_revenue)
        ),
        **extra,
    }
    sessions = (
        filter_identified_events(events)
        .groupBy(*SESSION_ID_COLUMNS)
        .agg(*aggregates.values())
    )
    return sessions.toDF(*SESSION_ID_COLUMNS, *aggregates).select(
        session_key().alias("session_key"),
        "user_pseudo_id",
        "ga_session_id",
        *aggregates,
    )
