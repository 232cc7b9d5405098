"""Staging: flatten, normalize and deduplicate the raw feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.dates import parse_compact_date
from touchledger.functions.values import (
    blank_to_null,
    event_param,
    is_purchase,
    normalize_currency_label,
    negative_to_null,
)
from touchledger.relational import deduplicate_by_key

# Deduplication sort key. A numeric column comes first so the sort prefix resolves most comparisons.
EVENT_KEY = ("ga_session_id", "user_pseudo_id", "event_timestamp", "event_name")
SPEND_KEY = ("spend_date", "channel", "campaign")

# Flattened columns and their SQL expressions. Column order sets the deduplication tie-break order.
EVENT_COLUMNS = {
    "event_date": "string(event_date)",
    "event_timestamp": "event_timestamp",
    "event_name": "event_name",
    "user_pseudo_id": blank_to_null("user_pseudo_id"),
    "user_first_touch_timestamp": "user_first_touch_timestamp",
    "device_category": "device.category",
    "device_operating_system": "device.operating_system",
    "browser": "device.web_info.browser",
    "country": "initcap(geo.country)",
    "city": "geo.city",
    "channel": "traffic_source.medium",
    "traffic_source": "traffic_source.source",
    "ga_session_id": event_param("ga_session_id", "int_value"),
    "ga_session_number": event_param("ga_session_number", "int_value"),
    "page_location": event_param("page_location", "string_value"),
    "page_title": event_param("page_title", "string_value"),
    "engagement_time_msec": event_param("engagement_time_msec", "int_value"),
    "discount_code": event_param("discount_code", "string_value"),
    "transaction_id": "ecommerce.transaction_id",
    "purchase_revenue": "ecommerce.purchase_revenue",
    "event_value_usd": event_param("value", "double_value"),
    "currency": normalize_currency_label(event_param("currency", "string_value")),
}
SPEND_COLUMNS = {
    "spend_date": parse_compact_date("event_date"),
    "channel": "initcap(channel)",
    "campaign": "campaign",
    "impressions": "impressions",
    "clicks": "clicks",
    "spend": negative_to_null("spend"),
}


def flatten_events(raw_events: DataFrame, **extra_columns: Column | str) -> DataFrame:
    """Flatten and normalize raw events without deduplicating, appending any `extra_columns`."""
    flat_df = raw_events.select(
        *map(F.expr, EVENT_COLUMNS.values()), *extra_columns.values()
    )
    return flat_df.toDF(*EVENT_COLUMNS, *extra_columns)


def nullify_unused_columns(events: DataFrame, needed_up_to: str | None) -> DataFrame:
    """Set the non-key columns after `needed_up_to` to null, except on purchase events.

    Later columns never affect which values deduplication keeps for earlier ones. A job that reads
    later columns only from purchases gets the same result and avoids shuffling long page URLs.
    """
    if needed_up_to is None:
        return events
    unused_columns = events.columns[events.columns.index(needed_up_to) + 1 :]
    is_purchase_event = is_purchase()
    return events.withColumns(
        {
            name: F.when(is_purchase_event, events[name])
            for name in unused_columns
            if name not in EVENT_KEY
        }
    )


def clean_events(
    raw_events: DataFrame,
    needed_up_to: str | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Flatten and deduplicate events, keeping the row that sorts first. Anonymous events are kept.

    See `nullify_unused_columns` for `needed_up_to`. `arrange` may add key-derived columns to the
    flattened rows and repartition by them. Deduplication then preserves that partitioning.
    """
    flat_df = arrange(nullify_unused_columns(flatten_events(raw_events), needed_up_to))
    partition_columns = [name for name in flat_df.columns if name not in EVENT_COLUMNS]
    return deduplicate_by_key(flat_df, [*partition_columns, *EVENT_KEY])


def normalize_spend(raw_spend: DataFrame, **extra_columns: Column) -> DataFrame:
    """Parse the date, title-case the channel and set negative spend to null in each vendor row."""
    normalized_df = raw_spend.select(
        *map(F.expr, SPEND_COLUMNS.values()), *extra_columns.values()
    )
    return normalized_df.toDF(*SPEND_COLUMNS, *extra_columns)


def clean_ad_spend(raw_spend: DataFrame) -> DataFrame:
    """Normalize and deduplicate spend by date, channel and campaign, keeping the row that sorts first."""
    return deduplicate_by_key(normalize_spend(raw_spend), SPEND_KEY)


def build_view_definitions(raw_events: str, raw_spend: str) -> dict[str, str]:
    """Return the SQL equivalents of `clean_events` and `clean_ad_spend` for the given tables."""

    def build_cleaning_sql(
        table: str, columns: dict[str, str], key: tuple[str, ...]
    ) -> str:
        select_list = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
        tiebreakers = ", ".join(
            f"{name} NULLS LAST" for name in columns if name not in key
        )
        row_number_sql = (
            f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {tiebreakers})"
        )
        ranked_sql = f"SELECT *, {row_number_sql} AS place FROM (SELECT {select_list} FROM {table})"
        return f"SELECT {', '.join(columns)} FROM ({ranked_sql}) WHERE place = 1"

    return {
        "clean_events": build_cleaning_sql(raw_events, EVENT_COLUMNS, EVENT_KEY),
        "clean_ad_spend": build_cleaning_sql(raw_spend, SPEND_COLUMNS, SPEND_KEY),
    }


def prefer_latest_revision() -> list[Column]:
    """Return a sort order that ranks the latest revision first and the original report last."""
    return [F.desc_nulls_last("revised_at"), F.desc_nulls_last("revision_id")]


def get_latest_spend(reports: DataFrame) -> DataFrame:
    """Clean spend like `clean_ad_spend`, but keep the latest revision of each key if there is one.

    Revisions have a `revision_id` and a `revised_at`. Both are null in the output for original reports.
    """
    revision_types = {"revision_id": "bigint", "revised_at": "timestamp"}
    revision_columns = {
        name: (F.col(name) if name in reports.columns else F.lit(None)).cast(dtype)
        for name, dtype in revision_types.items()
    }
    return deduplicate_by_key(
        normalize_spend(reports, **revision_columns),
        SPEND_KEY,
        prefer_latest_revision(),
    )
