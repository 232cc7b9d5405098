"""Purchased items and product-level channel attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.aggregates import sum_or_zero
from touchledger.functions.keys import session_key
from touchledger.functions.values import is_purchase
from touchledger.operators.attribution import channel_credit
from touchledger.operators.cleaning import flatten_events
from touchledger.operators.sessions import filter_identified_events
from touchledger.operators.skew import skew_aware_join
from touchledger.relational import deduplicate_by_key

UNIT_KEY = ("session_key", "event_timestamp", "item_position")
ITEM_COLUMNS = ("item_id", "item_name", "item_category", "price")


def extract_purchased_units(raw_events: DataFrame) -> DataFrame:
    """Return one row per unit purchased in a session, keeping the duplicate that sorts first."""
    purchases = filter_identified_events(
        flatten_events(raw_events, items="items")
    ).where(is_purchase())
    exploded = purchases.select(
        session_key().alias("session_key"),
        "event_timestamp",
        F.posexplode("items").alias("index", "item"),
    )
    units = exploded.where(F.isnotnull("item")).withColumn(
        "item_position", F.expr("index + 1L")
    )
    return deduplicate_by_key(
        units.select(*UNIT_KEY, *[f"item.{name}" for name in ITEM_COLUMNS]), UNIT_KEY
    )


def fact_purchase_items(units: DataFrame, sessions: DataFrame) -> DataFrame:
    """Enrich the materialized `units` with the date and channel of their purchasing session."""
    conversions = sessions.where("has_purchase").select(
        "session_key", "session_date", "channel"
    )
    enriched = skew_aware_join(units, conversions, ["session_key"])
    return enriched.select(*UNIT_KEY, "session_date", "channel", *ITEM_COLUMNS)


def product_attribution(units: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute attributed units and list value per product, channel and attribution model.

    Both sides are aggregated before the join: a conversion's basket by product, and its journey by
    channel. The join size therefore does not grow with journey or session length.
    """
    baskets = units.groupBy("session_key", "item_id").agg(
        F.count("*").alias("units"), sum_or_zero("price").alias("list_value")
    )
    return (
        baskets.join(channel_credit(sessions), "session_key")
        .groupBy("item_id", "channel", "attribution_model")
        .agg(
            F.expr("sum(credit * units)").alias("attributed_units"),
            F.expr("sum(credit * list_value)").alias("attributed_list_value_usd"),
        )
    )
