"""Data quality audits of the raw feeds: defect types, frequency and impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.aggregates import sum_or_zero, sum_columns
from touchledger.functions.dates import parse_compact_date
from touchledger.functions.values import blank_to_null, event_param, is_purchase
from touchledger.operators.cleaning import (
    EVENT_KEY,
    SPEND_KEY,
    clean_events,
    flatten_events,
    normalize_spend,
)
from touchledger.operators.sessions import SESSION_ID_COLUMNS
from touchledger.operators.skew import skew_aware_join
from touchledger.relational import union_by_name
from touchledger.sources.scratch import materialize
from touchledger.vocabulary import CURRENCY, SPEND_CHANNELS

BRIDGE_STAGES = ("raw", "deduplicated", "with_user", "with_session", "reported")


def suspect_spend_rows(raw_spend: DataFrame) -> DataFrame:
    """Return the raw vendor rows with a missing or invalid spend or channel."""
    defects = {
        "missing_spend": F.isnull("spend"),
        "negative_spend": F.col("spend") < 0,
        "missing_channel": F.isnull("channel"),
        "unknown_channel": ~F.initcap("channel").isin(*SPEND_CHANNELS),
    }
    flags = [
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in defects.items()
    ]
    flagged_df = raw_spend.select(
        "event_date", "channel", "campaign", "clicks", "spend", *flags
    )
    return flagged_df.where(" OR ".join(defects))


def repeated_event_keys(raw_events: DataFrame) -> DataFrame:
    """Return duplicate event keys with their counts of rows and distinct normalized variants."""
    events_df = flatten_events(raw_events)
    variants_df = events_df.groupBy(*events_df.columns).agg(
        F.count("*").alias("copies")
    )
    return (
        variants_df.groupBy(
            "user_pseudo_id", "ga_session_id", "event_name", "event_timestamp"
        )
        .agg(*sum_columns(["copies"]), F.count("*").alias("variants"))
        .where("copies > 1")
    )


def repeated_transactions(events: DataFrame) -> DataFrame:
    """Return transaction IDs with multiple purchases and the revenue in excess of the original.

    The original is the earliest purchase, with ties broken by highest revenue.
    """
    revenue = F.coalesce("purchase_revenue", F.lit(0.0))
    original_revenue = F.min_by(revenue, F.struct("event_timestamp", -revenue))
    return (
        events.where(is_purchase() & F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("purchase_events"),
            F.count_distinct(*SESSION_ID_COLUMNS).alias("sessions"),
            F.sum(revenue).alias("booked_revenue_usd"),
            (F.sum(revenue) - original_revenue).alias("excess_revenue_usd"),
        )
        .where("purchase_events > 1")
    )


def orphan_device_links(
    links: DataFrame, customers: DataFrame, raw_events: DataFrame
) -> DataFrame:
    """Return customer-user pairs from CRM sign-ins that reference an unknown customer or user."""
    user_id = F.expr(blank_to_null("user_pseudo_id")).alias("user_pseudo_id")
    pairs_df = links.groupBy("customer_id", user_id).agg(
        F.count("*").alias("link_rows"), F.max("linked_at").alias("last_linked_at")
    )
    known_customers_df = customers.selectExpr("customer_id", "true AS is_customer")
    known_users_df = raw_events.selectExpr(
        "user_pseudo_id", "true AS is_user"
    ).distinct()
    pairs_df = skew_aware_join(
        materialize(pairs_df, "link-pairs"), known_customers_df, ["customer_id"]
    )
    pairs_df = skew_aware_join(
        materialize(pairs_df, "link-pairs"), known_users_df, ["user_pseudo_id"]
    )
    return pairs_df.selectExpr(
        "customer_id",
        "user_pseudo_id",
        "is_customer IS NULL AS unknown_customer",
        "is_user IS NULL AND user_pseudo_id IS NOT NULL AS unknown_user",
        "link_rows",
        "last_linked_at",
    ).where("unknown_customer OR unknown_user")


def source_defect_report(raw_events: DataFrame, raw_spend: DataFrame) -> DataFrame:
    """Count the raw rows affected by each known defect in the event and spend feeds."""
    discount_events_df = raw_events.where(
        event_param("discount_code", "string_value") + " IS NOT NULL"
    )
    first_discount_ts = discount_events_df.agg(F.min("event_timestamp")).scalar()
    event_defects = {
        "blank_user": F.expr(blank_to_null("user_pseudo_id")).isNull(),
        "country_case": F.initcap("geo.country") != F.col("geo.country"),
        "currency_label": F.expr(event_param("currency", "string_value")) != CURRENCY,
        "before_discount_codes": F.col("event_timestamp") < first_discount_ts,
    }
    spend_defects = {
        "missing_spend": F.isnull("spend"),
        "negative_spend": F.col("spend") < 0,
        "channel_case": F.initcap("channel") != F.col("channel"),
    }
    events_df = flatten_events(raw_events, **event_defects)
    spend_df = normalize_spend(raw_spend, **spend_defects)
    return union_by_name(
        _defect_rates(
            "raw_web_events", events_df, [*event_defects], EVENT_KEY, "repeated_event"
        ),
        _defect_rates(
            "raw_ad_spend", spend_df, [*spend_defects], SPEND_KEY, "repeated_spend"
        ),
    )


def _defect_rates(
    table: str,
    df: DataFrame,
    defects: Sequence[str],
    key: Sequence[str],
    duplicate_label: str,
) -> DataFrame:
    """Count the rows with each flag in `defects`, and duplicates by key as `duplicate_label`."""
    key_counts_df = df.groupBy(*key).agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(name).alias(name) for name in defects],
    )
    totals_df = key_counts_df.agg(
        *[sum_or_zero(name).alias(name) for name in ("total_rows", *defects)],
        sum_or_zero(F.col("total_rows") - 1).alias(duplicate_label),
    )
    return totals_df.unpivot("total_rows", None, "defect", "affected_rows").select(
        F.lit(table).alias("source_table"),
        "defect",
        "affected_rows",
        "total_rows",
        F.try_divide("affected_rows", "total_rows").alias("defect_rate"),
    )


def revenue_bridge(raw_events: DataFrame) -> DataFrame:
    """Reconcile events, purchases and revenue at each stage from the raw export to the report."""
    measures = {
        "event_count": F.count("*"),
        "purchase_events": F.count_if(is_purchase()),
        "revenue_usd": sum_or_zero(F.when(is_purchase(), F.col("purchase_revenue"))),
    }
    aggregates = [aggregate.alias(name) for name, aggregate in measures.items()]
    last_stage = F.expr(
        """CASE WHEN user_pseudo_id IS NULL THEN 2 WHEN ga_session_id IS NULL THEN 3
                WHEN count(channel) = 0 THEN 4 ELSE 5 END"""
    )
    raw_totals_df = (
        flatten_events(raw_events)
        .agg(*aggregates)
        .selectExpr("*", "1 AS first", "1 AS last")
    )
    sessions_df = (
        clean_events(raw_events, needed_up_to="channel")
        .groupBy(*SESSION_ID_COLUMNS)
        .agg(*aggregates, F.lit(2).alias("first"), last_stage.alias("last"))
    )

    def sum_at_stage(number: int, measure: str) -> Column:
        return F.expr(
            f"coalesce(sum({measure}) FILTER (WHERE {number} BETWEEN first AND last), 0)"
        )

    stages = [
        F.struct(
            F.lit(number).cast("bigint").alias("stage_number"),
            F.lit(stage).alias("stage"),
            *[sum_at_stage(number, name).alias(name) for name in measures],
            (
                sum_at_stage(max(number - 1, 1), "event_count")
                - sum_at_stage(number, "event_count")
            ).alias("events_lost"),
        )
        for number, stage in enumerate(BRIDGE_STAGES, start=1)
    ]
    return (
        union_by_name(raw_totals_df, sessions_df)
        .agg(F.array(*stages).alias("stages"))
        .select(F.inline("stages"))
    )


def event_param_profile(raw_events: DataFrame) -> DataFrame:
    """Profile the frequency and date range of each event parameter key and value type.

    A tracker sends few distinct layouts (lists of keys and value types), so events are
    pre-aggregated by layout and only the distinct layouts are exploded.
    """
    value_types = F.expr("""transform(event_params, entry ->
               CASE WHEN entry.value.string_value IS NOT NULL THEN 'string_value'
                    WHEN entry.value.int_value IS NOT NULL THEN 'int_value'
                    WHEN entry.value.double_value IS NOT NULL THEN 'double_value'
                    WHEN entry IS NOT NULL THEN 'none' END)""")
    event_date = F.expr(parse_compact_date("event_date"))
    layouts_df = (
        raw_events.groupBy(
            F.col("event_params.key").alias("param_key"),
            value_types.alias("value_slot"),
        )
        .agg(
            F.count("*").alias("events"),
            F.min(event_date).alias("since"),
            F.max(event_date).alias("until"),
        )
        .selectExpr(
            "events", "since", "until", "arrays_zip(param_key, value_slot) AS layout"
        )
    )
    is_first_occurrence = F.expr("array_position(layout, entry) = index + 1")
    profile_df = (
        layouts_df.select("*", F.posexplode("layout").alias("index", "entry"))
        .where("entry.value_slot IS NOT NULL")
        .groupBy("entry.param_key", "entry.value_slot")
        .agg(
            F.sum("events").alias("entry_count"),
            F.sum(F.when(is_first_occurrence, F.col("events"))).alias("event_count"),
            F.min("since").alias("first_date"),
            F.max("until").alias("last_date"),
        )
    )
    total_events = raw_events.agg(F.count("*")).scalar()
    return profile_df.withColumn("event_share", F.col("event_count") / total_events)


def spend_coverage_gaps(report: DataFrame, raw_spend: DataFrame) -> DataFrame:
    """Find runs of consecutive days with null spend in the report, for vendor-reported channels.

    Days in the same gap share a running count of days with spend (gaps and islands). Each
    channel's window partition has one row per day.
    """
    vendor_days_df = (
        normalize_spend(raw_spend)
        .selectExpr(
            "channel AS channel_name", "spend_date AS date_day", "true AS has_row"
        )
        .distinct()
    )
    channel_window = Window.partitionBy("channel_name")
    daily_df = (
        report.join(vendor_days_df, ["channel_name", "date_day"], "left")
        .withColumn("is_billed", F.count("has_row").over(channel_window) > 0)
        .withColumn("gap", F.count("spend").over(channel_window.orderBy("date_day")))
    )
    return (
        daily_df.where("is_billed AND spend IS NULL")
        .groupBy("channel_name", "gap")
        .agg(
            F.min("date_day").alias("gap_start"),
            F.max("date_day").alias("gap_end"),
            F.count("*").alias("gap_days"),
            F.count_if(F.isnull("has_row")).alias("days_without_rows"),
            *sum_columns(["sessions", "purchase_revenue_usd"]),
        )
        .drop("gap")
    )
