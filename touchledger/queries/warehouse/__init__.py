"""Queries that build the warehouse models, individually or all together.

An individual model is computed directly from the raw tables and published on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators import attribution, cleaning, products, sessions, star
from touchledger.plans import build, catalog, channels, erasure
from touchledger.plans.direct import RawTables
from touchledger.relational import union_by_name
from touchledger.sources.scratch import materialize, scratch_path
from touchledger.sources.tables import Warehouse, publish_view
from touchledger.vocabulary import DEFAULT_CHANNEL_TYPES, ChannelTypes

# The default channel types plus two newly added paid channels.
EXTENDED_CHANNEL_TYPES = {
    **DEFAULT_CHANNEL_TYPES,
    "Audio Ads": "Paid",
    "Print Inserts": "Paid",
}


def clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish flattened, normalized and deduplicated events as the `clean_events` view."""
    return publish_view("clean_events", RawTables(spark, source_dir).events())


def clean_ad_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish normalized and deduplicated campaign spend as the `clean_ad_spend` view."""
    return publish_view("clean_ad_spend", RawTables(spark, source_dir).spend())


def session_rollup(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write one row per session, with its channel, engagement and purchases."""
    df = RawTables(spark, source_dir).sessions()
    return Warehouse(spark, target_dir).store("session_rollup", df)


def channel_daily_spend(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write spend per channel and day, the grain at which it can be joined to sessions."""
    df = star.channel_daily_spend(RawTables(spark, source_dir).spend())
    return Warehouse(spark, target_dir).store("channel_daily_spend", df)


def channel_daily_sessions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write session, user, first-visit and purchase totals per channel and day."""
    sessions_df = RawTables(spark, source_dir).sessions(
        needed_up_to="ga_session_number"
    )
    df = star.channel_daily_sessions(sessions_df)
    return Warehouse(spark, target_dir).store("channel_daily_sessions", df)


def attribution_credit(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write each touchpoint's share of each conversion under the four attribution models."""
    df = attribution.attribution_credit(RawTables(spark, source_dir).stored_visits())
    return Warehouse(spark, target_dir).store("attribution_credit", df)


def dim_channel(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the channel dimension: each session or spend channel, with a stable key and a type."""
    raw = RawTables(spark, source_dir)
    df = star.dim_channel(raw.visits(), raw.spend())
    return Warehouse(spark, target_dir).store("dim_channel", df)


def dim_date(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the date dimension: a contiguous date range covering sessions and spend."""
    raw = RawTables(spark, source_dir)
    # Deduplication always keeps the record with the earliest date, so it can be skipped here.
    sessions_df = sessions.session_rollup(
        cleaning.flatten_events(raw.table("raw_web_events"))
    )
    df = star.dim_date(sessions_df, cleaning.normalize_spend(raw.table("raw_ad_spend")))
    return Warehouse(spark, target_dir).store("dim_date", df)


def fact_sessions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the session fact table, with channel key and duration."""
    df = star.fact_sessions(RawTables(spark, source_dir).sessions())
    return Warehouse(spark, target_dir).store("fact_sessions", df)


def fact_ad_spend(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the spend fact table: one row per channel key and day."""
    df = star.fact_ad_spend(
        star.channel_daily_spend(RawTables(spark, source_dir).spend())
    )
    return Warehouse(spark, target_dir).store("fact_ad_spend", df)


def fact_attribution_credit(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the credit fact table: one row per conversion, model and credited touchpoint."""
    credit = attribution.attribution_credit(
        RawTables(spark, source_dir).stored_visits()
    )
    df = star.fact_attribution_credit(credit)
    return Warehouse(spark, target_dir).store("fact_attribution_credit", df)


def fact_channel_credit(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write credit per conversion and channel. The table does not grow with journey length."""
    credit = attribution.channel_credit(RawTables(spark, source_dir).stored_visits())
    df = star.fact_channel_credit(credit)
    return Warehouse(spark, target_dir).store("fact_channel_credit", df)


def fact_purchase_items(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the item fact table: one row per unit sold, with its session's date and channel."""
    raw = RawTables(spark, source_dir)
    units = materialize(
        products.extract_purchased_units(raw.table("raw_web_events")), "units"
    )
    df = products.fact_purchase_items(units, raw.visits())
    return Warehouse(spark, target_dir).store("fact_purchase_items", df)


def marketing_performance(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the report: spend, sessions and attributed revenue for every channel on every day."""
    df = RawTables(spark, source_dir).report()
    return Warehouse(spark, target_dir).store("marketing_performance", df)


def build_warehouse(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish all twelve models and return the row count and USD total of each."""
    summary = build.build_warehouse(spark, source_dir, target_dir).summary()
    return summary.select("model", "layer", "stored_as", "row_count", "amount_usd")


def gated_build(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build with data quality gates, once on the raw data and once with invalid rows removed.

    A run succeeded if all its models have the status 'passed'.
    """
    root = Warehouse(spark, target_dir).root
    summaries = []
    for run_name, screened in (("raw", False), ("screened", True)):
        run_dir = f"{root}/{run_name}"
        result = build.build_warehouse(
            spark, source_dir, run_dir, gated=True, screened=screened
        )
        summaries.append(result.summary().withColumn("run_name", F.lit(run_name)))
    return union_by_name(*summaries).select(
        "run_name", "model", "status", "row_count", "failed_checks"
    )


def publish_catalog(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    source_database: str = "touchledger_raw",
    target_database: str = "touchledger",
) -> DataFrame:
    """Register raw tables in one database, publish models in another, and profile model columns.

    The target database is created in `target_dir` if it does not exist.
    """
    catalog.create_database(spark, source_database, scratch_path(spark, "database"))
    catalog.create_database(spark, target_database, Warehouse(spark, target_dir).root)
    catalog.register_sources(spark, source_dir, source_database)
    catalog.publish(spark, source_database, target_database)
    return catalog.profile_published_columns(spark, target_database)


def remap_channels(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    mapping: ChannelTypes = EXTENDED_CHANNEL_TYPES,
) -> DataFrame:
    """Reclassify channels in the stored dimension and report, and summarize the changes.

    Both tables are built first unless they already exist in `target_dir`.
    """
    warehouse = Warehouse(spark, target_dir)
    if not all(
        warehouse.table(name).is_complete() for name in channels.CHANNEL_TYPE_MODELS
    ):
        build.build_warehouse(
            spark, source_dir, warehouse.root, select=channels.CHANNEL_TYPE_MODELS
        )
    before = materialize(warehouse.table("dim_channel").read(), "channels")
    return channels.summarize_remapping(
        before, *channels.apply_channel_types(warehouse, mapping)
    )


def erase_deleted_customers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build a warehouse, erase deleted customers, and return table totals before and after."""
    warehouse = Warehouse(spark, target_dir)

    def summarize_tables(result: build.BuildResult, phase: str) -> DataFrame:
        source_counts = [
            warehouse.table(name)
            .read()
            .selectExpr(f"'{name}' AS model", "count(*) AS row_count")
            for name in erasure.COPIED_SOURCES
        ]
        return union_by_name(result.summary(), *source_counts).selectExpr(
            "model AS table_name",
            f"row_count AS rows_{phase}",
            f"amount_usd AS amount_{phase}_usd",
        )

    copied_sources = erasure.copy_sources(spark, source_dir, warehouse.root)
    initial_build = build.build_warehouse(
        spark, source_dir, warehouse.root, given=copied_sources
    )
    before = materialize(summarize_tables(initial_build, "before"), "contents")
    after = summarize_tables(
        erasure.erase_deleted_customers(spark, source_dir, warehouse.root), "after"
    )
    return before.join(after, "table_name").select(
        "table_name",
        "rows_before",
        "rows_after",
        "amount_before_usd",
        "amount_after_usd",
    )
