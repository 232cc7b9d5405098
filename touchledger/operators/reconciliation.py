"""Reconciliation checks that verify no data was lost, added or changed between two tables.

The sides of a comparison are unioned and aggregated together, so each table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.aggregates import precise_sum
from touchledger.functions.credit import REVENUE_COLUMNS, RULES, revenue_by_model
from touchledger.functions.values import exceeds_tolerance
from touchledger.relational import union_by_name

# Tolerances for conversion credit, fact-to-source totals, and all other monetary comparisons.
CREDIT_TOLERANCE = 0.0001
FACT_TOLERANCE_USD = 0.001
MONEY_TOLERANCE_USD = 0.01


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(precise_sum(column), F.lit(0.0))


def _explode_scopes(is_reported: Column) -> Column:
    """Explode a row into its scopes: 'all', plus 'reported' if it is included in the report."""
    both_scopes = F.lit(["all", "reported"])
    only_all = F.lit(["all"])
    return F.explode(F.when(is_reported, both_scopes).otherwise(only_all)).alias(
        "scope"
    )


def unbalanced_credit(credit: DataFrame) -> DataFrame:
    """Return the conversions and models whose credit does not sum to 1, per scope."""
    group_keys = ("conversion_session_key", "attribution_model")
    totals = credit.groupBy(*group_keys).agg(
        F.sum("credit").alias("all"),
        F.sum(F.when(F.isnotnull("channel"), F.col("credit"))).alias("reported"),
    )
    by_scope = totals.unpivot(
        list(group_keys), ["all", "reported"], "scope", "total_credit"
    )
    is_unbalanced = exceeds_tolerance(F.col("total_credit"), F.lit(1), CREDIT_TOLERANCE)
    return by_scope.where(is_unbalanced).select("scope", *group_keys, "total_credit")


def revenue_conservation(credit_fact: DataFrame, session_fact: DataFrame) -> DataFrame:
    """Check per scope that each model's revenue matches purchase revenue and all models exist."""
    has_channel = F.isnotnull("channel_key").alias("is_reported")
    attributed = credit_fact.groupBy("attribution_model", has_channel).agg(
        precise_sum("attributed_revenue_usd").alias("amount")
    )
    purchase_total = session_fact.where("has_purchase").agg(
        precise_sum("purchase_revenue_usd").alias("amount"),
        F.lit(True).alias("is_reported"),
    )
    unioned = union_by_name(
        attributed.withColumn("is_model", F.lit(True)),
        purchase_total.withColumn("is_model", F.lit(False)),
    )
    totals = (
        unioned.select("*", _explode_scopes(F.col("is_reported")))
        .groupBy("scope", "is_model", "attribution_model")
        .agg(F.sum("amount").alias("amount"))
    )
    # The purchase revenue row exists in every scope, so reuse it for the model count check.
    scope_window = Window.partitionBy("scope")
    is_model = F.col("is_model")
    model_count = F.count("attribution_model").over(scope_window)
    expected_revenue = F.max(F.when(~is_model, F.col("amount"))).over(scope_window)
    check_name = F.when(is_model, F.col("attribution_model")).otherwise(
        f"expected_{len(RULES)}_models"
    )
    comparison = totals.select(
        "scope",
        check_name.alias("check_name"),
        F.when(is_model, F.col("amount")).otherwise(model_count).alias("actual_value"),
        F.when(is_model, expected_revenue)
        .otherwise(len(RULES))
        .alias("expected_value"),
    )
    is_mismatch = exceeds_tolerance(
        F.col("actual_value"), F.col("expected_value"), MONEY_TOLERANCE_USD
    )
    return comparison.withColumn("passed", ~is_mismatch)


def _reconcile_fact_with_source(
    fact: DataFrame, source: DataFrame, total: Column, name: str
) -> DataFrame:
    summaries = [
        df.agg(F.count("*").alias(f"{side}_rows"), total.alias(f"{side}_{name}"))
        for side, df in (("fact", fact), ("source", source))
    ]
    columns = ("fact_rows", "source_rows", f"fact_{name}", f"source_{name}")
    is_mismatch = exceeds_tolerance(
        F.col(f"fact_{name}"), F.col(f"source_{name}"), FACT_TOLERANCE_USD
    )
    comparison = union_by_name(*summaries).agg(
        *[F.max(column).alias(column) for column in columns]
    )
    return comparison.withColumn(
        "passed", F.expr("fact_rows = source_rows") & ~is_mismatch
    )


def spend_fact_agreement(spend_fact: DataFrame, daily_spend: DataFrame) -> DataFrame:
    """Return one row comparing the spend fact's row count and spend with a channel-day source."""
    return _reconcile_fact_with_source(
        spend_fact, daily_spend, _sum_or_zero("spend"), "spend"
    )


def session_fact_agreement(session_fact: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row comparing the session fact's row count and revenue with a session source."""
    revenue = precise_sum("purchase_revenue_usd")
    return _reconcile_fact_with_source(session_fact, sessions, revenue, "revenue")


def last_touch_departures(report: DataFrame) -> DataFrame:
    """Return the channel-days on which last-touch revenue differs from purchase revenue.

    This happens when another session has the same start time as a conversion and sorts after it.
    """
    amounts = (F.col("purchase_revenue_usd"), F.col("last_touch_revenue_usd"))
    mismatches = report.where(exceeds_tolerance(*amounts, MONEY_TOLERANCE_USD))
    return mismatches.select("channel_key", "date_day", *amounts)


def report_row_count(
    report: DataFrame, channels: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row checking that the report's row count equals channels times days."""
    tables = {"channel_count": channels, "day_count": calendar, "actual_rows": report}
    indicators = union_by_name(
        *[df.select(F.lit(1).alias(name)) for name, df in tables.items()]
    )
    return indicators.agg(*[F.count(name).alias(name) for name in tables]).selectExpr(
        "channel_count",
        "day_count",
        "channel_count * day_count AS expected_rows",
        "actual_rows",
        "channel_count * day_count = actual_rows AS passed",
    )


def report_totals(
    report: DataFrame,
    session_fact: DataFrame,
    spend_fact: DataFrame,
    credit_fact: DataFrame,
) -> DataFrame:
    """Return one row per measure comparing the report's total with its source fact table."""
    measures = ("spend", "sessions", "purchase_revenue_usd", *REVENUE_COLUMNS)
    facts = union_by_name(
        spend_fact.select("spend"),
        session_fact.selectExpr("1L AS sessions", "purchase_revenue_usd"),
        credit_fact.agg(*revenue_by_model()),
    )
    totals = [_sum_or_zero(name).alias(name) for name in measures]
    sides = {"report_value": report, "fact_value": facts}
    unpivoted = [
        df.agg(*totals).unpivot([], None, "measure", side) for side, df in sides.items()
    ]
    comparison = (
        union_by_name(*unpivoted)
        .groupBy("measure")
        .agg(*[F.max(side).alias(side) for side in sides])
    )
    is_mismatch = exceeds_tolerance(*map(F.col, sides), MONEY_TOLERANCE_USD)
    return comparison.withColumn("passed", ~is_mismatch)
