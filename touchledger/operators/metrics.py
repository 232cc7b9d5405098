"""Central definitions of the marketing metrics computed over the reporting table.

Ratio metrics divide one sum by another, so they are correct at any grain. A ratio is null if either
sum is null or the denominator is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.credit import RULES
from touchledger.functions.dates import GRAINS, period_start
from touchledger.operators.skew import skew_aware_join
from touchledger.sources.scratch import materialize

# Metric name -> report column to sum.
SUM_METRICS = {
    "total_spend": "spend",
    "total_impressions": "impressions",
    "total_clicks": "clicks",
    "total_sessions": "sessions",
    "total_purchasing_sessions": "purchasing_sessions",
    "total_purchase_revenue": "purchase_revenue_usd",
    **{f"{rule.name}_revenue": rule.revenue_column for rule in RULES},
}

# Metric name -> (numerator, denominator).
RATIO_METRICS = {
    **{f"roas_{rule.name}": (f"{rule.name}_revenue", "total_spend") for rule in RULES},
    "cost_per_click": ("total_spend", "total_clicks"),
    "click_through_rate": ("total_clicks", "total_impressions"),
    "session_conversion_rate": ("total_purchasing_sessions", "total_sessions"),
    "cost_per_purchase": ("total_spend", "total_purchasing_sessions"),
}

METRICS = (*SUM_METRICS, *RATIO_METRICS)

# Metric name -> whether revenue is counted on the purchase date or each credited touch's date.
REVENUE_DATE_BASIS = {
    "total_purchase_revenue": "purchase",
    **{
        name: "touch"
        for rule in RULES
        for name in (f"{rule.name}_revenue", f"roas_{rule.name}")
    },
}

_ATTRIBUTION_DESCRIPTIONS = {
    "first_touch": "when the first session of a journey gets all credit",
    "last_touch": "when the last session of a journey gets all credit",
    "linear": "when all sessions of a journey share the credit evenly",
    "position_based": "when each end of a journey gets 40% of the credit and its middle 20%",
}
METRIC_DESCRIPTIONS = {
    "total_spend": "Advertising cost in dollars, without missing and negative amounts.",
    "total_impressions": "How often vendors showed an ad.",
    "total_clicks": "How often an ad was clicked, as vendors report it.",
    "total_sessions": "Visits of identified users, on the day they began.",
    "total_purchasing_sessions": "Visits with at least one purchase, on the day they began.",
    "total_purchase_revenue": "Revenue of purchases, counted on the day of the purchasing session.",
    **{
        f"{model}_revenue": f"Revenue {description}, counted on the day of the touch."
        for model, description in _ATTRIBUTION_DESCRIPTIONS.items()
    },
    **{
        f"roas_{model}": f"Revenue per dollar spent {description}, counted on the day of the touch."
        for model, description in _ATTRIBUTION_DESCRIPTIONS.items()
    },
    "cost_per_click": "Dollars spent for each click.",
    "click_through_rate": "The share of ad impressions that were clicked.",
    "session_conversion_rate": "The share of visits that had a purchase.",
    "cost_per_purchase": "Dollars spent for each visit that had a purchase.",
}

DIMENSIONS = (
    "channel_key",
    "channel_name",
    "channel_type",
    "month_name",
    "day_of_week_name",
)

# Grouping name -> report column, or time grain to truncate `date_day` to.
GROUPINGS = {
    **{name: name for name in DIMENSIONS},
    "channel": "channel_key",
    "date_day": "day",
    "metric_time": "day",
    **{
        f"{prefix}{grain}": grain
        for prefix in ("", "date_day__", "metric_time__")
        for grain in GRAINS
    },
}
REPORT_PREFIX = "marketing_performance__"


def metric(name: str, total: Callable[[str], Column] = F.sum) -> Column:
    """Build the expression for a metric, applying `total` to each of its source columns."""
    if name in SUM_METRICS:
        return total(SUM_METRICS[name]).alias(name)
    if name in RATIO_METRICS:
        numerator, denominator = (
            total(SUM_METRICS[operand]) for operand in RATIO_METRICS[name]
        )
        return F.try_divide(numerator, denominator).alias(name)
    raise ValueError(f"Unknown metric {name!r}. Choose from: {', '.join(METRICS)}")


def _resolve_grouping_column(name: str) -> Column:
    if name not in GROUPINGS:
        raise ValueError(
            f"Unknown grouping {name!r}. Choose from: {', '.join(GROUPINGS)}"
        )
    resolved = GROUPINGS[name]
    return (
        period_start("date_day", resolved) if resolved in GRAINS else F.col(resolved)
    ).alias(name)


def resolve_request(
    metrics: Sequence[str], group_by: Sequence[str]
) -> tuple[list[Column], list[Column]]:
    """Return the aggregates and grouping columns of a request. Unknown names raise `ValueError`."""
    if not metrics:
        raise ValueError("Name at least one metric.")
    groupings = dict.fromkeys(name.removeprefix(REPORT_PREFIX) for name in group_by)
    return [*map(metric, dict.fromkeys(metrics))], [
        *map(_resolve_grouping_column, groupings)
    ]


def query_metrics(
    report: DataFrame, metrics: Sequence[str] = METRICS, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `metrics`, optionally grouped by any `GROUPINGS`. Unknown names raise `ValueError`.

    A grouping may have the prefix `marketing_performance__`, which is stripped in the output. To
    restrict the result to specific dates or channels, filter `report` first.
    """
    aggregates, groupings = resolve_request(metrics, group_by)
    return report.groupBy(*groupings).agg(*aggregates)


def describe_metrics(report: DataFrame) -> DataFrame:
    """Return each metric's definition, description, and non-null row count and date range."""

    def build_metadata_struct(name: str) -> Column:
        numerator, denominator = RATIO_METRICS.get(name, (None, None))
        metadata = {
            "metric_name": name,
            "metric_type": "simple" if name in SUM_METRICS else "ratio",
            "source_column": SUM_METRICS.get(name),
            "numerator": numerator,
            "denominator": denominator,
            "revenue_day": REVENUE_DATE_BASIS.get(name),
            "description": METRIC_DESCRIPTIONS[name],
        }
        is_defined = metric(name, total=F.col).isNotNull()
        day = F.when(is_defined, F.col("date_day"))
        return F.struct(
            *(
                F.lit(value).cast("string").alias(field)
                for field, value in metadata.items()
            ),
            F.count_if(is_defined).alias("defined_rows"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )

    return report.agg(
        F.array(*map(build_metadata_struct, METRICS)).alias("all")
    ).select(F.inline("all"))


def metrics_by_dimension(report: DataFrame) -> DataFrame:
    """Compute all metrics for each dimension separately, in one pass."""
    group_columns = ("dimension_name", "dimension_value")
    unpivoted = report.unpivot(
        list(SUM_METRICS.values()), list(DIMENSIONS), *group_columns
    )
    return unpivoted.groupBy(*group_columns).agg(*map(metric, METRICS))


def metrics_by_time(report: DataFrame) -> DataFrame:
    """Compute all metrics at every time grain, for each channel type and for 'All', in one pass."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("date_day", grain).alias("metric_time"),
        )
        for grain in GRAINS
    ]
    return (
        report.select("*", F.inline(F.array(*periods)))
        .withColumn("channel_type", F.explode(F.array("channel_type", F.lit("All"))))
        .groupBy("grain", "metric_time", "channel_type")
        .agg(*map(metric, METRICS))
    )


def campaign_metrics(spend: DataFrame) -> DataFrame:
    """Compute each campaign's cost metrics and share of channel spend from the cleaned `spend`."""
    cost_metrics = (
        "total_spend",
        "total_impressions",
        "total_clicks",
        "cost_per_click",
        "click_through_rate",
    )
    campaigns = spend.groupBy("channel", "campaign").agg(
        F.count("*").alias("reported_days"),
        F.count_if(F.isnull("spend")).alias("days_without_spend"),
        *map(metric, cost_metrics),
    )
    campaigns = materialize(campaigns, "campaigns")
    channels = campaigns.groupBy("channel").agg(
        F.sum("total_spend").alias("channel_spend")
    )
    return skew_aware_join(campaigns, channels, ["channel"]).select(
        *campaigns.columns,
        F.try_divide("total_spend", "channel_spend").alias("spend_share"),
    )
