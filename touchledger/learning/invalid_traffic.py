"""Detect invalid traffic: user IDs that belong to bots or shared devices."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.aggregates import session_metrics, sum_columns
from touchledger.functions.credit import MODEL_NAMES, REVENUE_COLUMNS
from touchledger.functions.dates import duration_seconds
from touchledger.operators.attribution import revenue_postings
from touchledger.operators.journeys import build_journey_timeline
from touchledger.sources.scratch import materialize

# Anomaly signals. Total session count is excluded because it is also high for loyal customers.
SIGNALS = (
    "longest_session_events",
    "busiest_day_sessions",
    "sessions_per_purchase",
    "events_per_minute",
)

# Lower bound on the log-scale spread, so doubling a near-constant signal scores at most 1.
MIN_SPREAD = math.log(2)


def user_signals(sessions: DataFrame) -> DataFrame:
    """Compute totals and `SIGNALS` for each user.

    Rates are smoothed with a prior of one purchase in ten sessions and one idle minute, so that a
    short history or random variation does not flag a user.
    """
    daily_totals = sessions.groupBy("user_pseudo_id", "session_date").agg(
        *session_metrics(),
        F.sum("event_count").alias("events"),
        F.max("event_count").alias("longest"),
        F.sum(duration_seconds("session_start_ts", "session_end_ts")).alias("seconds"),
    )
    return daily_totals.groupBy("user_pseudo_id").agg(
        *sum_columns(
            ["sessions", "events", "purchasing_sessions", "purchase_revenue_usd"]
        ),
        F.max("longest").alias("longest_session_events"),
        F.max("sessions").alias("busiest_day_sessions"),
        F.expr(
            "(sum(sessions) + 10) / (sum(purchasing_sessions) + 1) AS sessions_per_purchase"
        ),
        F.expr("sum(events - sessions) / (sum(seconds) / 60 + 1) AS events_per_minute"),
    )


def detect_invalid_traffic(sessions: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return each user with an `anomaly_score`, the `reasons` for it and a `verdict`.

    There are no labels, so the baseline is estimated from all users. Each log-transformed signal
    is centred on its median and scaled by the spread from the median to the 95th percentile, both
    of which are robust to outliers. The score is the largest scaled signal, floored at 0. Above
    `threshold`, a user with purchases and a normal event rate is classified as 'shared_device'
    and any other as 'robot'.
    """
    users = materialize(user_signals(sessions), "user-signals")
    quantiles = [
        F.percentile_approx(F.log1p(name), [0.5, 0.95], accuracy=1000)
        for name in SIGNALS
    ]
    baselines = users.agg(*quantiles).first()

    def score_signal(signal: str, baseline: list[float] | None) -> Column:
        median, p95 = baseline or (0.0, 0.0)
        return (F.log1p(signal) - median) / max(p95 - median, MIN_SPREAD)

    scores = dict(zip(SIGNALS, map(score_signal, SIGNALS, baselines)))
    score = F.greatest(F.lit(0.0), *scores.values())
    is_human_buyer = (F.col("purchasing_sessions") > 0) & (
        scores["events_per_minute"] <= threshold
    )
    verdict = F.when(score <= threshold, "regular").when(
        is_human_buyer, "shared_device"
    )
    reasons = [F.when(value > threshold, signal) for signal, value in scores.items()]
    return users.withColumns(
        {
            "anomaly_score": score,
            "is_invalid": score > threshold,
            "verdict": verdict.otherwise("robot"),
            "reasons": F.concat_ws(",", *reasons),
        }
    )


def invalid_traffic_impact(sessions: DataFrame, scored_users: DataFrame) -> DataFrame:
    """Compute the share of attributed revenue from invalid users, per channel and model.

    `scored_users` is the output of `detect_invalid_traffic` for the materialized `sessions`.
    """
    postings = revenue_postings(
        build_journey_timeline(sessions), keep=["user_pseudo_id"]
    )
    user_revenue = postings.groupBy("user_pseudo_id", "channel").agg(
        *sum_columns(REVENUE_COLUMNS)
    )
    return (
        user_revenue.withColumnsRenamed(dict(zip(REVENUE_COLUMNS, MODEL_NAMES)))
        .join(scored_users.select("user_pseudo_id", "is_invalid"), "user_pseudo_id")
        .unpivot(
            ["channel", "is_invalid"], list(MODEL_NAMES), "attribution_model", "revenue"
        )
        .groupBy("channel", "attribution_model")
        .agg(
            F.sum("revenue").alias("attributed_revenue_usd"),
            F.expr("sum(IF(is_invalid, revenue, 0))").alias("invalid_revenue_usd"),
        )
        .withColumn(
            "invalid_share",
            F.try_divide("invalid_revenue_usd", "attributed_revenue_usd"),
        )
    )
