"""Path analysis: conversion paths, assisted conversions and the lag from touch to purchase.

Every function reads `sessions` more than once; pass a materialized table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.aggregates import sum_columns
from touchledger.functions.dates import DAY_MICROS, count_whole_periods
from touchledger.operators.attribution import base_revenue, bonus_postings
from touchledger.operators.journeys import (
    get_block_index,
    is_conversion,
    is_touch,
    join_prefixes,
    build_journey_channel_mix,
    build_journey_timeline,
)
from touchledger.operators.skew import Timeline, highest, labels, total
from touchledger.relational import union_by_name
from touchledger.sources.scratch import materialize

UNKNOWN_CHANNEL = "(unknown)"
STEP_SEPARATOR = " > "


def conversion_paths(sessions: DataFrame) -> DataFrame:
    """Aggregate conversions by channel path, collapsing consecutive repeats of a channel.

    Paths are never truncated. A user's steps are collected per block, and each path is concatenated
    from the blocks that it covers, so no task holds more than the path it returns.
    """
    step = F.coalesce("channel", F.lit(UNKNOWN_CHANNEL))
    ordered_step = F.when(is_touch(), F.struct("touch_count", "step"))
    markers = (
        build_journey_timeline(sessions)
        .with_columns(step=step)
        .running(previous=highest(ordered_step), inclusive=False)
        .where(is_conversion() | F.expr("step IS DISTINCT FROM previous.step"))
        .running(steps=total(is_touch().cast("bigint")))
        .rows()
        .selectExpr(
            "user_pseudo_id",
            "mark",
            "step",
            "steps",
            "touch_count",
            "purchase_revenue_usd AS revenue_usd",
            f"(instant - first_touch.instant) / {DAY_MICROS} AS days",
        )
    )
    markers = materialize(markers, "path-steps")
    measures = ("conversions", "revenue_usd", "touch_count", "days")
    blocks = (
        markers.where(is_touch())
        .groupBy("user_pseudo_id", get_block_index("steps").alias("block"))
        .agg(
            F.min("steps").alias("first_step"),
            F.sort_array(F.collect_list(F.struct("steps", "step")))["step"].alias(
                "block_steps"
            ),
        )
    )
    prefixes = (
        markers.where(is_conversion())
        .withColumn("conversions", F.lit(1))
        .groupBy("user_pseudo_id", "steps")
        .agg(*sum_columns(measures))
    )
    slice_length = F.expr("int(least(steps - first_step + 1, size(block_steps)))")
    segment = F.array_join(F.slice("block_steps", 1, slice_length), STEP_SEPARATOR)
    segments = join_prefixes(prefixes, "steps", blocks).withColumn("piece", segment)
    sorted_segments = F.sort_array(F.collect_list(F.struct("block", "piece")))["piece"]
    paths = segments.groupBy("user_pseudo_id", "steps").agg(
        F.array_join(sorted_segments, STEP_SEPARATOR).alias("channel_path"),
        *[F.max(name).alias(name) for name in measures],
    )
    return (
        paths.groupBy("channel_path")
        .agg(*sum_columns(measures))
        .selectExpr(
            "channel_path",
            "conversions",
            "revenue_usd",
            "touch_count / conversions AS mean_touches",
            "days / conversions AS mean_days_to_convert",
        )
    )


def assisted_conversions(sessions: DataFrame) -> DataFrame:
    """Aggregate assisted conversions, touches and revenue by assisting and closing channel."""
    return (
        build_journey_channel_mix(sessions)
        .withColumn("assists", F.expr("touches - int(closes)"))
        .where("assists > 0")
        .groupBy(F.col("channel").alias("assist_channel"), "closing_channel")
        .agg(
            F.count("*").alias("conversions"),
            F.sum("assists").alias("assist_touches"),
            F.sum("purchase_revenue_usd").alias("assisted_revenue_usd"),
        )
    )


def attribution_lag(sessions: DataFrame) -> DataFrame:
    """Aggregate touches and attributed revenue by channel and days from touch to purchase.

    Time is split into 24-hour buckets (`stretch`). A touch belongs to every journey that ends in a
    later bucket, so that credit is computed from per-user bucket totals, whose count is bounded by
    the date range. Individual sessions are paired only with the purchase dates in their own bucket.
    """
    base_credit = {"touches": F.when(is_conversion(), 1), **base_revenue()}
    timeline = build_journey_timeline(sessions).with_columns(
        stretch=count_whole_periods(F.col("instant"), DAY_MICROS),
        weight=F.lit(1),
        **base_credit,
    )
    touch_posting = F.struct(
        "channel", F.col("session_date").alias("touch_date"), *base_credit
    )
    same_bucket = _allocate_credit_by_purchase_date(
        timeline, list(base_credit), within=["stretch"]
    ).select(
        "purchase_date",
        F.inline(
            F.when(is_touch(), F.array(touch_posting)).otherwise(bonus_postings())
        ),
    )

    bucket_totals = (
        timeline.rows()
        .groupBy("user_pseudo_id", "stretch", "mark", "session_date", "channel")
        .agg(*sum_columns(["weight", *base_credit]))
        .withColumn("touches_last", is_touch())
    )
    bucket_timeline = Timeline(
        ("user_pseudo_id",), ("stretch", "touches_last"), bucket_totals
    )
    later_buckets = (
        _allocate_credit_by_purchase_date(bucket_timeline, list(base_credit), within=[])
        .where(is_touch())
        .selectExpr(
            "purchase_date", "channel", "session_date AS touch_date", *base_credit
        )
    )
    lag_days = (
        F.datediff("purchase_date", "touch_date").cast("bigint").alias("lag_days")
    )
    return (
        union_by_name(same_bucket, later_buckets)
        .groupBy("channel", lag_days)
        .agg(*sum_columns(base_credit))
    )


def _allocate_credit_by_purchase_date(
    timeline: Timeline, measures: list[str], within: list[str]
) -> DataFrame:
    """Explode each touch into one row per subsequent `purchase_date`, with that date's credit.

    The `measures` columns hold a conversion's credit per touch. A row represents `weight` touches.
    """
    purchase_dates = F.when(is_touch(), F.col("dates_ahead")).otherwise(
        F.array("session_date")
    )
    return (
        timeline.running(
            dates_ahead=labels(F.when(is_conversion(), F.col("session_date"))),
            within=within,
            backward=True,
        )
        .with_columns(purchase_date=F.explode(purchase_dates))
        .running(
            **{name: total(F.col(name)) for name in measures},
            within=[*within, "purchase_date"],
            backward=True,
        )
        .rows()
        .withColumns({name: F.col(name) * F.col("weight") for name in measures})
    )
