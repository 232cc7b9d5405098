"""Approximate audience metrics using bounded-size sketches that are merged before the shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.aggregates import sum_columns
from touchledger.functions.dates import duration_seconds
from touchledger.operators.audience import (
    REACH_GROUP,
    explode_reach_groups,
    reach_period_columns,
)
from touchledger.sources.scratch import materialize

# 2^14 buckets: about 8 KB per sketch and a standard error of 0.8%.
HLL_LOG_BUCKETS = 14
# 2^15 hashes: exact up to that many users, and a standard error of 0.6% beyond.
THETA_LOG_ENTRIES = 15
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Each input task emits a sketch. Pre-merge them in this many buckets to avoid a single-task merge.
MERGE_BUCKETS = 512
# Pair channels with bands of about this many names to bound array size as the channel count grows.
CHANNELS_PER_BAND = 256


def _get_merge_bucket() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("lot")


def daily_user_sketches(sessions: DataFrame) -> DataFrame:
    """Return the session count and a HyperLogLog sketch of users per channel and day."""
    return sessions.groupBy("session_date", "channel").agg(
        F.count("*").alias("sessions"),
        F.hll_sketch_agg("user_pseudo_id", HLL_LOG_BUCKETS).alias("user_sketch"),
    )


def approx_users_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to session counts and estimated users per week, month and all time."""
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias(
        "approx_users"
    )
    exploded = explode_reach_groups(
        sketches.select("*", *reach_period_columns("session_date"))
    )
    return exploded.groupBy(*REACH_GROUP).agg(*sum_columns(["sessions"]), approx_users)


def approx_audience_overlap(
    sessions: DataFrame, channels_per_band: int = CHANNELS_PER_BAND
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of channels.

    A single pass builds one Theta sketch per channel, and each output row combines two sketches.
    User-level rows are never shuffled or self-joined.
    """
    sketch = F.theta_sketch_agg("user_pseudo_id", THETA_LOG_ENTRIES).alias("audience")
    union_sketch = F.theta_union_agg("audience", THETA_LOG_ENTRIES)
    bucketed = sessions.where(F.isnotnull("channel")).select(
        "channel", "user_pseudo_id", _get_merge_bucket()
    )
    bucket_sketches = bucketed.groupBy("channel", "lot").agg(sketch)
    audiences = materialize(
        bucket_sketches.groupBy("channel").agg(union_sketch.alias("audience")),
        "audiences",
    )

    last_band = F.lit(audiences.count() // channels_per_band)
    band = F.pmod(F.hash("channel"), last_band + 1).alias("band")
    bands = audiences.groupBy(band).agg(F.collect_list("channel").alias("others"))
    union_size = F.theta_sketch_estimate(union_sketch)
    intersection_size = F.theta_sketch_estimate(F.theta_intersection_agg("audience"))
    return (
        audiences.withColumn("band", F.explode(F.sequence(F.lit(0), last_band)))
        .join(bands.hint("shuffle_hash"), "band")
        .withColumn("other", F.explode("others"))
        .where("other != channel")
        .groupBy(
            F.least("channel", "other").alias("channel_a"),
            F.greatest("channel", "other").alias("channel_b"),
        )
        .agg(
            union_size.alias("approx_either"),
            F.least(intersection_size, union_size).alias("approx_both"),
        )
    )


def approx_session_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-channel percentiles of duration, engagement and converting-session revenue."""
    measures = {
        "duration_seconds": duration_seconds("session_start_ts", "session_end_ts"),
        "engagement_time_msec": F.col("engagement_time_msec"),
        "purchase_revenue_usd": F.when(
            F.col("has_purchase"), F.col("purchase_revenue_usd")
        ),
    }
    values = sessions.select(
        "channel", *[col.cast("double").alias(name) for name, col in measures.items()]
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        values.unpivot("channel", None, "measure", "value")
        .where(F.isnotnull("value"))
        .groupBy("channel", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.lit(list(percentiles)).cast("array<bigint>").alias("percentile"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "approx_value"
            ),
        )
    )
    exploded_percentiles = F.inline(F.arrays_zip("percentile", "approx_value"))
    return summaries.select(
        "channel", "measure", "value_count", exploded_percentiles
    ).select("channel", "measure", "percentile", "value_count", "approx_value")


def approx_heavy_hitters(
    events: DataFrame,
    fields: Sequence[str] = ("user_pseudo_id", "traffic_source", "page_location"),
    min_share: float = 0.002,
) -> DataFrame:
    """Return all values found in at least `min_share` of the rows, and none below half that share.

    A frequent-items sketch with m counters has an error below 2.7 / m of the row count. It is sized
    to keep that under a quarter of `min_share`, and the cutoff is halfway between the two bounds.
    """
    num_counters = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    bucketed = events.select(*fields, _get_merge_bucket()).groupBy("lot")
    bucket_sketches = bucketed.agg(
        F.count("*").alias("all_rows"),
        *[
            F.expr(f"approx_top_k_accumulate({name}, {num_counters}) AS {name}")
            for name in fields
        ],
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        bucket_sketches.unpivot("all_rows", list(fields), "field_name", "sketch")
        .groupBy("field_name")
        .agg(*sum_columns(["all_rows"]), F.expr(top_k_expr).alias("frequent"))
        .select(
            "all_rows",
            "field_name",
            F.inline("frequent").alias("field_value", "approx_rows"),
        )
        .where(F.isnotnull("field_value"))
        .where(F.col("approx_rows") >= 0.75 * min_share * F.col("all_rows"))
        .drop("all_rows")
    )
