"""Rule-based attribution: allocate each conversion's revenue across the touches in its journey.

Every function scans `sessions` more than once, so pass a materialized table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.aggregates import sum_columns
from touchledger.functions.credit import RULES, CreditRule, shares_by_model
from touchledger.functions.dates import DAY_MICROS, count_whole_periods
from touchledger.functions.keys import credit_key
from touchledger.operators.journeys import (
    build_touch_struct,
    is_conversion,
    is_touch,
    build_journey_channel_mix,
    build_journey_timeline,
    build_journey_touches,
    count_touches_by_channel,
    with_first_last_touch_flags,
)
from touchledger.operators.skew import Timeline, highest, lowest, total
from touchledger.vocabulary import DIRECT

# Decay weights are relative to the start of an era, a time bucket of this many half-lives, to
# avoid overflowing a double. A touch more than one era old has a weight below 2^-256.
ERA_HALF_LIVES = 256


def attribution_credit(
    sessions: DataFrame, rules: Sequence[CreditRule] = RULES
) -> DataFrame:
    """Return one row per conversion, attribution model and credited touch."""
    touches_df = build_journey_touches(sessions).selectExpr(
        "*",
        "1 AS touches",
        "touch_position = 1 AS opens",
        "touch_position = touch_count AS closes",
    )
    return _assign_credit(touches_df, rules).select(
        credit_key().alias("credit_key"),
        "conversion_session_key",
        "touch_session_key",
        "user_pseudo_id",
        "touch_date",
        "channel",
        "touch_position",
        "touch_count",
        "attribution_model",
        "credit",
        F.expr("credit * conversion_revenue_usd").alias("attributed_revenue_usd"),
    )


def channel_credit(
    sessions: DataFrame, rules: Sequence[CreditRule] = RULES
) -> DataFrame:
    """Return one row per conversion, attribution model and credited channel.

    Join the result on `session_key` to allocate any per-conversion metric across channels.
    """
    return _assign_credit(build_journey_channel_mix(sessions), rules).select(
        "session_key",
        "user_pseudo_id",
        "purchase_revenue_usd",
        "channel",
        "attribution_model",
        "credit",
    )


def _assign_credit(touch_groups: DataFrame, rules: Sequence[CreditRule]) -> DataFrame:
    return touch_groups.select("*", shares_by_model(rules)).where("credit > 0")


def _posting(
    touch_column: str, touch_count: Column, amounts: dict[str, Column]
) -> Column:
    return F.struct(
        F.col(f"{touch_column}.channel").alias("channel"),
        F.col(f"{touch_column}.session_date").alias("touch_date"),
        touch_count.cast("bigint").alias("touches"),
        *[amount.alias(name) for name, amount in amounts.items()],
    )


def bonus_postings(rules: Sequence[CreditRule] = RULES) -> Column:
    """Build the array of first- and last-touch bonus postings for a conversion row."""
    revenue = F.col("purchase_revenue_usd")
    zero = F.lit(0)
    return F.array(
        _posting(
            "first_touch",
            zero,
            {r.revenue_column: revenue * r.first_bonus() for r in rules},
        ),
        _posting(
            "last_touch",
            zero,
            {r.revenue_column: revenue * r.last_bonus() for r in rules},
        ),
    )


def base_revenue(rules: Sequence[CreditRule] = RULES) -> dict[str, Column]:
    """Return a conversion row's base revenue per touch, keyed by revenue column."""
    revenue = F.when(is_conversion(), F.col("purchase_revenue_usd"))
    return {rule.revenue_column: revenue * rule.base() for rule in rules}


def revenue_postings(
    timeline: Timeline, rules: Sequence[CreditRule] = RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return attributed revenue as (channel, touch_date) postings for the caller to sum.

    Each touch emits the base revenue of all later conversions, computed with one reverse running
    sum, and counts them in `touches`. Each conversion emits its first- and last-touch bonuses.
    This yields at most three postings per session, regardless of journey length.
    """
    revenue_sums = {name: total(amount) for name, amount in base_revenue(rules).items()}
    base_posting = _posting(
        "last_touch", F.col("journeys"), {name: F.col(name) for name in revenue_sums}
    )
    postings = F.when(is_touch(), F.array(base_posting)).otherwise(
        bonus_postings(rules)
    )
    return (
        timeline.running(**revenue_sums, backward=True)
        .rows()
        .select(*keep, F.inline(postings))
    )


def revenue_by_channel(
    sessions: DataFrame, rules: Sequence[CreditRule] = RULES
) -> DataFrame:
    """Sum attributed revenue for each channel in any journey, with one column per model."""
    postings_df = revenue_postings(build_journey_timeline(sessions), rules)
    return postings_df.groupBy("channel").agg(
        *sum_columns(rule.revenue_column for rule in rules)
    )


def lookback_attribution(
    sessions: DataFrame,
    lookbacks: Sequence[int] = (1, 7, 30),
    rules: Sequence[CreditRule] = RULES,
) -> DataFrame:
    """Attribute revenue to channels for each lookback window (in days, boundary inclusive).

    A channel's touch count in a window is its cumulative count at the conversion minus its
    cumulative count at the window start. The rules are then applied to the truncated journey.
    """
    lookbacks = sorted(set(lookbacks))
    if not lookbacks or lookbacks[0] < 0:
        raise ValueError("Give at least one lookback, and none that is negative.")
    timeline = build_journey_timeline(sessions, lookbacks=lookbacks)
    counts_df = count_touches_by_channel(
        timeline.running(next_touch=lowest(build_touch_struct()), backward=True)
    )
    is_window_end = is_conversion()
    boundaries_df = counts_df.select(
        "session_key",
        "purchase_revenue_usd",
        F.explode(
            F.when(is_window_end, F.lit(lookbacks)).otherwise(F.array("lookback_days"))
        ).alias("lookback_days"),
        "channel",
        (F.when(is_window_end, 1).otherwise(-1) * F.col("touches")).alias("touches"),
        F.when(~is_window_end, F.struct("next_touch.channel")).alias("first_touch"),
        F.when(is_window_end, F.struct("last_touch.channel")).alias("last_touch"),
    )
    journey_window = Window.partitionBy("session_key", "lookback_days")
    journey_columns = {
        "touch_count": F.sum("touches").over(journey_window),
        "first_touch": F.max("first_touch").over(journey_window),
        "last_touch": F.max("last_touch").over(journey_window),
    }
    flagged_df = with_first_last_touch_flags(
        boundaries_df.withColumns(journey_columns)
    ).drop("first_touch", "last_touch")
    in_window_df = (
        flagged_df.groupBy(*[name for name in flagged_df.columns if name != "touches"])
        .agg(*sum_columns(["touches"]))
        .where("touches > 0")
    )
    revenue = F.col("purchase_revenue_usd")
    return in_window_df.groupBy("lookback_days", "channel").agg(
        *sum_columns(["touches"]),
        *[F.sum(revenue * rule.share()).alias(rule.revenue_column) for rule in rules],
    )


def last_non_direct_attribution(sessions: DataFrame) -> DataFrame:
    """Attribute each conversion to its latest touch with a non-null channel other than Direct.

    A journey without such a touch falls back to its last touch.
    """
    candidate = F.struct(
        F.coalesce(F.col("channel") != DIRECT, F.lit(False)).alias("is_marketing"),
        F.col("touch_count").alias("touch_position"),
        F.col("session_key").alias("touch_session_key"),
        F.col("session_date").alias("touch_date"),
        "channel",
    )
    timeline_df = (
        build_journey_timeline(sessions)
        .running(best=highest(F.when(is_touch(), candidate)))
        .rows()
    )
    return timeline_df.where(is_conversion()).selectExpr(
        "session_key AS conversion_session_key",
        "best.touch_session_key",
        "best.touch_date",
        "best.channel",
        "best.touch_position",
        "touch_count",
        "NOT best.is_marketing AS is_fallback",
        "purchase_revenue_usd AS attributed_revenue_usd",
    )


def time_decay_attribution(sessions: DataFrame, half_life_days: float = 7) -> DataFrame:
    """Attribute conversions and revenue by channel and touch date using exponential time decay.

    The conversion time cancels out of a touch's share, which is 2^t divided by the journey's sum
    of 2^t, with t in half-lives. A forward running sum gives each conversion its denominator, and
    a reverse running sum gives each touch its credit and revenue per unit of weight.
    """
    half_life_micros = int(half_life_days * DAY_MICROS)
    if half_life_micros <= 0:
        raise ValueError("The half-life must be positive.")
    era_micros = ERA_HALF_LIVES * half_life_micros
    current_era = count_whole_periods(F.col("instant"), era_micros)
    spans_next_era = is_touch() & (F.col("last_era") > current_era)
    credit_per_weight = F.when(is_conversion(), 1 / F.col("journey_weight"))
    timeline_df = (
        build_journey_timeline(sessions)
        .running(last_era=highest(current_era), backward=True)
        .with_columns(
            era=F.explode(
                F.sequence(current_era, current_era + spans_next_era.cast("int"))
            )
        )
        .with_columns(
            weight=F.expr(
                f"pow(2, (instant - era * {era_micros}) / {half_life_micros})"
            )
        )
        .running(
            journey_weight=total(F.when(is_touch(), F.col("weight"))), within=["era"]
        )
        .running(
            credit_owed=total(credit_per_weight),
            revenue_owed=total(credit_per_weight * F.col("purchase_revenue_usd")),
            within=["era"],
            backward=True,
        )
        .rows()
    )
    return (
        timeline_df.where(is_touch())
        .groupBy("channel", F.col("session_date").alias("touch_date"))
        .agg(
            F.expr("sum(weight * coalesce(credit_owed, 0))").alias(
                "attributed_conversions"
            ),
            F.expr("sum(weight * coalesce(revenue_owed, 0))").alias(
                "attributed_revenue_usd"
            ),
        )
    )


def attribution_uncertainty(
    sessions: DataFrame, rules: Sequence[CreditRule] = RULES
) -> DataFrame:
    """Return attributed revenue and its user-level bootstrap standard error per channel and model.

    The bootstrap variance of a sum has a closed form, the sum of squared deviations across users,
    so no resampling is needed. Users without credit are counted as zeros.
    """
    user_revenue_df = (
        channel_credit(sessions, rules)
        .groupBy("user_pseudo_id", "channel", "attribution_model")
        .agg(F.expr("sum(credit * purchase_revenue_usd)").alias("revenue"))
    )
    moments_df = user_revenue_df.groupBy("channel", "attribution_model").agg(
        F.sum("revenue").alias("attributed_revenue_usd"),
        F.count("*").alias("credited"),
        F.avg("revenue").alias("mean"),
        F.var_pop("revenue").alias("variance"),
    )
    user_count = sessions.agg(F.count_distinct("user_pseudo_id")).scalar()
    return moments_df.withColumn(
        "zero_share", 1 - F.col("credited") / user_count
    ).selectExpr(
        "channel",
        "attribution_model",
        "attributed_revenue_usd",
        "sqrt(credited * (variance + mean * mean * zero_share)) AS standard_error",
    )
