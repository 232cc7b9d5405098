"""First-order Markov attribution by removal effect, over converting and non-converting paths."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.aggregates import sum_or_zero, sum_columns
from touchledger.operators.skew import Timeline, highest
from touchledger.relational import union_by_name
from touchledger.sources.scratch import materialize


def markov_attribution(sessions: DataFrame) -> DataFrame:
    """Compute each channel's removal effect on conversion probability and its attributed revenue.

    Each user's materialized `sessions` are split into paths after every purchase. Removing a
    channel reduces the conversion probability by the probability of reaching it times the
    probability of converting from it. Both derive from the chain's fundamental matrix (expected
    visits), so the chain is solved once for all channels.
    """
    transitions = materialize(_count_transitions(sessions), "transitions")
    path_starts = F.when(F.isnull("source"), F.col("visits"))
    states = transitions.groupBy(F.col("target").alias("state")).agg(
        *sum_columns(["visits", "conversions", "revenue"]),
        sum_or_zero(path_starts).alias("paths"),
    )
    transition_probs = transitions.join(
        states.selectExpr("state AS source", "visits AS leaving"), "source"
    )
    transition_probs = transition_probs.selectExpr(
        "source", "target", "visits / leaving AS weight"
    )
    conversion_probs = states.selectExpr(
        "state AS target", "conversions / visits AS converts_next"
    )

    totals = states.agg(
        F.struct(*sum_columns(["paths", "conversions", "revenue"]))
    ).scalar()
    state_stats = states.join(
        _solve_absorbing_chain(transition_probs, conversion_probs), "state"
    ).withColumn("overall", totals)
    # `visits / returns` is the expected number of paths that reach a state. The cap only prevents
    # floating-point error from pushing lost conversions above total conversions.
    lost_conversions = "least(visits / returns * converts, overall.conversions)"
    removal_losses = state_stats.selectExpr(
        "state.channel",
        "overall.conversions / overall.paths AS base_probability",
        f"{lost_conversions} / overall.paths AS lost",
        "overall.revenue",
    )
    removal_losses = materialize(removal_losses, "removal-losses")
    share = F.try_divide("lost", removal_losses.agg(F.sum("lost")).scalar())
    return removal_losses.select(
        "channel",
        "base_probability",
        F.expr("base_probability - lost").alias("probability_without"),
        F.try_divide("lost", "base_probability").alias("removal_effect"),
        (F.col("revenue") * share).alias("attributed_revenue_usd"),
    )


def _count_transitions(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by source and target state. The source is null at the start of a path.

    States are structs so that the null channel is treated as a regular state.
    """
    order_cols = ("session_start_ts", "session_key")
    visit = F.struct(*order_cols, "channel", "has_purchase")
    timeline = Timeline.of(sessions, ["user_pseudo_id"], order_cols)
    source = F.when(~F.col("previous.has_purchase"), F.struct("previous.channel"))
    return (
        timeline.running(previous=highest(visit), inclusive=False)
        .rows()
        .groupBy(source.alias("source"), F.struct("channel").alias("target"))
        .agg(
            F.count("*").alias("visits"),
            F.count_if("has_purchase").alias("conversions"),
            F.sum("purchase_revenue_usd").alias("revenue"),
        )
    )


def _solve_absorbing_chain(
    transition_probs: DataFrame, conversion_probs: DataFrame
) -> DataFrame:
    """Compute each state's expected visits starting from itself and its conversion probability.

    A single sparse table holds the expected visits within n steps (`expected`) and the n-step
    transition probabilities (`after`). Multiplying both by the latter doubles n with one write
    per iteration, until the probability of longer paths is within machine epsilon.
    """
    paths = union_by_name(
        conversion_probs.selectExpr(
            "target AS source", "target", "1D AS expected", "0D AS after"
        ),
        transition_probs.selectExpr(
            "source", "target", "0D AS expected", "weight AS after"
        ),
    )
    residual = 1.0
    while residual > sys.float_info.epsilon:
        paths = paths.groupBy("source", "target").agg(
            *sum_columns(["expected", "after"])
        )
        current_paths = materialize(paths, "paths")
        residual = current_paths.agg(sum_or_zero("after")).first()[0] ** 2
        n_step_probs = current_paths.selectExpr(
            "source AS target", "target AS next", "after AS weight"
        )
        extended_paths = current_paths.join(n_step_probs, "target").selectExpr(
            "source",
            "next AS target",
            "expected * weight AS expected",
            "after * weight AS after",
        )
        paths = union_by_name(
            current_paths.withColumn("after", F.lit(0.0)), extended_paths
        )
    return (
        paths.join(conversion_probs, "target")
        .groupBy(F.col("source").alias("state"))
        .agg(
            F.expr("sum(IF(source = target, expected, 0))").alias("returns"),
            F.expr("sum(expected * converts_next)").alias("converts"),
        )
    )
