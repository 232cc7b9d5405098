"""Audience metrics: reach, cohorts, the purchase funnel, devices and local time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.aggregates import (
    earliest_value,
    session_metrics,
    sum_columns,
)
from touchledger.functions.dates import clock_hour, period_start
from touchledger.operators.sessions import SESSION_ID_COLUMNS, session_rollup
from touchledger.operators.skew import with_group_totals
from touchledger.sources.scratch import materialize
from touchledger.vocabulary import FUNNEL_STEPS

REACH_GROUP = ("grain", "period_start", "all_channels", "channel")


def explode_reach_groups(df: DataFrame) -> DataFrame:
    """Explode each row into `week`, `month` and all-time groups, both by channel and overall."""
    periods = F.expr("stack(3, 'week', week, 'month', month, 'all', NULL)")
    return (
        df.select("*", periods.alias("grain", "period_start"))
        .withColumn("all_channels", F.explode(F.lit([False, True])))
        .withColumn("channel", F.when(~F.col("all_channels"), F.col("channel")))
    )


def reach_period_columns(date_column: str) -> list[Column]:
    """Return the `week` and `month` columns required by `explode_reach_groups`."""
    return [
        period_start(date_column, grain).alias(grain) for grain in ("week", "month")
    ]


def distinct_users_by_period(sessions: DataFrame) -> DataFrame:
    """Count sessions and exact distinct users per week, month and all time, by channel and overall."""
    session_counts_df = sessions.groupBy(
        "user_pseudo_id", "channel", *reach_period_columns("session_date")
    ).agg(F.count("*").alias("sessions"))
    return (
        explode_reach_groups(session_counts_df)
        .groupBy(*REACH_GROUP)
        .agg(
            *sum_columns(["sessions"]),
            F.count_distinct("user_pseudo_id").alias("users"),
        )
    )


def acquisition_cohorts(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by acquisition week and channel.

    Sessions are pre-aggregated by user and week, so window partitions have at most one row per week.
    """
    week = period_start("session_date", "week")
    visit = F.struct("session_start_ts", "session_key", week.alias("week"), "channel")
    user_weeks_df = sessions.groupBy("user_pseudo_id", week.alias("week")).agg(
        F.min(visit).alias("first_visit"), *sum_columns(["purchase_revenue_usd"])
    )
    user_first_visit = F.min("first_visit").over(Window.partitionBy("user_pseudo_id"))
    activity_df = (
        user_weeks_df.withColumn("first_visit", user_first_visit)
        .groupBy(
            F.col("first_visit.week").alias("cohort_week"),
            F.col("first_visit.channel").alias("first_channel"),
            F.expr("datediff(week, first_visit.week) DIV 7").alias("week_offset"),
        )
        .agg(F.count("*").alias("active_users"), *sum_columns(["purchase_revenue_usd"]))
    )
    cohort_window = Window.partitionBy("cohort_week", "first_channel")
    cohort_users = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(
        cohort_window
    )
    return activity_df.withColumn("cohort_users", cohort_users).selectExpr(
        "cohort_week",
        "first_channel",
        "week_offset",
        "cohort_users",
        "active_users",
        "purchase_revenue_usd",
        "active_users / cohort_users AS retention",
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions per channel that contain each funnel step, and that reach it in order.

    A session reaches a step at the earliest matching event at or after it reached the previous step.
    Choosing the earliest event never excludes a later step, so one minimum per step is sufficient.
    """
    step_numbers = range(1, len(FUNNEL_STEPS) + 1)
    step = F.array_position(F.lit(list(FUNNEL_STEPS)), F.col("event_name")).alias(
        "step"
    )
    steps_df = materialize(
        events.select(*SESSION_ID_COLUMNS, "event_timestamp", "channel", step), "steps"
    )
    reached_at = {"reached_1": F.expr("min(IF(step = 1, event_timestamp, NULL))")}
    for number in step_numbers[1:]:
        in_order = f"step = {number} AND event_timestamp >= reached_{number - 1}"
        reached_at[f"reached_{number}"] = F.expr(
            f"min(IF({in_order}, event_timestamp, NULL))"
        )
    sessions_df = (
        with_group_totals(steps_df, SESSION_ID_COLUMNS, reached_at)
        .groupBy(*SESSION_ID_COLUMNS)
        .agg(
            earliest_value(F.col("channel")).alias("channel"),
            *[
                F.expr(f"bool_or(step = {number}) AS has_{number}")
                for number in step_numbers
            ],
            *[F.min(name).alias(name) for name in reached_at],
        )
    )

    def build_step_metrics(number: int, name: str) -> Column:
        previous_step_count = (
            F.count(f"reached_{number - 1}") if number > 1 else F.lit(0)
        )
        return F.struct(
            F.lit(number).cast("bigint").alias("step_number"),
            F.lit(name).alias("event_name"),
            F.count_if(f"has_{number}").alias("sessions_with_event"),
            F.count(f"reached_{number}").alias("sessions_in_order"),
            F.try_divide(F.count(f"reached_{number}"), previous_step_count).alias(
                "step_rate"
            ),
        )

    funnel = F.array(*map(build_step_metrics, step_numbers, FUNNEL_STEPS)).alias(
        "funnel"
    )
    return (
        sessions_df.groupBy("channel").agg(funnel).select("channel", F.inline("funnel"))
    )


def device_performance(events: DataFrame) -> DataFrame:
    """Compute engagement and conversion per device category, operating system and browser."""
    device_columns = ("device_operating_system", "browser")
    sessions_df = session_rollup(
        events, **{name: earliest_value(F.col(name)) for name in device_columns}
    )
    session_count, *purchase_metrics = session_metrics()
    return (
        sessions_df.groupBy("device_category", *device_columns)
        .agg(
            session_count,
            F.count_distinct("user_pseudo_id").alias("users"),
            *purchase_metrics,
            F.avg("engagement_time_msec").alias("mean_engagement_msec"),
        )
        .withColumn("session_conversion_rate", F.expr("purchasing_sessions / sessions"))
    )


def local_hour_performance(events: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Aggregate sessions and purchases by country and the visitor's local hour at session start.

    The hour is null for locations missing from the manually maintained `time_zones` lookup. Spark
    broadcasts the lookup as long as its files are small.
    """
    location = F.expr(
        "IF(country IS NOT NULL AND city IS NOT NULL, struct(country, city), NULL)"
    )
    sessions_df = session_rollup(events, place=earliest_value(location)).select(
        "place.country",
        "place.city",
        "session_start_ts",
        "has_purchase",
        "purchase_revenue_usd",
    )
    local_hour = clock_hour("session_start_ts", F.col("time_zone")).alias("local_hour")
    with_time_zone_df = sessions_df.join(time_zones, ["country", "city"], "left")
    return with_time_zone_df.groupBy("country", local_hour).agg(*session_metrics())
