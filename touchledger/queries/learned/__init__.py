"""Machine learning queries for attribution, scoring and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.learning import (
    channel_effects,
    invalid_traffic,
    markov,
    propensity,
    reviewed_traffic,
    segments,
    spend_response,
)
from touchledger.operators.journeys import JOURNEY_COLUMNS
from touchledger.operators.sessions import session_events
from touchledger.plans.direct import RawTables
from touchledger.relational import union_by_name
from touchledger.sources.scratch import materialize


def shapley_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute the user conversion rate to channels by their Shapley values."""
    return channel_effects.shapley_attribution(RawTables(spark, source_dir).visits())


def data_driven_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate channel effects on conversion by logistic regression on buyers and non-buyers."""
    return channel_effects.data_driven_attribution(
        RawTables(spark, source_dir).visits()
    )


def markov_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute revenue by each channel's removal effect in a Markov chain of journeys."""
    return markov.markov_attribution(RawTables(spark, source_dir).stored_visits())


def conversion_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict purchase probability for sessions in the last two weeks, training on earlier ones."""
    sessions = RawTables(spark, source_dir).sessions(needed_up_to="ga_session_number")
    materialized_df = materialize(
        sessions.select(*propensity.SESSION_COLUMNS), "sessions"
    )
    return propensity.conversion_propensity(materialized_df)


def visitor_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each user to one of five behavioural segments."""
    sessions = RawTables(spark, source_dir).sessions(needed_up_to="event_date")
    return segments.visitor_segments(sessions)


def detect_invalid_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each user id and label it as a regular user, shared device or bot."""
    sessions = RawTables(spark, source_dir).sessions(needed_up_to="event_date")
    return invalid_traffic.detect_invalid_traffic(sessions)


def classify_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify user ids in both exports as person, shared device or bot, training on reviews."""
    raw = RawTables(spark, source_dir)
    events = session_events(
        union_by_name(raw.table("raw_web_events"), raw.table("unfiltered_web_events"))
    )
    return reviewed_traffic.classify_traffic(events, raw.table("traffic_reviews"))


def invalid_traffic_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each channel's attributed revenue from bots and shared devices."""
    sessions = RawTables(spark, source_dir).sessions(needed_up_to="channel")
    projected_df = sessions.select(*JOURNEY_COLUMNS, "session_end_ts", "event_count")
    materialized_df = materialize(projected_df, "sessions")
    predictions_df = invalid_traffic.detect_invalid_traffic(materialized_df)
    return invalid_traffic.invalid_traffic_impact(materialized_df, predictions_df)


def media_mix_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate revenue per dollar of ad spend using only daily spend and revenue."""
    return spend_response.media_mix_model(RawTables(spark, source_dir).sales_report())


def recommend_budget_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate the next 30 days' budget across paid channels, assuming diminishing returns."""
    report = materialize(RawTables(spark, source_dir).report(), "report")
    return spend_response.recommend_budget_split(report)
