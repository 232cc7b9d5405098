"""Tests for the staging models and the session rollup."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, index_by_key, physical_plan, to_records
from tests.shop import event, make_df, make_edge_case_shop, param, spend
from touchledger.functions.dates import calendar_parts, try_parse_compact_date
from touchledger.operators.cleaning import clean_ad_spend, clean_events, flatten_events
from touchledger.operators.journeys import JOURNEY_COLUMNS
from touchledger.operators.sessions import session_events, session_rollup
from touchledger.operators.star import fact_sessions


def build_session_rollup(spark, *events):
    return session_rollup(clean_events(make_df(spark, events)))


def test_event_param_uses_typed_field_of_first_matching_entry(spark):
    cases = {
        "null": None,
        "empty": [],
        "wrong slot": [param("value", 5)],
        "repeated": [None, param(None, 1.0), param("value", 2.0), param("value", 3.0)],
        "first is empty": [param("value", None), param("value", 3.0)],
    }
    raw = [
        event(case, 1, "07-03 10:00", event_params=entries)
        for case, entries in cases.items()
    ]
    cleaned = clean_events(make_df(spark, raw)).select(
        "user_pseudo_id", "event_value_usd"
    )
    assert dict(cleaned.collect()) == dict.fromkeys(cases) | {"repeated": 2.0}


def test_normalizes_labels_without_trimming_or_currency_conversion(spark):
    fields = {
        "geo": {"country": "SÃO bel-mar"},
        "params": {"currency": "MYR", "value": 9.5},
    }
    raw = [
        event(user, 1, "07-03 10:00", channel="email", **fields) for user in ("", " ")
    ]
    cleaned = index_by_key(clean_events(make_df(spark, raw)), "user_pseudo_id")
    assert set(cleaned) == {None, " "}
    actual = [
        cleaned[None][name]
        for name in ("country", "channel", "currency", "event_value_usd")
    ]
    assert actual == ["São Bel-mar", "email", "USD", 9.5]


def test_clean_events_ignores_input_order_and_duplicates(spark):
    raw = make_edge_case_shop(1)["raw_web_events"]
    shuffled = make_df(spark, raw[::-1] * 2).repartition(7)
    assert_same_rows(clean_events(shuffled), clean_events(make_df(spark, raw)))


def test_deduplicates_before_shuffle(spark):
    plan = physical_plan(
        clean_events(make_df(spark, make_edge_case_shop()["raw_web_events"]))
    )
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_skewed_session_is_distributed_without_sampling_or_extra_scans(spark, tmp_path):
    template = make_df(spark, [event("robot", 1, "07-03 10:00")]).drop(
        "event_timestamp"
    )
    timestamps = F.explode(F.sequence(F.lit(1), F.lit(120_000)).cast("array<bigint>"))
    template.withColumn("event_timestamp", timestamps).write.parquet(
        f"{tmp_path}/events"
    )
    events = session_events(spark.read.parquet(f"{tmp_path}/events"))
    assert session_rollup(events).select("event_count").collect() == [(120_000,)]

    plan = physical_plan(session_rollup(events))
    *_, session_exchange, event_exchange = plan.split("Exchange")
    assert plan.count("FileScan") == 1 and "Sample" not in plan
    assert (
        "event_timestamp" in event_exchange.splitlines()[0]
        and "partial_count" in session_exchange
    )


def test_reading_integer_param_prunes_string_field(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_web_events.parquet")
    read_schema = physical_plan(flatten_events(raw).select("ga_session_id")).split(
        "ReadSchema"
    )[1]
    assert "int_value" in read_schema and "string_value" not in read_schema


def test_column_pruned_shuffle_preserves_journey_columns(spark):
    raw = make_df(spark, make_edge_case_shop(2)["raw_web_events"])
    pruned, full = (
        session_rollup(clean_events(raw, last_column))
        for last_column in ("channel", None)
    )
    assert_same_rows(pruned.select(*JOURNEY_COLUMNS), full.select(*JOURNEY_COLUMNS))


def test_ad_spend_accepts_numeric_dates_and_prefers_non_null_cost(spark):
    spend_rows = [
        spend("20260703", "SOCIAL", "k", cost) for cost in (None, 5.0, -1.0, 6.0)
    ]
    raw = make_df(spark, spend_rows, "raw_ad_spend").withColumn(
        "event_date", F.lit(20260703)
    )
    assert clean_ad_spend(raw).collect() == [
        (date(2026, 7, 3), "Social", "k", 100, 10, 5.0)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_spend_date_fails_job(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    raw = make_df(session, [spend("20261340", "Social", "k", 1.0)], "raw_ad_spend")
    with pytest.raises(PySparkException, match="Not a YYYYMMDD date: 20261340"):
        clean_ad_spend(raw).collect()


def test_parses_only_valid_yyyymmdd_dates(spark):
    invalid = [
        "20250229",
        "2025011",
        "202501011",
        "2025-1-1",
        " 2025011",
        "00000101",
        "",
        None,
    ]
    df = make_df(
        spark, [{"text": text} for text in [*invalid, "20240229"]], "text STRING"
    )
    parsed = dict(df.selectExpr("text", try_parse_compact_date("text")).collect())
    assert parsed == dict.fromkeys(invalid) | {"20240229": date(2024, 2, 29)}


def test_week_can_start_in_previous_year(spark):
    df = make_df(spark, [{"day": date(2027, 1, 1)}], "day DATE").withColumns(
        calendar_parts("day")
    )
    assert df.first()[1:] == (
        2027,
        1,
        "January",
        5,
        "Friday",
        date(2026, 12, 28),
        False,
    )


def test_session_attributes_use_earliest_non_null_value(spark):
    sessions = build_session_rollup(
        spark,
        event("u", 1, "07-03 10:00", channel=None, geo={"country": "Sundara"}),
        event("u", 1, "07-03 10:01", "add_to_cart", "Social"),
        event("u", 1, "07-03 10:01", "view_item", "Email"),
        event("u", 1, "07-03 10:02", channel="Direct"),
    )
    assert sessions.select("channel", "country", "device_category").collect() == [
        ("Email", "Sundara", None)
    ]


def test_sums_purchases_with_same_transaction_id(spark):
    sessions = build_session_rollup(
        spark,
        event("u", 1, "07-03 10:00", "purchase", revenue=5.0),
        event("u", 1, "07-03 10:01", "purchase", revenue=7.0),
        event("u", 2, "07-03 11:00", "purchase"),
        event("u", 3, "07-03 12:00", "Purchase", revenue=9.0),
    )
    outcomes = sessions.select(
        "has_purchase", "transaction_count", "purchase_revenue_usd"
    )
    assert sorted(outcomes.collect()) == [
        (False, 0, 0.0),
        (True, 1, 0.0),
        (True, 1, 12.0),
    ]


def test_session_duration_truncates_elapsed_time_to_whole_seconds(spark):
    events = [event("u", 1, f"07-03 10:00:{second}") for second in ("00.9", "02.1")]
    assert (
        to_records(fact_sessions(build_session_rollup(spark, *events)))[0][
            "session_duration_seconds"
        ]
        == 1
    )
