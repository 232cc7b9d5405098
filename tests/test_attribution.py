"""Tests for attribution credit rules and journeys against known results."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, index_by_key, physical_plan, to_records
from tests.shop import SESSIONS_SCHEMA, make_df, to_utc_datetime, visit
from touchledger.functions.credit import CreditRule, revenue_by_model
from touchledger.operators import attribution, identity, paths
from touchledger.vocabulary import CHANNELS


def make_long_history(length, is_conversion):
    start = to_utc_datetime("07-01 00:00")
    return [
        visit(
            "u",
            n,
            start + timedelta(minutes=n),
            CHANNELS[n % 5],
            10.0 if is_conversion(n) else None,
        )
        for n in range(length)
    ]


def test_position_based_credit_for_short_journeys(spark):
    credit = attribution.attribution_credit(
        make_df(spark, make_long_history(4, lambda n: True), SESSIONS_SCHEMA)
    )
    rows = to_records(credit.orderBy("touch_count", "touch_position"))
    shares = [
        row["credit"] for row in rows if row["attribution_model"] == "position_based"
    ]
    assert shares == [1.0, 0.5, 0.5, 0.4, 0.2, 0.4, 0.4, 0.1, 0.1, 0.4]
    assert len(rows) == sum(2 * length + 2 for length in (1, 2, 3, 4))


def test_last_touch_breaks_timestamp_ties_by_session_key(spark):
    sessions = [
        visit("u", 10, "07-03 10:00", "Email", 8.0),
        visit("u", 9, "07-03 10:00", "Social"),
    ]
    revenue = attribution.revenue_by_channel(make_df(spark, sessions, SESSIONS_SCHEMA))
    assert sorted(revenue.collect()) == [("Email", 8, 0, 4, 4), ("Social", 0, 8, 4, 4)]


def test_journeys_are_preserved_across_block_boundaries(splitting_spark):
    # Convert at the last position of a block, the first of the next, and inside a third.
    conversion_positions = (4096, 4097, 8199)
    history = make_long_history(
        conversion_positions[-1] + 5, lambda n: n + 1 in conversion_positions
    )
    sessions = make_df(splitting_spark, history, SESSIONS_SCHEMA)

    credit = attribution.attribution_credit(sessions)
    assert credit.count() == sum(2 * length + 2 for length in conversion_positions)
    aggregated_credit = credit.groupBy("channel").agg(*revenue_by_model())
    assert_same_rows(attribution.revenue_by_channel(sessions), aggregated_credit)
    expected = {
        " > ".join(touch["channel"] for touch in history[:length])
        for length in conversion_positions
    }
    assert (
        set(index_by_key(paths.conversion_paths(sessions), "channel_path")) == expected
    )


def test_totals_over_five_billion_pairs_avoid_sort_merge_join(spark):
    length = 100_000
    sessions = spark.range(length).selectExpr(
        "concat('kiosk-', id) AS session_key",
        "'kiosk' AS user_pseudo_id",
        "date_from_unix_date(int(id DIV 8640)) AS session_date",
        "timestamp_seconds(id * 10) AS session_start_ts",
        "'Direct' AS channel",
        "true AS has_purchase",
        "1D AS purchase_revenue_usd",
    )
    lags = paths.attribution_lag(sessions).drop("lag_days")
    assert "SortMergeJoin" not in physical_plan(lags)
    assert lags.groupBy().sum().first() == pytest.approx(
        (length * (length + 1) / 2, *[length] * 4)
    )


def test_custom_credit_rule_applies_to_rows_and_totals(spark):
    j_shaped_rule = CreditRule(
        "j_shaped",
        first="0.5D / (touch_count - 1)",
        middle="0.5D / (touch_count - 1)",
        last="0.5D",
    )
    sessions = make_df(
        spark, make_long_history(5, lambda n: n in (0, 4)), SESSIONS_SCHEMA
    )
    expected = dict(zip(CHANNELS, [11.25, 1.25, 1.25, 1.25, 5.0]))
    credit = attribution.attribution_credit(sessions, [j_shaped_rule])
    assert (
        dict(credit.groupBy("channel").sum("attributed_revenue_usd").collect())
        == expected
    )
    assert (
        dict(attribution.revenue_by_channel(sessions, [j_shaped_rule]).collect())
        == expected
    )


def test_lookback_boundary_is_inclusive_with_microsecond_precision(spark):
    sessions = [
        visit("u", 1, "07-02 09:59:59.999999", "Social"),
        visit("u", 2, "07-02 10:00", "Email"),
        visit("u", 3, "07-03 10:00", "Direct", 6.0),
    ]
    windows = attribution.lookback_attribution(
        make_df(spark, sessions, SESSIONS_SCHEMA), [0, 1]
    )
    first_touches = windows.select(
        "lookback_days", "channel", "first_touch_revenue_usd"
    )
    assert sorted(first_touches.collect()) == [
        (0, "Direct", 6.0),
        (1, "Direct", 0.0),
        (1, "Email", 6.0),
    ]


@pytest.mark.parametrize("half_life_days", [7, 0.01])
def test_time_decay_is_stable_across_long_gaps_and_extreme_timestamps(
    splitting_spark, half_life_days
):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    days = [-3, 0, 1785, 1791, 1792, 1795, 20_000, 20_001.01, 60_000]
    revenue_by_day = dict.fromkeys([0, 1795, 20_001.01, 60_000], 4.0)
    history = [
        visit("u", day, epoch + timedelta(day), str(day), revenue_by_day.get(day))
        for day in days
    ]
    expected = dict.fromkeys(map(str, days), 0.0)
    for purchase_day in revenue_by_day:
        weights = {
            str(d): 0.5 ** ((purchase_day - d) / half_life_days)
            for d in days
            if d <= purchase_day
        }
        for channel, weight in weights.items():
            expected[channel] += 4 * weight / sum(weights.values())

    sessions = make_df(splitting_spark, history, SESSIONS_SCHEMA)
    decayed = attribution.time_decay_attribution(sessions, half_life_days)
    revenue = dict(decayed.select("channel", "attributed_revenue_usd").collect())
    assert revenue == pytest.approx(expected)


def test_identity_stitching_handles_long_chains_and_shared_devices(spark):
    chain = spark.range(2000).selectExpr(
        "id DIV 2 AS customer_id", "string((id + 1) DIV 2) AS u"
    )
    shared_device = spark.range(5000, 8000).select("id", F.lit("kiosk"))
    blank_ids = spark.range(5000).select("id", F.lit(""))
    links = (
        chain.union(shared_device)
        .union(blank_ids)
        .toDF("customer_id", "user_pseudo_id")
    )
    households = identity.stitch_identities(links).drop("user_pseudo_id")
    assert sorted(households.groupBy(households.columns).count().collect()) == [
        (0, 1000, 1001, 1001),
        (5000, 3000, 1, 1),
    ]
