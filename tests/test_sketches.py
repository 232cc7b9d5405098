"""Sketch estimates stay within tolerance of exact results, even beyond the sketches' capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.comparing import assert_same_rows, index_by_key, to_records, run_sql
from touchledger.operators import sketches
from touchledger.operators.audience import REACH_GROUP, distinct_users_by_period
from touchledger.plans.direct import RawTables
from touchledger.queries import audience, build_standalone_sql


@pytest.fixture(params=["odd shop", "crowd"])
def sessions(request, spark, odd_dir):
    if request.param == "odd shop":
        return RawTables(spark, odd_dir).stored_visits()
    return spark.range(300_000).selectExpr(
        "string(pmod(xxhash64(id), 200000)) AS user_pseudo_id",
        "array('Email', 'Social', 'email', NULL)[int(id % 4)] AS channel",
        "date_add(DATE '2026-12-25', int(id % 15)) AS session_date",
    )


def test_merged_daily_sketches_approximate_distinct_users(sessions):
    daily_df = sketches.daily_user_sketches(sessions)
    estimated = index_by_key(
        sketches.approx_users_by_period(daily_df.union(daily_df)), *REACH_GROUP
    )
    exact = index_by_key(distinct_users_by_period(sessions), *REACH_GROUP)
    assert estimated.keys() == exact.keys()
    for group, row in exact.items():
        assert estimated[group]["sessions"] == 2 * row["sessions"]
        assert estimated[group]["approx_users"] == pytest.approx(row["users"], rel=0.05)


@pytest.mark.parametrize("band_channels", [1, sketches.CHANNELS_PER_BAND])
def test_audience_overlap_approximates_exact_union_and_intersection(
    sessions, band_channels
):
    audiences = defaultdict(set)
    for row in to_records(sessions.select("channel", "user_pseudo_id").dropna()):
        audiences[row["channel"]].add(row["user_pseudo_id"])
    overlap_df = sketches.approx_audience_overlap(sessions, band_channels)
    estimated = index_by_key(overlap_df, "channel_a", "channel_b")
    assert set(estimated) == set(combinations(sorted(audiences), 2))
    for (a, b), row in estimated.items():
        union_size = len(audiences[a] | audiences[b])
        overlap_size = len(audiences[a] & audiences[b])
        assert row["approx_either"] == pytest.approx(union_size, rel=0.05)
        assert row["approx_both"] == pytest.approx(overlap_size, abs=0.05 * union_size)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_quantiles_are_observed_values_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    values = defaultdict(list)
    for row in to_records(run_sql(build_standalone_sql("session_rollup"), data_dir)):
        duration = row["session_end_ts"] - row["session_start_ts"]
        row["duration_seconds"] = duration.total_seconds() // 1
        purchase_measures = ["purchase_revenue_usd"] * row["has_purchase"]
        for measure in ("duration_seconds", "engagement_time_msec", *purchase_measures):
            values[row["channel"], measure].append(row[measure])

    estimates = audience.approx_session_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * len(values)
    for channel, measure, percentile, count, value in estimates:
        ordered = sorted(values[channel, measure])
        min_rank = bisect_left(ordered, value - 1e-9) + 1
        max_rank = bisect_right(ordered, value + 1e-9)
        tolerance = 0.005 * count + 1
        assert count == len(ordered) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_heavy_hitters_are_detected_in_long_tailed_data(spark):
    num_rows = 400_000
    events_df = spark.range(num_rows).selectExpr(
        """CASE WHEN id % 3 = 0 THEN NULL WHEN id % 1500 < 5 THEN 'just heavy'
                WHEN id % 1500 = 7 THEN 'too light' ELSE string(id) END AS page"""
    )
    ((_, value, count),) = sketches.approx_heavy_hitters(events_df, ["page"]).collect()
    assert (value, count) == (
        "just heavy",
        pytest.approx(0.002 * num_rows, abs=0.0003 * num_rows),
    )


def test_heavy_hitters_handle_empty_partitions_and_all_null_columns(splitting_spark):
    events_df = splitting_spark.range(0, 2, 1, 9).selectExpr(
        "'/' AS page", "string(NULL) AS host"
    )
    assert sketches.approx_heavy_hitters(events_df, ["page", "host"]).collect() == [
        ("page", "/", 2)
    ]


def test_heavy_hitters_approximate_exact_counts_on_sample_data(spark, sample_dir):
    events = to_records(run_sql(build_standalone_sql("flat_events"), sample_dir))
    fields = ("user_pseudo_id", "traffic_source", "page_location")
    exact = Counter(
        (name, row[name]) for row in events for name in fields if row[name] is not None
    )
    estimated = index_by_key(
        audience.approx_heavy_hitters(spark, sample_dir), "field_name", "field_value"
    )
    assert {
        value for value, count in exact.items() if count >= 0.002 * len(events)
    } <= set(estimated)
    for value, row in estimated.items():
        assert (
            exact[value]
            >= 0.001 * len(events)
            >= abs(row["approx_rows"] - exact[value])
        )


@pytest.mark.parametrize(
    "name", [name for name in dir(audience) if name.startswith("approx_")]
)
def test_approx_queries_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert getattr(audience, name)(spark, empty_dir).isEmpty()


def test_stored_sketches_merge_without_double_counting_users(
    spark, small_dir, tmp_path
):
    rollup_df = audience.approx_users_rollup(spark, small_dir, str(tmp_path))
    overall_df = rollup_df.where("all_channels AND grain = 'month'")
    assert overall_df.select("sessions", "approx_users").collect() == [(7, 3)]
    stored_df = spark.read.parquet(f"{tmp_path}/daily_user_sketches.parquet")
    merged_df = sketches.approx_users_by_period(stored_df.union(stored_df))
    assert_same_rows(merged_df.drop("sessions"), rollup_df.drop("sessions"))
