"""Skewed keys use a separate code path, which must give the same results as the non-skewed one."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, index_by_key, physical_plan, to_records
from tests.shop import SESSIONS_SCHEMA, make_df, to_utc_datetime, visit
from touchledger.operators import skew
from touchledger.operators.identity import connected_components
from touchledger.operators.journeys import build_journey_timeline
from touchledger.operators.skew import Timeline, highest, labels, lowest, total

SCHEMA = "owner STRING, place BIGINT, kind BIGINT, value BIGINT"
OWNERS = st.sampled_from([None, None, "giant", "giant", "giant", "a", "b"])
ROWS = st.tuples(OWNERS, st.sampled_from([None, 1]), st.none() | st.integers(-5, 5))


def make_indexed_df(spark, rows):
    records = [
        dict(owner=o, place=index, kind=k, value=v)
        for index, (o, k, v) in enumerate(rows)
    ]
    return make_df(spark, records, SCHEMA)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(ROWS, min_size=25, max_size=50),
    backward=st.booleans(),
    own=st.booleans(),
)
def test_running_aggregates_match_python_reference(
    splitting_spark, rows, backward, own
):
    aggregates = {
        agg.__name__: agg(F.col("value")) for agg in (total, highest, lowest, labels)
    }
    timeline = Timeline.of(make_indexed_df(splitting_spark, rows), ["owner"], ["place"])
    aggregated = timeline.running(
        **aggregates, within=["kind"], backward=backward, inclusive=own
    )
    result = index_by_key(aggregated.rows(), "place")
    assert len(result) == len(rows)
    for index, row in enumerate(rows):
        window_rows = (rows[index + 1 :] if backward else rows[:index]) + [row] * own
        values = [
            other[2]
            for other in window_rows
            if other[:2] == row[:2] and other[2] is not None
        ]
        expected = (
            (sum(values), max(values), min(values)) if values else (None, None, None)
        )
        actual = result[index]
        assert (actual["total"], actual["highest"], actual["lowest"]) == expected
        assert sorted(actual["labels"]) == sorted(set(values))


@pytest.mark.parametrize("minutes_apart", [0, 1])
def test_skewed_key_is_split_evenly_even_with_identical_session_start_times(
    splitting_spark, minutes_apart
):
    start_times = [
        to_utc_datetime("07-03 10:00") + timedelta(minutes=minutes_apart * n)
        for n in range(1000)
    ]
    sessions = [
        visit("kiosk", i, start, "Direct", 1.0) for i, start in enumerate(start_times)
    ]
    timeline = build_journey_timeline(
        make_df(splitting_spark, sessions, SESSIONS_SCHEMA)
    )
    slice_sizes = [
        size for _, size in timeline.sliced.groupBy("_slice").count().collect()
    ]
    assert timeline.plain.isEmpty()
    assert physical_plan(timeline.sliced).count("- Exchange") == 1
    assert sum(slice_sizes) == 2000 and max(slice_sizes) < 600


def test_skew_detection_uses_exact_counts(spark):
    owner_expr = (
        "CASE WHEN id < 50000 THEN 'busy' WHEN id > 60000 THEN 'kiosk' END AS owner"
    )
    df = spark.range(110_002).selectExpr(owner_expr)
    assert skew.find_skewed_keys(df, ["owner"]).keys.collect() == [("kiosk",)]


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(skew, "BROADCAST_KEYS", 0)


def test_all_skewed_keys_are_split_regardless_of_key_count(
    splitting_spark, either_join
):
    df = splitting_spark.range(60_000).selectExpr("id % 12000 AS owner", "id AS place")
    timeline = Timeline.of(df, ["owner"], ["place"]).running(so_far=total(F.lit(1)))
    assert timeline.plain.isEmpty()
    assert timeline.rows().where("so_far = place DIV 12000 + 1").count() == 60_000


def test_hub_and_attached_chain_form_one_connected_component(splitting_spark):
    edges_df = splitting_spark.range(1, 60).selectExpr(
        "IF(id < 40, 0, id - 1) AS a", "id AS b"
    )
    labels = connected_components(edges_df.where("b != 50"))
    assert sorted(size for _, size in labels.groupBy("label").count().collect()) == [
        10,
        50,
    ]


def test_skew_aware_join_replicates_only_skewed_lookup_rows(
    spark, splitting_spark, either_join
):
    rows = [
        (owner, 1, 1)
        for owner in [None] * 6 + ["giant"] * 6 + ["lost"] * 6 + ["a", "b"]
    ]
    lookup_rows = [
        {"owner": owner, "detail": str(owner)} for owner in (None, "giant", "a")
    ]

    def run_join(session):
        lookup_df = make_df(session, lookup_rows, "owner STRING, detail STRING")
        return skew.skew_aware_join(
            make_indexed_df(session, rows), lookup_df, ["owner"]
        )

    joined_df = run_join(splitting_spark)
    assert "Union" in physical_plan(joined_df)
    assert_same_rows(joined_df, run_join(spark))
    detail_by_owner = {row["owner"]: row["detail"] for row in to_records(joined_df)}
    assert detail_by_owner == {
        None: "None",
        "giant": "giant",
        "lost": None,
        "a": "a",
        "b": None,
    }


def test_key_set_splits_rows_by_membership_regardless_of_size(
    splitting_spark, either_join
):
    df = make_indexed_df(
        splitting_spark, [(owner, 1, 1) for owner in [None, "giant"] * 6 + ["a", "b"]]
    )
    key_set = skew.KeySet.of(
        make_df(splitting_spark, [{"owner": "a"}, {}], "owner STRING")
    )
    assert dict(key_set.inside(df).groupBy("owner").count().collect()) == {
        None: 6,
        "a": 1,
    }
    assert dict(key_set.outside(df).groupBy("owner").count().collect()) == {
        "giant": 6,
        "b": 1,
    }
