"""Tests for ML models against brute-force references, synthetic ground truth and held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import pairwise, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_records, run_sql
from tests.shop import SESSIONS_SCHEMA, make_df, visit
from touchledger.learning import (
    invalid_traffic,
    markov,
    propensity,
    segments,
    spend_response,
)
from touchledger.learning.channel_effects import PLAYERS
from touchledger.plans.direct import RawTables
from touchledger.queries import learned, build_standalone_sql
from touchledger.sources.scratch import materialize

KIOSK_USER_PREFIX = "v_0000000000_0000"
REPORT_SCHEMA = """channel_name STRING, date_day DATE, spend DOUBLE, sessions BIGINT,
            position_based_revenue_usd DOUBLE"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@cache
def histories(folder) -> list[list[dict]]:
    """Return each user's sessions, ordered by start time and session key."""
    sessions_by_user = defaultdict(list)
    sessions = to_records(run_sql(build_standalone_sql("session_rollup"), folder))
    for row in sorted(
        sessions, key=lambda row: (row["session_start_ts"], row["session_key"])
    ):
        sessions_by_user[row["user_pseudo_id"]].append(row)
    return list(sessions_by_user.values())


def examples(folder) -> list[tuple[frozenset, bool]]:
    """Return each user's channel set, up to their first purchase if any, and conversion label."""
    samples = []
    for history in histories(folder):
        last = next((row for row in history if row["has_purchase"]), history[-1])
        cutoff = last["session_start_ts"]
        channels = [
            row["channel"] for row in history if row["session_start_ts"] <= cutoff
        ]
        samples.append(
            (
                frozenset(c if c in PLAYERS else "Other" for c in channels),
                last["has_purchase"],
            )
        )
    return samples


def test_shapley_values_equal_mean_marginal_contributions(spark, folder):
    samples = examples(folder)

    @cache
    def compute_coalition_value(coalition):
        return np.mean(
            [converted for channels, converted in samples if channels <= coalition]
            or [0]
        )

    contributions = defaultdict(list)
    for order in permutations(PLAYERS):
        for position, player in enumerate(order):
            preceding = frozenset(order[:position])
            contributions[player].append(
                compute_coalition_value(preceding | {player})
                - compute_coalition_value(preceding)
            )
    result = learned.shapley_attribution(spark, folder).collect()
    assert {row.channel for row in result} == set(PLAYERS)
    for player, *metrics in result:
        labels = [converted for channels, converted in samples if player in channels]
        assert metrics == pytest.approx(
            [len(labels), sum(labels), np.mean(contributions[player])]
        )


def test_logistic_regression_minimizes_regularized_loss(spark, folder):
    fit = learned.data_driven_attribution(spark, folder).toPandas()
    x = np.array(
        [
            [player in channels for player in fit.channel]
            for channels, _ in examples(folder)
        ],
        float,
    )
    y = np.array([converted for _, converted in examples(folder)])

    def predict(indicators):
        return 1 / (1 + np.exp(-fit.intercept[0] - indicators @ fit.coefficient.values))

    error = predict(x) - y
    assert abs(error.mean()) < 1e-8
    assert np.abs(x.T @ error / len(y) + 0.001 * fit.coefficient).max() < 1e-8
    lifts = [
        (predict(x) - predict(x * (1 - mask))).sum() for mask in np.eye(len(PLAYERS))
    ]
    assert list(fit.incremental_conversions) == pytest.approx(lifts)


def test_markov_removal_effects_match_brute_force(splitting_spark, folder):
    transitions, revenue = defaultdict(Counter), 0.0
    for history in histories(folder):
        path = ["<start>"]
        for row in history:
            path += [row["channel"], *["<won>", "<start>"] * row["has_purchase"]]
            revenue += row["purchase_revenue_usd"]
        for source, target in pairwise(
            path[:-1] if path[-1] == "<start>" else [*path, "<lost>"]
        ):
            transitions[source][target] += source != "<won>"

    def compute_conversion_prob(removed_channel):
        probs = defaultdict(float, {"<won>": 1.0})
        for _ in range(1000):
            for state in transitions.keys() - {removed_channel, "<won>"}:
                outgoing = transitions[state]
                probs[state] = (
                    sum(n * probs[dst] for dst, n in outgoing.items())
                    / outgoing.total()
                )
        return probs["<start>"]

    base_prob = compute_conversion_prob("<none>")
    removal_probs = {
        channel: compute_conversion_prob(channel)
        for channel in transitions.keys() - {"<start>", "<won>"}
    }
    effects = {channel: 1 - prob / base_prob for channel, prob in removal_probs.items()}
    result = learned.markov_attribution(splitting_spark, folder).collect()
    assert {row.channel for row in result} == set(removal_probs)
    for channel, *metrics in result:
        attributed_revenue = revenue * effects[channel] / sum(effects.values())
        expected = [
            base_prob,
            removal_probs[channel],
            effects[channel],
            attributed_revenue,
        ]
        assert metrics == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_markov_attribution_handles_cycles_and_zero_conversions(spark):
    sessions = [
        visit("a", 1, "07-01 10:00", None),
        visit("a", 2, "07-02 10:00", "Email", 6.0),
        visit("b", 1, "07-01 10:00", "Email"),
        visit("b", 2, "07-02 10:00", None),
    ]
    null_channel, email = (
        markov.markov_attribution(make_df(spark, sessions, SESSIONS_SCHEMA))
        .sort(1)
        .collect()
    )
    assert null_channel[1:] == pytest.approx((0.5, 0.25, 0.5, 2.0), abs=1e-14)
    assert email[1:] == pytest.approx((0.5, 0.0, 1.0, 4.0), abs=1e-14)
    no_conversions = markov.markov_attribution(
        make_df(spark, sessions[2:3], SESSIONS_SCHEMA)
    )
    assert no_conversions.collect() == [("Email", 0.0, 0.0, None, None)]


def test_media_mix_model_matches_ridge_regression_on_adstock(spark, folder):
    fit = learned.media_mix_model(spark, folder).toPandas()
    report = run_sql(build_standalone_sql("marketing_performance"), folder).to_pandas()
    spend = report.pivot(index="date_day", columns="channel_name", values="spend")
    adstock = spend.reindex(columns=fit.channel).fillna(0).to_numpy(copy=True)
    for day in range(1, len(adstock)):
        adstock[day] += adstock[day - 1] / 2
    design = np.block(
        [[np.ones((len(adstock), 1)), adstock], [np.zeros((3, 1)), np.eye(3)]]
    )
    target = [*report.groupby("date_day").purchase_revenue_usd.sum(), 0, 0, 0]
    baseline, *coefficients = np.linalg.lstsq(design, target)[0]
    assert list(fit.coefficient) == pytest.approx(coefficients)
    assert list(fit.contribution_usd) == pytest.approx(
        adstock.sum(axis=0) * coefficients
    )
    assert list(fit.daily_baseline_usd) == pytest.approx([baseline] * 3)


def test_propensity_outperforms_base_rate_on_held_out_days(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = learned.conversion_propensity(spark, data_dir).toPandas()
    sessions = RawTables(spark, data_dir).visits().toPandas()
    is_scored = sessions.session_date > sessions.session_date.max() - timedelta(days=14)
    assert sorted(scored.session_key) == sorted(sessions.session_key[is_scored])

    def log_loss(prob):
        return -np.log(np.where(scored.has_purchase, prob, 1 - prob)).mean()

    num_positives = scored.has_purchase.sum()
    mean_rank = scored.purchase_probability.rank()[scored.has_purchase].mean()
    assert (mean_rank - (num_positives + 1) / 2) / (len(scored) - num_positives) > 0.68
    base_rate = sessions.has_purchase[~is_scored].mean()
    assert log_loss(scored.purchase_probability) < log_loss(base_rate)


def test_session_features_do_not_leak_current_or_future_labels(
    splitting_spark, odd_dir
):
    sessions = materialize(RawTables(splitting_spark, odd_dir).sessions(), "sessions")
    start = F.col("session_start_ts")
    cutoff = sessions.agg(F.percentile_approx(start, 0.5)).first()[0]
    flipped_sessions = sessions.withColumn(
        "has_purchase", F.col("has_purchase") != (start >= cutoff)
    )
    keys_through_cutoff = sessions.where(start <= cutoff).select("session_key")
    original_features, flipped_features = (
        propensity.session_features(df)
        .join(keys_through_cutoff, "session_key")
        .drop("has_purchase")
        for df in (sessions, flipped_sessions)
    )
    assert_same_rows(original_features, flipped_features)


def test_propensity_handles_edge_case_sessions_and_single_class_labels(spark, odd_dir):
    sessions = materialize(RawTables(spark, odd_dir).sessions(), "sessions")
    scores = propensity.conversion_propensity(sessions).toPandas().purchase_probability
    assert len(scores) and scores.between(0, 1).all()
    all_positive = propensity.conversion_propensity(
        sessions.withColumn("has_purchase", F.lit(True))
    )
    assert set(all_positive.toPandas().purchase_probability) == {1.0}


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, folder):
    users = learned.visitor_segments(spark, folder).toPandas()
    assert sorted(users.sessions) == sorted(map(len, histories(folder)))
    features = np.log1p(users[list(segments.FEATURE_COLUMNS)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users.segment).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[users.index, users.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.4 * (features.values**2).sum()


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    sessions = [
        visit(user, 1, "07-01 10:00", "Direct", {"a": 5.0}.get(user)) for user in "abc"
    ]
    df = make_df(spark, sessions, SESSIONS_SCHEMA).withColumn(
        "page_view_count", F.lit(1)
    )
    assignments = dict(
        segments.visitor_segments(df).select("user_pseudo_id", "segment").collect()
    )
    assert assignments["a"] != assignments["b"] == assignments["c"]


def test_flags_bots_and_shared_devices_but_not_loyal_buyers(spark, sample_dir):
    def make_sessions(
        user, num_sessions, event_count, duration_seconds, num_days, num_purchases
    ):
        return spark.range(num_sessions).selectExpr(
            f"'{user}' AS user_pseudo_id",
            f"date_add(DATE '2025-11-01', int(id % {num_days})) AS session_date",
            "timestamp_seconds(0) AS session_start_ts",
            f"timestamp_seconds({duration_seconds}) AS session_end_ts",
            f"{event_count}L AS event_count",
            f"id < {num_purchases} AS has_purchase",
            "0D AS purchase_revenue_usd",
        )

    synthetic = (
        make_sessions(
            "scraper",
            2,
            event_count=100,
            duration_seconds=5,
            num_days=2,
            num_purchases=1,
        )
        .union(
            make_sessions(
                "monitor",
                500,
                event_count=1,
                duration_seconds=0,
                num_days=50,
                num_purchases=0,
            )
        )
        .union(
            make_sessions(
                "loyal",
                200,
                event_count=8,
                duration_seconds=400,
                num_days=70,
                num_purchases=50,
            )
        )
    )
    sessions = (
        RawTables(spark, sample_dir)
        .sessions()
        .select(synthetic.columns)
        .union(synthetic)
    )
    flagged = invalid_traffic.detect_invalid_traffic(sessions).where("is_invalid")
    assert dict(flagged.select("user_pseudo_id", "verdict").collect()) == {
        "scraper": "robot",
        "monitor": "robot",
        KIOSK_USER_PREFIX: "shared_device",
    }


def test_invalid_traffic_impact_equals_kiosk_attributed_revenue(spark, sample_dir):
    expected_sql = f"""
        SELECT channel, attribution_model, fsum(attributed_revenue_usd) AS attributed_revenue_usd,
               fsum(IF(user_pseudo_id = '{KIOSK_USER_PREFIX}', attributed_revenue_usd, 0))
                   AS invalid_revenue_usd
        FROM ({build_standalone_sql("attribution_credit")}) GROUP BY ALL"""
    result = learned.invalid_traffic_impact(spark, sample_dir).where(
        "invalid_share IS NOT NULL"
    )
    assert_same_rows(result.drop("invalid_share"), run_sql(expected_sql, sample_dir))


def test_budget_split_is_near_optimal_on_known_response_curves(spark):
    curves = {"Paid Search": (30, 0.5), "Social": (9, 0.7)}
    rng = random.Random(3)
    rows = []
    for channel, (scale, elasticity) in curves.items():
        for day in pd.date_range(date(2026, 1, 1), periods=120).date:
            cost = rng.uniform(50, 400)
            revenue = scale * cost**elasticity * rng.uniform(0.9, 1.1)
            reported_cost = rng.choice([cost] * 20 + [None, 0.0])
            rows.append((channel, day, reported_cost, int(revenue * 2), revenue))
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    split = spend_response.recommend_budget_split(report, budget=15_000)
    search, social = split.orderBy("channel").collect()

    def compute_true_revenue(search_spend):
        return 30 * (
            30 * (search_spend / 30) ** 0.5 + 9 * ((15_000 - search_spend) / 30) ** 0.7
        )

    assert (search.elasticity, social.elasticity) == pytest.approx((0.5, 0.7), abs=0.03)
    assert search.recommended_spend_usd + social.recommended_spend_usd == pytest.approx(
        15_000
    )
    assert search.marginal_roas == pytest.approx(social.marginal_roas)
    actual_revenue = compute_true_revenue(search.recommended_spend_usd)
    assert (
        actual_revenue
        > 0.999 * compute_true_revenue(np.linspace(0, 15_000, 1000)).max()
    )
    predicted_revenue = search.expected_revenue_usd + social.expected_revenue_usd
    assert predicted_revenue == pytest.approx(actual_revenue, rel=0.02)
    assert not search.at_bound and not social.at_bound and not search.elasticity_clamped
    assert abs(search.elasticity - 0.5) < 3 * search.elasticity_error < 0.06

    constrained_split = spend_response.recommend_budget_split(
        report, budget=15_000, max_shift=1.05
    )
    search, social = constrained_split.orderBy("channel").collect()
    assert search.at_bound or social.at_bound
    assert social.marginal_roas > 1.1 * search.marginal_roas
    for row in (search, social):
        bounds = [
            pytest.approx(bound) for bound in (row.min_spend_usd, row.max_spend_usd)
        ]
        assert row.at_bound == (row.recommended_spend_usd in bounds)


def test_traffic_classifier_recall_and_precision_on_held_out_users(spark, data_root):
    users = learned.classify_traffic(spark, str(data_root / "sf0.1"))
    holdout = users.where("held_out AND reviewed_as IS NOT NULL").toPandas()
    y_pred = holdout.verdict == "robot"
    y_true = holdout.reviewed_as == "robot"
    assert y_pred[y_true].mean() > 0.6 and y_true[y_pred].mean() > 0.7


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (learned.shapley_attribution, [(player, 0, 0, 0.0) for player in PLAYERS]),
        (
            learned.data_driven_attribution,
            [(player, 0, None, None, None) for player in PLAYERS],
        ),
        (learned.markov_attribution, []),
        (learned.conversion_propensity, []),
        (learned.visitor_segments, []),
        (learned.detect_invalid_traffic, []),
        (learned.classify_traffic, []),
        (learned.media_mix_model, []),
        (learned.recommend_budget_split, []),
    ],
)
def test_models_handle_empty_input(spark, empty_dir, query, rows):
    assert query(spark, empty_dir).collect() == rows
