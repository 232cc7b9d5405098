"""Estimate channel effects from the channel exposure of converting and non-converting users."""

from __future__ import annotations

from math import comb
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.sources.tables import create_local_dataframe
from touchledger.vocabulary import CHANNELS

PLAYERS = (*CHANNELS, "Other")

# Indicator matrix: row s marks the channels in the set with bitmask s.
MEMBERSHIP = (np.arange(2 ** len(PLAYERS))[:, None] >> np.arange(len(PLAYERS))) & 1


class ChannelSetCounts(NamedTuple):
    """Total and converting user counts, indexed by channel set bitmask."""

    users: np.ndarray
    converting: np.ndarray


def user_channel_sets(sessions: DataFrame) -> DataFrame:
    """Return each user's conversion flag and bitmask of channels seen up to any first purchase."""
    channel = F.col("channel")
    channel_group = F.when(channel.isin(*CHANNELS), channel).otherwise(PLAYERS[-1])
    start_ts = F.col("session_start_ts")
    first_purchase_ts = F.min(F.when(F.col("has_purchase"), start_ts))
    cutoff_ts = F.coalesce(first_purchase_ts, F.max(start_ts))
    bits = [
        F.when(
            F.min(F.when(channel_group == name, start_ts)) <= cutoff_ts, 1 << bit
        ).otherwise(0)
        for bit, name in enumerate(PLAYERS)
    ]
    return sessions.groupBy("user_pseudo_id").agg(
        sum(bits).alias("channel_set"), first_purchase_ts.isNotNull().alias("converts")
    )


def _count_channel_sets(sessions: DataFrame) -> ChannelSetCounts:
    counts = ChannelSetCounts(*np.zeros((2, len(MEMBERSHIP)), dtype=np.int64))
    grouped = user_channel_sets(sessions).groupBy("channel_set")
    for mask, users, converting in grouped.agg(
        F.count("*"), F.count_if("converts")
    ).collect():
        counts.users[mask], counts.converting[mask] = users, converting
    return counts


def shapley_attribution(sessions: DataFrame) -> DataFrame:
    """Compute each channel's Shapley value for the user conversion rate.

    A coalition's value is the conversion rate of users exposed only to channels in that coalition.
    """
    counts = _count_channel_sets(sessions)
    masks = np.arange(len(MEMBERSHIP))
    is_superset = (masks[:, None] & masks) == masks
    coalition_values = (is_superset @ counts.converting) / np.maximum(
        is_superset @ counts.users, 1
    )
    n = len(PLAYERS)
    weights_by_size = np.array([1 / (n * comb(n - 1, size)) for size in range(n)])

    def compute_shapley_value(bit: int) -> float:
        coalitions = masks[MEMBERSHIP[:, bit] == 0]
        marginal_gains = (
            coalition_values[coalitions | (1 << bit)] - coalition_values[coalitions]
        )
        return marginal_gains @ weights_by_size[MEMBERSHIP[coalitions].sum(axis=1)]

    users, converting = np.array(counts) @ MEMBERSHIP
    rows = zip(PLAYERS, users, converting, map(compute_shapley_value, range(n)))
    schema = (
        "channel STRING, users BIGINT, converting_users BIGINT, shapley_value DOUBLE"
    )
    return create_local_dataframe(sessions.sparkSession, rows, schema)


def data_driven_attribution(
    sessions: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Estimate each channel's coefficient and incremental conversions by logistic regression.

    The fit minimises mean log loss plus `l2_penalty` times the sum of squared coefficients. Users
    with the same channel set have identical features, so fitting on counts per set is equivalent
    to fitting on all users.
    """
    counts = _count_channel_sets(sessions)
    estimates = [(None, None, None)] * len(PLAYERS)
    if 0 < counts.converting.sum() < counts.users.sum():
        intercept, *coefficients = _fit_logistic(counts, l2_penalty)
        log_odds = intercept + MEMBERSHIP @ coefficients
        lift = _sigmoid(log_odds)[:, None] - _sigmoid(
            log_odds[:, None] - MEMBERSHIP * coefficients
        )
        estimates = [
            (intercept, *pair) for pair in zip(coefficients, counts.users @ lift)
        ]
    rows = [
        (name, n, *fit)
        for name, n, fit in zip(PLAYERS, counts.users @ MEMBERSHIP, estimates)
    ]
    schema = """channel STRING, users BIGINT, intercept DOUBLE, coefficient DOUBLE,
                incremental_conversions DOUBLE"""
    return create_local_dataframe(sessions.sparkSession, rows, schema)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(counts: ChannelSetCounts, l2_penalty: float) -> np.ndarray:
    """Fit the intercept and coefficients using a damped Newton method."""
    design = np.column_stack([np.ones(len(MEMBERSHIP)), MEMBERSHIP])
    user_share, converting_share = np.array(counts) / counts.users.sum()
    ridge = np.diag([0.0] + [2 * l2_penalty] * len(PLAYERS))
    weights = np.zeros(design.shape[1])
    for _ in range(1000):
        probability = _sigmoid(design @ weights)
        gradient = (
            design.T @ (user_share * probability - converting_share) + ridge @ weights
        )
        hessian = (
            design.T * (user_share * probability * (1 - probability))
        ) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        max_log_odds_change = np.abs(design @ step).max()
        if max_log_odds_change < 1e-9:
            return weights
        weights -= step / max(1.0, max_log_odds_change)
    raise ArithmeticError(
        "The logistic regression did not converge; raise the penalty."
    )
