"""Ad spend response models, fitted on the daily metrics in the reporting table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.aggregates import sum_or_zero
from touchledger.relational import union_by_name
from touchledger.sources.tables import create_local_dataframe
from touchledger.vocabulary import COSTED_CHANNELS, PAID_CHANNELS

# Budget optimization requires diminishing returns.
ELASTICITY_RANGE = (0.05, 0.95)

# Prior mean of elasticity, its prior standard deviation across channels, and the minimum residual
# variance of log sessions.
TYPICAL_ELASTICITY = 0.6
ELASTICITY_SPREAD = 0.2
MIN_NOISE = 0.01


def media_mix_model(
    report: DataFrame,
    channels: Sequence[str] = COSTED_CHANNELS,
    decay_rate: float = 0.5,
    penalty: float = 1.0,
) -> DataFrame:
    """Estimate each channel's revenue per dollar by ridge regression of daily revenue on adstock.

    A day's adstock is its spend plus `decay_rate` times the previous day's adstock. Equivalently,
    each channel-day contributes its spend to that day and all later days, with geometric decay.
    """
    remaining_dates = F.sequence("date_day", report.agg(F.max("date_day")).scalar())
    decayed_spend = (
        report.where(F.col("channel_name").isin(*channels) & (F.col("spend") > 0))
        .select(
            "channel_name",
            "spend",
            F.posexplode(remaining_dates).alias("age", "date_day"),
        )
        .withColumn("spend", F.col("spend") * F.pow(decay_rate, "age"))
    )
    adstock = [
        sum_or_zero(F.when(F.col("channel_name") == c, F.col("spend")))
        for c in channels
    ]
    daily = (
        union_by_name(decayed_spend, report.select("date_day", "purchase_revenue_usd"))
        .groupBy("date_day")
        .agg(
            F.array(*adstock).alias("carried"),
            F.sum("purchase_revenue_usd").alias("revenue"),
        )
    )
    series = [F.col("carried")[index] for index in range(len(channels))]
    moments = daily.agg(
        F.count("*").alias("days"),
        F.sum("revenue").alias("revenue"),
        F.array(*map(F.sum, series)).alias("totals"),
        F.array(*[F.array(*[F.covar_pop(x, y) for y in series]) for x in series]).alias(
            "among"
        ),
        F.array(*[F.covar_pop(x, "revenue") for x in series]).alias("with_revenue"),
    )
    stats, rows = moments.first(), []
    if stats.days:
        gram = stats.days * np.array(stats.among) + penalty * np.eye(len(channels))
        coefficients = np.linalg.solve(gram, stats.days * np.array(stats.with_revenue))
        contributions = coefficients * stats.totals
        baseline = (stats.revenue - contributions.sum()) / stats.days
        rows = [
            (*row, baseline)
            for row in zip(channels, stats.totals, coefficients, contributions)
        ]
    schema = """channel STRING, carried_spend DOUBLE, coefficient DOUBLE, contribution_usd DOUBLE,
                daily_baseline_usd DOUBLE"""
    return create_local_dataframe(report.sparkSession, rows, schema)


def response_curves(
    report: DataFrame,
    channels: Sequence[str] = PAID_CHANNELS,
    revenue_col: str = "position_based_revenue_usd",
    recent_days: int = 30,
) -> DataFrame:
    """Fit the curve daily revenue = `scale` * spend ^ `elasticity` for each channel with spend.

    Elasticity is fitted on sessions, which respond to spend with far less noise than revenue does.
    When sessions are noisy or spend barely varies, the estimate shrinks towards the prior mean.
    `elasticity_error` is its standard error, and `elasticity_clamped` indicates whether it was
    clamped to `ELASTICITY_RANGE`. The scale is calibrated so that total predicted revenue equals
    the channel's attributed revenue in `revenue_col`.
    """
    is_recent = (
        F.datediff(report.agg(F.max("date_day")).scalar(), "date_day") < recent_days
    )
    daily = report.withColumn("is_recent", is_recent).where(
        F.col("channel_name").isin(*channels) & (F.col("spend") > 0)
    )
    window = Window.partitionBy("channel_name")
    log_cols = (F.log(F.col("sessions") + 0.5), F.log("spend"))
    sxx, sxy, r2 = (
        f(*log_cols).over(window) for f in (F.regr_sxx, F.regr_sxy, F.regr_r2)
    )
    residual_variance = F.var_pop(log_cols[0]).over(window) * (
        1 - F.coalesce(r2, F.lit(0.0))
    )
    residual_variance = F.greatest(residual_variance, F.lit(MIN_NOISE))
    prior_weight = residual_variance / ELASTICITY_SPREAD**2
    slope = (sxy + prior_weight * TYPICAL_ELASTICITY) / (sxx + prior_weight)
    min_elasticity, max_elasticity = map(F.lit, ELASTICITY_RANGE)
    elasticity_cols = {
        "elasticity": F.least(F.greatest(slope, min_elasticity), max_elasticity),
        "elasticity_error": F.sqrt(residual_variance / (sxx + prior_weight)),
        "elasticity_clamped": ~slope.between(min_elasticity, max_elasticity),
    }
    return (
        daily.withColumns(elasticity_cols)
        .groupBy(F.col("channel_name").alias("channel"), *elasticity_cols)
        .agg(
            F.count("*").alias("observed_days"),
            (F.sum(revenue_col) / F.sum(F.pow("spend", "elasticity"))).alias("scale"),
            F.expr(
                "coalesce(avg(spend) FILTER (WHERE is_recent), avg(spend)) AS daily_spend"
            ),
        )
    )


def recommend_budget_split(
    report: DataFrame,
    channels: Sequence[str] = PAID_CHANNELS,
    period_days: int = 30,
    budget: float | None = None,
    max_shift: float = 2.0,
) -> DataFrame:
    """Allocate the next period's `budget` to maximize the revenue predicted by `response_curves`.

    The default budget continues the recent spend rate. The curves are unreliable far outside the
    observed range, so no channel's share changes by more than a factor of `max_shift`. The result
    includes these bounds. Where `at_bound` is true, the channel's spend is set by a bound rather
    than its curve, and its marginal return differs from that of the other channels.
    """
    if period_days <= 0 or max_shift < 1 or (budget is not None and budget <= 0):
        raise ValueError(
            "The period and the budget must be positive, and max_shift at least 1."
        )
    curves = response_curves(report, channels, recent_days=period_days)
    metadata_cols = (
        "channel",
        "observed_days",
        "elasticity_error",
        "elasticity_clamped",
    )
    curve_rows = curves.select(
        *metadata_cols, "elasticity", "scale", "daily_spend"
    ).collect()
    rows = []
    if curve_rows:
        names, observed_days, std_errors, clamped, *curve_params = zip(
            *sorted(curve_rows)
        )
        elasticity, scale, current = map(np.array, curve_params)
        baseline_spend = current * (
            budget / period_days / current.sum() if budget else 1
        )
        optimal = _equalize_marginal_returns(
            scale, elasticity, baseline_spend, max_shift
        )
        min_spend = baseline_spend / max_shift
        max_spend = baseline_spend * max_shift
        rows = zip(
            names,
            observed_days,
            elasticity,
            current * period_days,
            optimal * period_days,
            optimal / optimal.sum(),
            scale * current**elasticity * period_days,
            scale * optimal**elasticity * period_days,
            scale * elasticity * optimal ** (elasticity - 1),
            std_errors,
            clamped,
            min_spend * period_days,
            max_spend * period_days,
            np.isclose(optimal, min_spend) | np.isclose(optimal, max_spend),
        )
    schema = """channel STRING, observed_days BIGINT, elasticity DOUBLE, current_spend_usd DOUBLE,
                recommended_spend_usd DOUBLE, recommended_share DOUBLE, current_revenue_usd DOUBLE,
                expected_revenue_usd DOUBLE, marginal_roas DOUBLE, elasticity_error DOUBLE,
                elasticity_clamped BOOLEAN, min_spend_usd DOUBLE, max_spend_usd DOUBLE,
                at_bound BOOLEAN"""
    return create_local_dataframe(report.sparkSession, rows, schema)


def _equalize_marginal_returns(
    scale: np.ndarray, elasticity: np.ndarray, spend: np.ndarray, max_shift: float
) -> np.ndarray:
    """Reallocate `spend` by bisection to equalize marginal returns, subject to `max_shift`."""
    log_marginal_scale = np.log(np.maximum(scale, 1e-100) * elasticity)

    def compute_spend(log_return: float) -> np.ndarray:
        log_spend = (log_marginal_scale - log_return) / (1 - elasticity)
        return np.exp(
            np.clip(log_spend, np.log(spend / max_shift), np.log(spend * max_shift))
        )

    low, high = -1000.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if compute_spend(mid).sum() > spend.sum() else (low, mid)
        )
    return compute_spend(high)
