"""Purchase propensity model based on features available at session start."""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.skew import Timeline, highest, total
from touchledger.sources.scratch import materialize

# Session columns available to the model, including the label.
SESSION_COLUMNS = (
    "session_key",
    "user_pseudo_id",
    "session_date",
    "session_start_ts",
    "ga_session_number",
    "channel",
    "traffic_source",
    "device_category",
    "country",
    "has_purchase",
)

# Feature name to SQL expression. Counts and time gaps are binned to allow nonlinear effects.
CATEGORICAL_FEATURES = {
    "channel": "channel",
    "source": "traffic_source",
    "device": "device_category",
    "country": "country",
    "visit": "floor(2 * log2(ga_session_number))",
    "utc_weekday": "pmod(unix_seconds(session_start_ts) DIV 86400, 7)",
    "earlier_purchases": "least(earlier_purchases, 3)",
    "days_away": "floor(log2(1 + (unix_seconds(session_start_ts) - last_seen) / 86400))",
}
NUMERIC_FEATURES = {
    "familiarity": "ln(1 + least(earlier_sessions, 8))",
    "buying_habit": "ln((earlier_purchases + 1) / (earlier_sessions + 10) * 10)",
}

# Prior standard deviation of each coefficient, in log odds.
COEFFICIENT_PRIOR_SCALE = 0.25


def session_features(sessions: DataFrame) -> DataFrame:
    """Build point-in-time features for the materialized `sessions`.

    Each session appears twice in its user's timeline: one row reads the running aggregates and
    the other contributes to them. The reading row sorts before all contributing rows with the same
    timestamp, so only sessions that started strictly earlier are counted.
    """
    exploded = sessions.select(
        *SESSION_COLUMNS, F.explode(F.lit([False, True])).alias("is_counted")
    )
    order_by = ["session_start_ts", "is_counted", "session_key"]
    with_history = Timeline.of(exploded, ["user_pseudo_id"], order_by).running(
        earlier_sessions=total(F.expr("bigint(is_counted)")),
        earlier_purchases=total(F.expr("bigint(is_counted AND has_purchase)")),
        last_seen=highest(
            F.expr("IF(is_counted, unix_seconds(session_start_ts), NULL)")
        ),
    )
    return (
        with_history.rows()
        .where("NOT is_counted")
        .selectExpr(
            "session_key",
            "session_date",
            "has_purchase",
            *[
                f"string({expr}) AS {name}"
                for name, expr in CATEGORICAL_FEATURES.items()
            ],
            *[f"{expr} AS {name}" for name, expr in NUMERIC_FEATURES.items()],
        )
    )


def fit_propensity(features: DataFrame, row_count: int) -> PipelineModel:
    """Fit a logistic regression on `features`, which has `row_count` rows.

    Feature hashing needs no vocabulary and handles unseen values. The L2 penalty corresponds to a
    fixed prior on the coefficients, so it decreases as the training set grows.
    """
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=2**13,
    )
    penalty = 1 / (row_count * COEFFICIENT_PRIOR_SCALE**2)
    regression = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=200, tol=1e-4
    )
    labelled = features.withColumn("label", F.col("has_purchase").cast("double"))
    model = Pipeline(stages=[hasher, regression]).fit(labelled)
    if model.stages[-1].summary.totalIterations >= regression.getMaxIter():
        warnings.warn("The propensity model reached its iteration limit.", stacklevel=2)
    return model


def conversion_propensity(sessions: DataFrame, scored_days: int = 14) -> DataFrame:
    """Score the last `scored_days` days of the materialized `sessions`, training on earlier days.

    If the training data lacks either class, every score falls back to its purchase rate.
    """
    max_date = sessions.agg(F.max("session_date")).scalar()
    is_scored = F.datediff(max_date, "session_date") < scored_days
    features = session_features(sessions).withColumn("is_scored", is_scored)
    features = materialize(features, "features")
    training = features.where("NOT is_scored")
    scored = features.where("is_scored")

    row_count, purchase_count = training.agg(
        F.count("*"), F.count_if("has_purchase")
    ).first()
    probability = F.lit(purchase_count / max(row_count, 1))
    if 0 < purchase_count < row_count:
        scored = fit_propensity(training, row_count).transform(scored)
        probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "session_key",
        "session_date",
        "has_purchase",
        probability.alias("purchase_probability"),
    )
