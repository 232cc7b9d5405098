"""Traffic classification for all users, trained on analyst-reviewed user ids."""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.sessions import session_rollup
from touchledger.relational import deduplicate_by_key
from touchledger.sources.scratch import materialize
from touchledger.vocabulary import FUNNEL_STEPS

VERDICTS = ("person", "shared", "robot")


def get_majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each reviewed user's most frequent verdict, breaking ties by the latest review."""
    votes = (
        reviews.where(
            F.col("verdict").isin(*VERDICTS) & (F.col("user_pseudo_id") != "")
        )
        .groupBy("user_pseudo_id", F.col("verdict").alias("reviewed_as"))
        .agg(
            F.count("*").alias("votes"),
            F.max(F.struct("reviewed_on", "review_id")).alias("last"),
        )
    )
    majority = deduplicate_by_key(
        votes, ["user_pseudo_id"], [F.desc("votes"), F.desc("last")]
    )
    return majority.select("user_pseudo_id", "reviewed_as")


def build_user_features(events: DataFrame) -> DataFrame:
    """Return each user's session count (`sessions`) and feature array (`traits`).

    The features measure the volume, regularity and variety of activity. They are computed from
    session-level aggregates, so user ids with very many events are safe to process.
    """
    sessions = session_rollup(
        events,
        engagement_spread=F.stddev_pop("engagement_time_msec"),
        time_spread=F.stddev_pop("event_timestamp") / 1e6,
        **{
            f"n_{step}": F.count_if(F.col("event_name") == step)
            for step in FUNNEL_STEPS
        },
    ).selectExpr(
        "*",
        "unix_micros(session_start_ts) / 1e6 AS start",
        "(unix_micros(session_end_ts) - unix_micros(session_start_ts)) / 1e6 AS seconds",
        "try_divide(seconds, event_count - 1) AS pause",
    )
    phase_angles = [f"start * {2 * math.pi / period}D" for period in (60, 3600, 86_400)]
    feature_exprs = [
        "count(*)",
        "sum(event_count)",
        "avg(int(has_purchase))",
        "avg(purchase_revenue_usd)",
        "min(ga_session_number)",
        "max(start) - min(start)",
        "try_divide(stddev_pop(start), max(start) - min(start))",
        "avg(try_divide(time_spread, seconds))",
        "sum(engagement_time_msec) / sum(event_count)",
        "avg(engagement_spread)",
        *(
            f"{agg}({name})"
            for name in ("event_count", "pause")
            for agg in ("avg", "min", "max")
        ),
        "try_divide(stddev_pop(pause), avg(pause))",
        *(f"sum(n_{step}) / sum(event_count)" for step in FUNNEL_STEPS),
        *(
            f"avg(int(channel = '{name}'))"
            for name in ("Direct", "Paid Search", "Social")
        ),
        *(
            f"int(min({name}) != max({name}))"
            for name in ("country", "channel", "device_category")
        ),
        *(f"hypot(avg(sin({angle})), avg(cos({angle})))" for angle in phase_angles),
    ]
    feature_cols = (F.expr(f"coalesce(double({expr}), -1)") for expr in feature_exprs)
    return sessions.groupBy("user_pseudo_id").agg(
        F.count("*").alias("sessions"), F.array(*feature_cols).alias("traits")
    )


def classify_traffic(events: DataFrame, reviews: DataFrame, seed: int = 0) -> DataFrame:
    """Return class probabilities and the predicted verdict for each user in the cleaned `events`.

    A random forest is trained on the reviewed users. A fifth of all users are marked `held_out` so
    that predictions can be evaluated against `reviewed_as`. Without training labels, every user is
    classified as a person.
    """
    users = build_user_features(events).join(
        get_majority_verdicts(reviews), "user_pseudo_id", "left"
    )
    users = materialize(
        users.withColumn("held_out", F.crc32("user_pseudo_id") % 5 == 0), "users"
    )
    users = users.withColumn("features", array_to_vector(F.col("traits")))
    label = F.array_position(F.lit(list(VERDICTS)), F.col("reviewed_as")) - 1
    training = users.where("reviewed_as IS NOT NULL AND NOT held_out").withColumn(
        "label", label
    )
    if training.isEmpty():
        scored = users.withColumn("chances", F.lit([1.0]))
    else:
        forest = RandomForestClassifier(
            numTrees=50, maxDepth=8, minInstancesPerNode=3, seed=seed
        )
        scored = forest.fit(training).transform(users)
        scored = scored.withColumn("chances", vector_to_array(F.col("probability")))
    predicted_position = F.array_position("chances", F.array_max("chances")).cast("int")
    return scored.select(
        "user_pseudo_id",
        "sessions",
        "reviewed_as",
        "held_out",
        F.element_at(F.lit(list(VERDICTS)), predicted_position).alias("verdict"),
        *(
            F.coalesce(F.get("chances", index), F.lit(0.0)).alias(f"{name}_probability")
            for index, name in enumerate(VERDICTS)
        ),
    )
