"""Behavioural user segmentation with k-means."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.sources.scratch import materialize

FEATURE_COLUMNS = ("sessions", "page_views", "purchasing_sessions", "revenue_usd")


def visitor_segments(
    sessions: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each user's totals and `segment`, clustering on the standardised log totals.

    Most users never purchase and share their feature vector with many others, so k-means is fitted
    on distinct points weighted by user count. This gives the same objective with far fewer rows.
    """
    users = sessions.groupBy("user_pseudo_id").agg(
        F.count("*").alias("sessions"),
        F.sum("page_view_count").alias("page_views"),
        F.count_if("has_purchase").alias("purchasing_sessions"),
        F.sum("purchase_revenue_usd").alias("revenue_usd"),
    )
    users = materialize(users, "users")
    log_features = [F.log1p(F.greatest(column, F.lit(0))) for column in FEATURE_COLUMNS]
    moments = [F.array(*map(agg, log_features)) for agg in (F.avg, F.stddev_pop)]
    means, stddevs = users.agg(*moments).first()
    if not any(stddevs):
        return users.withColumn("segment", F.lit(0).cast("bigint"))

    scaled_features = [
        (value - mean) / stddev
        for value, mean, stddev in zip(log_features, means, stddevs)
        if stddev
    ]
    scaled = users.withColumn("point", F.array(*scaled_features))
    features = array_to_vector(F.col("point"))
    points = materialize(scaled.groupBy("point").count(), "points").withColumn(
        "features", features
    )
    model = KMeans(
        k=num_segments, weightCol="count", maxIter=200, tol=1e-4, seed=seed
    ).fit(points)
    if model.summary.numIter >= model.getMaxIter():
        warnings.warn("The segments reached their iteration limit.", stacklevel=2)
    clustered = model.transform(scaled.withColumn("features", features))
    return clustered.select(
        *users.columns, F.col("prediction").cast("bigint").alias("segment")
    )
