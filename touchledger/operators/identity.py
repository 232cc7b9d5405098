"""Identity resolution: group devices into households by sign-in, for cross-device attribution."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.aggregates import sum_columns
from touchledger.functions.credit import REVENUE_COLUMNS
from touchledger.operators.attribution import revenue_postings
from touchledger.operators.journeys import (
    JOURNEY_COLUMNS,
    is_conversion,
    is_touch,
    build_journey_timeline,
)
from touchledger.operators.skew import (
    KeySet,
    get_skew_threshold,
    skew_aware_join,
    total,
)
from touchledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with an arbitrary node of its component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every node
    into the neighbour with the lowest hash. This shrinks chains by a constant factor and collapses
    stars in one step, so the iteration count is logarithmic and the total cost is about twice that
    of the first iteration. Neighbours are aggregated rather than collected into lists, and the
    edges of a high-degree node are never shuffled to a single task.
    """
    edges = materialize(edges, "edges")
    iterations = []
    while not iterations or not edges.isEmpty():
        merges = materialize(
            _label_by_min_hash_neighbour(edges, seed=len(iterations)), "merges"
        )
        hot_keys = merges.where(
            F.col("degree") > get_skew_threshold(edges.sparkSession)
        ).select("node")
        merges = merges.drop("degree")
        hot_keys = KeySet(hot_keys, hot_keys.count(), all_giants=True)
        contracted = _relabel(
            _relabel(edges, "a", merges, hot_keys), "b", merges, hot_keys
        )
        remaining = contracted.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(remaining.distinct(), "edges")
        iterations.append((merges, hot_keys))

    labels, _ = iterations.pop()
    for prev_labels, hot_keys in reversed(iterations):
        labels = _relabel(
            prev_labels,
            "label",
            materialize(labels, "labels") if hot_keys else labels,
            hot_keys,
        )
    return labels


def _label_by_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its `degree` and `label` (itself or its lowest-hash neighbour)."""
    endpoint = F.explode(F.array("a", "b"))
    neighbours = edges.withColumn("node", endpoint).withColumn("other", endpoint)
    label = F.min_by("other", F.xxhash64(F.lit(seed), "other")).alias("label")
    return neighbours.groupBy("node").agg(
        label, F.expr("count_if(node != other) AS degree")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: KeySet
) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    labels = labels.selectExpr(f"node AS {column}", "label AS _label")
    joined = skew_aware_join(
        df, labels, [column], replace(hot_keys, keys=hot_keys.keys.toDF(column))
    )
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def stitch_identities(links: DataFrame) -> DataFrame:
    """Map each signed-in user to a household, identified by its lowest customer id.

    All customers on a device are linked to its anchor, the lowest customer id on that device. Only
    shared devices produce edges, so connected components runs on a graph much smaller than the
    sign-in table.
    """
    pairs = links.where("user_pseudo_id != ''").select("user_pseudo_id", "customer_id")
    anchors = pairs.groupBy("user_pseudo_id").agg(F.min("customer_id").alias("anchor"))
    pairs = materialize(
        skew_aware_join(pairs, anchors, ["user_pseudo_id"]).distinct(), "anchored-links"
    )

    edges = pairs.where("customer_id != anchor").selectExpr(
        "anchor AS a", "customer_id AS b"
    )
    labels = materialize(connected_components(edges), "components")
    members = skew_aware_join(
        pairs, labels.selectExpr("node AS anchor", "label"), ["anchor"]
    ).selectExpr(
        "user_pseudo_id",
        "customer_id",
        "customer_id = anchor AS is_anchor",
        "coalesce(label, anchor) AS component",
    )
    members = materialize(members, "household-members")
    households = members.groupBy("component").agg(
        F.min("customer_id").alias("household_id"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_if("is_anchor").alias("device_count"),
    )
    return skew_aware_join(
        members.where("is_anchor"), households, ["component"]
    ).select("user_pseudo_id", "household_id", "customer_count", "device_count")


def cross_device_attribution(sessions: DataFrame, households: DataFrame) -> DataFrame:
    """Attribute revenue per channel and model, with journeys spanning all devices of a household.

    A user missing from `households` is treated as a single-user household.
    """
    membership = households.select("user_pseudo_id", "household_id")
    stitched = skew_aware_join(
        sessions.select(*JOURNEY_COLUMNS), membership, ["user_pseudo_id"]
    ).withColumn("lone_user", F.when(F.isnull("household_id"), F.col("user_pseudo_id")))
    timeline = build_journey_timeline(
        materialize(stitched, "owned"), owner=("household_id", "lone_user")
    )
    timeline = timeline.running(
        own_journeys=total(is_conversion().cast("bigint")),
        within=["user_pseudo_id"],
        backward=True,
    ).with_columns(
        other_device_touches=F.when(is_touch(), F.expr("journeys - own_journeys"))
    )
    postings = revenue_postings(timeline, keep=["other_device_touches"])
    measures = ("touches", "other_device_touches", *REVENUE_COLUMNS)
    return postings.groupBy("channel").agg(*sum_columns(measures))
