"""Build duplicate clusters from similarity links without materializing the full edge list.

A `node` represents all rows with identical content. Tasks that find links return only a summary:
the number of rows each node links to, and a root (`anchor`) node per connected component. A cluster
of n near duplicates therefore produces O(n) rows per task that processes it, rather than O(n^2).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.identity import connected_components
from touchledger.operators.skew import skew_aware_join
from touchledger.sources.scratch import materialize

TALLY_SCHEMA = "node string, anchor string, links bigint"


class LinkTally:
    """Per-task link counts and union-find over `rows`, each a `node` with its number of `copies`."""

    def __init__(self, rows: pa.Table):
        self._nodes = rows["node"]
        self._copies = rows["copies"].to_numpy()
        self._links = np.zeros(len(rows), np.int64)
        self._anchors = np.arange(len(rows))

    def add(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Link row indices and merge their components. Each link counts only for its source."""
        np.add.at(self._links, sources, self._copies[targets])
        roots = self._anchors
        while (unmerged := roots[sources] != roots[targets]).any():
            sources = roots[sources[unmerged]]
            targets = roots[targets[unmerged]]
            np.minimum.at(
                roots, np.maximum(sources, targets), np.minimum(sources, targets)
            )
            while (roots != roots[roots]).any():
                roots[:] = roots[roots]

    def table(self) -> pa.Table:
        """Return the component root and link count of every linked node."""
        linked_indices = np.flatnonzero(
            self._links | (self._anchors != np.arange(len(self._anchors)))
        )
        return pa.table(
            {
                "node": self._nodes.take(linked_indices),
                "anchor": self._nodes.take(self._anchors[linked_indices]),
                "links": self._links[linked_indices],
            }
        )


def assign_duplicate_clusters(
    members: DataFrame, tallies: DataFrame, id_col: str
) -> DataFrame:
    """Replace `node` in the materialized `members` with `n_links`, `component_id` and `class_key`.

    `n_links` counts the other rows that a row links to directly, including its exact duplicates.
    `component_id` is the minimum `id_col` in its connected component, and `class_key` identifies the
    cluster even when ids are not unique. Rows with a null node have no links and a null `class_key`.

    Joins are skew-aware, so a hot node or very large cluster is never shuffled to one partition.
    """
    tallies = materialize(tallies, "tallies")
    edges = (
        tallies.where("node != anchor")
        .selectExpr("node AS a", "anchor AS b")
        .distinct()
    )
    non_null_members = members.where("node IS NOT NULL")
    nodes = (
        non_null_members.groupBy("node")
        .agg(F.count("*").alias("copies"), F.min(id_col).alias("lowest"))
        .join(
            tallies.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node",
            "lowest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(label, node) AS label",
        )
    )
    nodes = materialize(nodes.where("n_links > 0"), "linked-nodes")
    clusters = materialize(
        nodes.groupBy("label").agg(F.min("lowest").alias("first")), "classes"
    )
    clustered = skew_aware_join(
        non_null_members, skew_aware_join(nodes, clusters, ["label"]), ["node"]
    )
    return clustered.unionByName(
        members.where("node IS NULL"), allowMissingColumns=True
    ).select(
        *members.drop("node").columns,
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first", id_col).alias("component_id"),
        F.coalesce("label", "node").alias("class_key"),
    )
