"""Exact similarity join on word shingles, using metric-space partitioning by Jaccard distance.

A *region* is a join partition with a left and a right side. It is split by sampling pivots from one
side: each set on that side is assigned to the Voronoi cell of a nearest pivot, and each set y on
the other side is replicated to every cell whose window contains it. If x is assigned to pivot p and
y is within `radius` of x, then for y's nearest pivot q the triangle inequality gives

    d(y, p) <= radius + d(x, p) <= radius + d(x, q) + slack <= d(y, q) + 2 radius + slack.

Every similar pair therefore lands in exactly one cell. Cells are split recursively: by Spark while
they are too large for a task, then within the task (Jacox and Samet, 2008; Sarma, He and Chaudhuri,
2014). Pivots within `slack` of the nearest count as tied, which avoids skew by spreading a dense
cluster of near duplicates over all cells instead of assigning it to the most central pivot.

Unrelated texts are all at distance 1 from each other, so windows cannot prune them. The initial
regions are therefore the neighbourhoods from `shared_shingles`, not the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchledger.llm.arrays import (
    flat,
    list_lengths,
    lengths_to_offsets,
    expand_ranges,
    find_runs,
    splitmix64,
)
from touchledger.llm.links import TALLY_SCHEMA, LinkTally, assign_duplicate_clusters
from touchledger.llm.shared_shingles import build_reduced_sets, text_key
from touchledger.llm.shingles import SHINGLE_WORDS
from touchledger.operators.skew import KeySet
from touchledger.relational import deduplicate_by_key, union_by_name
from touchledger.sources.scratch import materialize

THRESHOLD = 0.75
MAX_SETS_PER_TASK = 2048

_NUM_PIVOTS = 4
# When estimating load, this many atoms count as one additional set.
_ATOMS_PER_SET = 512
_MAX_BRUTE_FORCE_PAIRS = 128 * 128
_ATOM_BATCH_SIZE = 2048
# A cell retaining more than this fraction of its parent's load is next split with all pivots tied.
_STALLED_SPLIT_RATIO = 0.9


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    task_sets: int = MAX_SETS_PER_TASK,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns each row's `doc_id`, `text_key`, `n_shingles`, `n_links`, `component_id` and `class_key`.
    Two rows are linked if the similarity of their shingle sets is at least `threshold`, compared
    using integer arithmetic. Null texts and texts without words have no links. Duplicate rows are
    linked like any other exact match. `component_id` is the minimum `doc_id` in the connected
    component, and is null only if all of its ids are null. Each task holds at most about
    `task_sets` sets per side; this limit does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    shingle_sets = materialize(
        build_reduced_sets(docs, exact_threshold, shingle_words), "shingle-sets"
    )
    regions = _split_oversized_regions(
        _build_initial_regions(shingle_sets), exact_threshold, task_sets
    )
    tallies = regions.groupBy("region").applyInArrow(
        lambda region: _Region(region, exact_threshold).join(), TALLY_SCHEMA
    )
    members = shingle_sets.select(
        "doc_id", "text_key", F.col("size").alias("n_shingles"), "node"
    )
    return assign_duplicate_clusters(members, tallies, "doc_id")


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the lowest `doc_id` in each near-duplicate cluster.

    Null ids sort last, and ties are broken by text hash, then by the other columns. Rows without
    words belong to no cluster and are only deduplicated on exact id and text.
    """
    key_cols = ["doc_id", "text_key"]
    cluster_key = F.coalesce("class_key", F.to_json(F.struct(*key_cols))).alias(
        "class_key"
    )
    key_counts = materialize(
        cluster_by_jaccard(docs, threshold).groupBy(*key_cols, cluster_key).count(),
        "classes",
    )
    representatives = deduplicate_by_key(key_counts, ["class_key"])
    tied_keys = KeySet.of(representatives.where("count > 1").select(*key_cols))
    duplicate_keys = KeySet.of(
        key_counts.subtract(representatives.where("count = 1")).select(*key_cols)
    )

    keyed_docs = docs.select(
        "doc_id", text_key().alias("text_key"), F.struct("*").alias("row")
    )
    deduplicated = duplicate_keys.outside(keyed_docs)
    if tied_keys:
        tiebreaker = F.to_json(F.col("row").dropFields("text"))
        row_number = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy(tiebreaker)
        )
        deduplicated = union_by_name(
            deduplicated,
            tied_keys.inside(keyed_docs)
            .withColumn("place", row_number)
            .where("place = 1"),
        )
    return deduplicated.select("row.*")


def _build_initial_regions(rows: DataFrame) -> DataFrame:
    """Build one region per neighbourhood, with each of its distinct sets on both join sides."""
    distinct_sets = (
        rows.where("node IS NOT NULL")
        .groupBy("node", "size")
        .agg(
            F.count("*").alias("copies"),
            *(
                F.first(name, True).alias(name)
                for name in ("atoms", "weights", "neighbourhoods")
            ),
        )
    )
    return distinct_sets.select(
        "*", F.posexplode("neighbourhoods").alias("place", "region")
    ).selectExpr(
        "region",
        "node",
        "copies",
        "size",
        "atoms",
        "weights",
        "slice(neighbourhoods, 1, place) AS earlier",
        "xxhash64(node) AS lot",
        "true AS is_left",
        "true AS is_right",
        "CAST(NULL AS bigint) AS parent_load",
    )


def _split_oversized_regions(
    regions: DataFrame, threshold: Fraction, task_sets: int
) -> DataFrame:
    """Split regions until each fits in one task, dropping those with no candidate pairs."""
    load = F.expr(f"1 + size(atoms) DIV {_ATOMS_PER_SET}")
    final_regions = []
    for depth in count():
        regions = materialize(regions, "regions")
        region_stats = regions.groupBy("region").agg(
            F.sum(F.when(F.col("is_left"), load)).alias("left_load"),
            F.sum(F.when(F.col("is_right"), load)).alias("right_load"),
            F.count_if("is_left").alias("lefts"),
            F.count_if("is_right").alias("rights"),
            F.count("*").alias("sets"),
            F.max("parent_load").alias("before"),
        )
        region_stats = region_stats.where(
            "lefts > 0 AND rights > 0 AND sets > 1"
        ).selectExpr(
            "region",
            "left_load + right_load AS load",
            "rights = 1 OR (lefts > 1 AND left_load >= right_load) AS move_left",
            f"coalesce(load > {_STALLED_SPLIT_RATIO} * before, false) AS stalled",
            f"load > {2 * task_sets} AND lefts + rights > 2 AS too_large",
        )
        region_stats = materialize(region_stats, "region-sizes")
        oversized = region_stats.where("too_large")
        hot_keys = KeySet(
            oversized.select("region"), oversized.count(), all_giants=True
        )
        final_regions.append(
            hot_keys.outside(regions).join(region_stats, "region", "left_semi")
        )
        if not hot_keys:
            return union_by_name(*final_regions)
        regions_with_pivots = _with_pivots(
            hot_keys.join(regions, oversized, "inner"), task_sets
        )
        regions = _split_regions(regions_with_pivots, regions.schema, threshold, depth)


def _with_pivots(oversized: DataFrame, task_sets: int) -> DataFrame:
    """Add each region's `pivots` to its rows, salting the join into task-sized buckets."""
    num_buckets = F.ceil(F.col("load") / task_sets)
    pivots = materialize(_sample_pivots(oversized), "pivots")
    replicated_pivots = pivots.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).drop("load")
    salted = oversized.withColumn("part", F.pmod("lot", num_buckets))
    return salted.join(replicated_pivots.hint("shuffle_hash"), ["region", "part"])


def _sample_pivots(oversized: DataFrame) -> DataFrame:
    """Sample `pivots`, one row per oversized region. Each task shuffles only its top candidates."""
    sample_rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.xxhash64("region", "node"))
    )
    return (
        oversized.where("IF(move_left, is_left, is_right)")
        .withColumn("draw", sample_rank)
        .where(F.col("draw") <= _NUM_PIVOTS)
        .groupBy("region", "load")
        .agg(
            F.collect_list(F.struct("lot", "size", "atoms", "weights")).alias("pivots")
        )
    )


def _split_regions(
    regions_with_pivots: DataFrame, schema: StructType, threshold: Fraction, depth: int
) -> DataFrame:
    """Split regions into Voronoi cells batch by batch, so a region can span any number of tasks."""
    columns = schema.names

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch["region"].to_numpy())
            for start, length in zip(
                *find_runs(batch["region"].to_numpy()[order]), strict=True
            ):
                rows = batch.select(columns).take(order[start : start + length])
                yield from _assign_to_cells(
                    rows, batch.slice(order[start], 1), threshold, depth
                )

    return regions_with_pivots.mapInArrow(split_partition, schema.toNullable())


def _assign_to_cells(
    rows: pa.RecordBatch, plan_row: pa.RecordBatch, threshold: Fraction, depth: int
) -> Iterator[pa.RecordBatch]:
    """Assign a batch of rows from one region to its cells, replicating rows where needed."""
    pivots = _WeightedSets.of(
        pa.RecordBatch.from_struct_array(plan_row["pivots"].flatten())
    )
    (plan,) = plan_row.drop_columns("pivots").to_pylist()
    in_cell, in_window = _voronoi_masks(
        _WeightedSets.of(rows), pivots, threshold, plan["stalled"], depth
    )
    left_masks, right_masks = (
        (in_cell, in_window) if plan["move_left"] else (in_window, in_cell)
    )
    left_masks = left_masks & np.asarray(rows["is_left"])[:, None]
    right_masks = right_masks & np.asarray(rows["is_right"])[:, None]
    cell_ids = splitmix64(splitmix64(pivots.lots).view(np.int64) ^ plan["region"]).view(
        np.int64
    )
    for cell_id, is_left, is_right in zip(
        cell_ids, left_masks.T, right_masks.T, strict=True
    ):
        columns = dict(zip(rows.column_names, rows.columns, strict=True))
        columns.update(is_left=is_left, is_right=is_right)
        columns.update(
            region=np.full(len(rows), cell_id),
            parent_load=np.full(len(rows), plan["load"]),
        )
        yield pa.record_batch(columns).filter(is_left | is_right)


def _voronoi_masks(
    sets: _WeightedSets,
    pivots: _WeightedSets,
    threshold: Fraction,
    stalled: bool,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two set-by-pivot boolean masks: cell assignment and window membership."""
    radius = float(1 - threshold)
    slack = 1.0 if stalled else radius / 2
    intersection_sizes = sets.overlaps(pivots)
    distances = 1 - intersection_sizes / (
        sets.sizes[:, None] + pivots.sizes - intersection_sizes
    )
    excess_distances = distances - distances.min(axis=1, keepdims=True)
    tiebreakers = (
        splitmix64(splitmix64(sets.lots + seed)[:, None] + splitmix64(pivots.lots))
        / 2.0**64
    )
    # Assign each pivot to its own cell so that every cell is smaller than its parent region.
    is_pivot = sets.lots[:, None] == pivots.lots
    assigned_cells = np.where(
        excess_distances <= slack, tiebreakers + is_pivot, -1
    ).argmax(axis=1)
    in_window = excess_distances <= 2 * radius + slack + 1e-9
    return assigned_cells[:, None] == np.arange(len(pivots.lots)), in_window


class _Region:
    """In-memory similarity join for a region that fits in one task."""

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self._rows = rows
        self._threshold = threshold
        self._sets = _WeightedSets.of(rows)
        earlier_ids = flat(rows["earlier"])
        earlier_counts = list_lengths(rows["earlier"])
        self._earlier = _WeightedSets(
            self._sets.lots,
            earlier_counts,
            earlier_counts,
            earlier_ids,
            np.ones(len(earlier_ids)),
        )
        self._tally = LinkTally(rows)

    def join(self) -> pa.Table:
        """Join the left side to the right and return each linked node's link count and root."""
        sides = [np.flatnonzero(self._rows[side]) for side in ("is_left", "is_right")]
        self._divide(*sides, stalled=False, depth=0)
        return self._tally.table()

    def _divide(
        self, left: np.ndarray, right: np.ndarray, stalled: bool, depth: int
    ) -> None:
        partition_left = len(left) >= len(right)
        partitioned, replicated = (left, right) if partition_left else (right, left)
        sample_order = np.argsort(splitmix64(self._sets.lots[partitioned] ^ ~depth))
        pivots = self._sets.take(
            partitioned[sample_order[: min(isqrt(len(partitioned)) + 1, _NUM_PIVOTS)]]
        )
        combined_sets = self._sets.take(np.concatenate([partitioned, replicated]))
        cell_masks, window_masks = _voronoi_masks(
            combined_sets, pivots, self._threshold, stalled, ~depth
        )
        for in_cell, in_window in zip(
            cell_masks[: len(partitioned)].T,
            window_masks[len(partitioned) :].T,
            strict=True,
        ):
            sides = partitioned[in_cell], replicated[in_window]
            cell_left, cell_right = sides if partition_left else sides[::-1]
            num_pairs = len(cell_left) * len(cell_right)
            if num_pairs > _MAX_BRUTE_FORCE_PAIRS:
                retained_ratio = (len(cell_left) + len(cell_right)) / (
                    len(left) + len(right)
                )
                self._divide(
                    cell_left,
                    cell_right,
                    retained_ratio > _STALLED_SPLIT_RATIO,
                    depth + 1,
                )
            elif num_pairs and (num_pairs > 1 or cell_left[0] != cell_right[0]):
                self._compare(cell_left, cell_right)

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        intersection_sizes = self._sets.take(left).overlaps(self._sets.take(right))
        union_sizes = (
            self._sets.sizes[left, None] + self._sets.sizes[right] - intersection_sizes
        )
        is_similar = (
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
        is_similar &= left[:, None] != right
        # Count a pair that shares several neighbourhoods only in the first of them.
        if len(self._earlier.atoms) and is_similar.any():
            is_similar &= (
                self._earlier.take(left).overlaps(self._earlier.take(right)) == 0
            )
        sources, targets = np.nonzero(is_similar)
        self._tally.add(left[sources], right[targets])


@dataclass
class _WeightedSets:
    """Sets of weighted atoms. `lots` holds a stable hash per set, for sampling and tie-breaking."""

    lots: np.ndarray
    sizes: np.ndarray
    atom_counts: np.ndarray
    atoms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> _WeightedSets:
        atoms = rows["atoms"]
        hashes = np.asarray(rows["lot"])
        sizes = np.asarray(rows["size"])
        return cls(
            hashes, sizes, list_lengths(atoms), flat(atoms), flat(rows["weights"])
        )

    def take(self, indices: np.ndarray) -> _WeightedSets:
        counts = self.atom_counts[indices]
        atom_indices = expand_ranges(
            lengths_to_offsets(self.atom_counts)[indices], counts
        )
        hashes = self.lots[indices]
        sizes = self.sizes[indices]
        return _WeightedSets(
            hashes, sizes, counts, self.atoms[atom_indices], self.weights[atom_indices]
        )

    def overlaps(self, other: _WeightedSets) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes between these sets and `other`."""
        atoms, col_indices = np.unique(
            np.concatenate([self.atoms, other.atoms]), return_inverse=True
        )
        counts = np.concatenate([self.atom_counts, other.atom_counts])
        row_indices = np.repeat(np.arange(len(counts)), counts)
        values = np.concatenate([self.weights, np.ones(len(other.atoms))])
        intersection_sizes = np.zeros((len(self.lots), len(other.lots)))
        for start in range(0, len(atoms), _ATOM_BATCH_SIZE):
            in_batch = (col_indices >= start) & (col_indices < start + _ATOM_BATCH_SIZE)
            dense_block = np.zeros(
                (len(counts), min(_ATOM_BATCH_SIZE, len(atoms) - start))
            )
            dense_block[row_indices[in_batch], col_indices[in_batch] - start] = values[
                in_batch
            ]
            intersection_sizes += (
                dense_block[: len(self.lots)] @ dense_block[len(self.lots) :].T
            )
        return intersection_sizes.astype(np.int64)
