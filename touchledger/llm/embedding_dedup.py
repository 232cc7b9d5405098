"""Exact near-duplicate search for embeddings, using the pigeonhole principle on subspaces.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t. That
distance is a sum over blocks of coordinates, so at least one block contributes no more than its
proportional share. A random rotation first spreads the distance between unrelated vectors evenly
across blocks. Each block is then range-joined on a low-dimensional grid, and candidate pairs are
verified on the full vectors. A pair is counted only in the first block that finds it.

Rotated coordinates are quantized to int8, and the distance bounds are widened by the maximum
quantization error. Block distances are then exact integers and consistent across tasks.

The filter passes a fixed fraction of unrelated pairs: about 1% for isotropic 64-dimensional vectors
at a threshold of 0.9. The load is balanced, but quadratic in the number of distinct vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import (
    flat,
    from_binaries,
    list_lengths,
    splitmix64,
    to_binaries,
    to_lists,
)
from touchledger.llm.batches import ship_package
from touchledger.llm.links import TALLY_SCHEMA, LinkTally, assign_duplicate_clusters
from touchledger.operators.skew import KeySet
from touchledger.sources.scratch import materialize

THRESHOLD = 0.9
BLOCK_WIDTH = 8
CELL_ROWS = 8192

# Quantization steps per standard deviation of a coordinate.
_QUANTIZATION_STEPS = 40
_MAX_BATCH_DISTANCES = 1 << 20
_MAX_BATCH_VALUES = 1 << 20


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    block_width: int = BLOCK_WIDTH,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links` and `component_id` per row.

    Two rows are linked if their `embedding`s have the same dimension and a double-precision cosine
    similarity of at least `threshold`. Null, empty and zero vectors, and those with a null or
    non-finite element, have no links. Duplicate rows are linked like any identical vectors.
    `component_id` is the lowest non-null `vec_id` in the row's connected component.
    `block_width` and `cell_rows` (average vectors per grid cell) do not affect the result.
    """
    ship_package(embeddings.sparkSession)
    hashed = embeddings.select(
        "vec_id", "embedding", _vector_hash("embedding").alias("node")
    )
    vectors = (
        hashed.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    vectors = materialize(vectors, "distinct-vectors")
    grids = _build_grid_indexes(vectors, threshold, block_width, cell_rows)
    indexed = materialize(_place(vectors, grids), "placed-vectors")
    assignments = indexed.select(
        "node", "copies", "embedding", "code", F.inline("visits")
    )
    tallies = (
        _partition_into_tiles(assignments, 3 * cell_rows)
        .groupBy("width", "block", "cell", "tile")
        .applyInArrow(lambda tile: _join_tile(tile, grids), TALLY_SCHEMA)
    )
    members = materialize(hashed.drop("embedding"), "vectors")
    return assign_duplicate_clusters(members, tallies, "vec_id").drop("class_key")


def _vector_hash(column: str) -> Column:
    """Return a 128-bit hash of the vector, or null if it cannot be normalized."""
    is_finite = F.forall(column, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists(column, lambda x: x != 0)
    hashes = [F.hex(F.xxhash64(F.lit(seed), column)) for seed in (1, 2)]
    return F.when(is_valid, F.concat_ws("-", *hashes))


@dataclass
class _GridIndex:
    """Rotation, coordinate blocks and grid for vectors of a given dimension."""

    centre: np.ndarray
    threshold: float
    block_width: int
    halvings: int

    def __post_init__(self):
        width = len(self.centre)
        variance = max(1 - self.centre @ self.centre, 1e-4)
        self.scale = _QUANTIZATION_STEPS * math.sqrt(width / variance)
        self.blocks = np.array_split(
            np.arange(width), math.ceil(width / self.block_width)
        )
        block_widths = np.array([len(block) for block in self.blocks])
        radii = np.sqrt(max(2 - 2 * self.threshold, 0) * block_widths / width)
        self.budgets = np.ceil((radii * self.scale + np.sqrt(block_widths)) ** 2) + 1

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, centre, rotate and quantize to int8. Clipping can only reduce distances."""
        points = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) - self.centre
        for signs in np.random.default_rng(0).choice([-1, 1], (3, len(self.centre))):
            spectrum = np.fft.fft(points * signs, norm="ortho")
            points = spectrum.real - spectrum.imag
        return np.clip(np.rint(points * self.scale), -127, 127).astype(np.int8)

    def cells(
        self, codes: np.ndarray, block: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, cell, is_home) arrays for each code's home cell and the cells it probes.

        Each pair of cells is probed in one direction only, chosen by hash to balance the load.
        """
        rows = np.arange(len(codes))
        cells, home_cells, sq_dists = (np.zeros(len(codes), np.int64) for _ in range(3))
        axes = self.blocks[block]
        for index, axis in enumerate(axes):
            num_bins = 2 ** len(range(index, self.halvings, len(axes)))
            edges = [
                round(_QUANTIZATION_STEPS * NormalDist().inv_cdf(i / num_bins))
                for i in range(1, num_bins)
            ]
            lows = np.array([-128, *edges])
            highs = np.array([*edges, 128]) - 1
            values = codes[:, axis, None].astype(np.int64)
            gaps = np.maximum(np.maximum(lows - values, values - highs), 0)
            totals = sq_dists[:, None] + gaps[rows] ** 2
            hits, bins = np.nonzero(totals <= self.budgets[block])
            rows = rows[hits]
            cells = cells[hits] * num_bins + bins
            sq_dists = totals[hits, bins]
            home_cells = home_cells * num_bins + np.searchsorted(
                edges, values[:, 0], "right"
            )
        home_cells = home_cells[rows]
        probe_higher = (splitmix64(cells) + splitmix64(home_cells)) >> 63 == 1
        is_assigned = (cells == home_cells) | ((cells > home_cells) == probe_higher)
        return rows[is_assigned], cells[is_assigned], (cells == home_cells)[is_assigned]

    def first_close_block(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each code pair's first block within the distance bound, assuming one exists."""
        sq_diffs = (left.astype(np.int32) - right) ** 2
        sq_dists = np.add.reduceat(
            sq_diffs, [block[0] for block in self.blocks], axis=1
        )
        return (sq_dists <= self.budgets).argmax(axis=1)


def _build_grid_indexes(
    vectors: DataFrame, threshold: float, block_width: int, cell_rows: int
) -> dict[int, _GridIndex]:
    """Build a grid index for each embedding size, centred on the mean of its unit vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, points in _batch_by_dimension(batches):
            row_count, width = points.shape
            total = (points / np.linalg.norm(points, axis=1, keepdims=True)).sum(axis=0)
            columns = [
                np.full(width, width),
                np.arange(width),
                total,
                np.full(width, row_count),
            ]
            yield pa.record_batch(columns, ["width", "axis", "total", "rows"])

    means = (
        vectors.select("embedding")
        .mapInArrow(
            compute_partial_sums, "width bigint, axis bigint, total double, rows bigint"
        )
        .groupBy("width", "axis")
        .agg(
            (F.sum("total") / F.sum("rows")).alias("mean"), F.sum("rows").alias("rows")
        )
        .groupBy("width", "rows")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"])
    )
    return {
        width: _GridIndex(
            np.array(centre),
            threshold,
            block_width,
            (row_count // cell_rows).bit_length(),
        )
        for width, row_count, centre in means.collect()
    }


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-limited batches of same-dimension vectors, each with its scaled matrix."""
    for batch in batches:
        widths = list_lengths(batch["embedding"])
        for width in np.unique(widths):
            rows = batch.filter(widths == width)
            step = max(_MAX_BATCH_VALUES // width, 1)
            for start in range(0, len(rows), step):
                chunk = rows.slice(start, step)
                yield chunk, _to_scaled_matrix(chunk["embedding"])


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two.

    Scaling prevents overflow when squaring and preserves cosine similarity.
    """
    points = flat(vectors).astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(points).max(axis=1, keepdims=True))
    return np.ldexp(points, -exponents, out=points)


def _place(vectors: DataFrame, grids: dict[int, _GridIndex]) -> DataFrame:
    """Add each vector's quantized `code` and its grid cell assignments (`visits`) in all blocks."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points in _batch_by_dimension(batches):
            grid = grids[points.shape[1]]
            codes = grid.encode(points)
            block_cells = [
                grid.cells(codes, block) for block in range(len(grid.blocks))
            ]
            blocks = np.repeat(
                np.arange(len(block_cells)), [len(x[0]) for x in block_cells]
            )
            rows, cells, is_home = map(np.concatenate, zip(*block_cells, strict=True))
            fields = [np.full(len(rows), points.shape[1]), blocks, cells, is_home]
            assignments = pa.StructArray.from_arrays(
                fields, ["width", "block", "cell", "is_home"]
            )
            assignments = to_lists(
                assignments.take(np.argsort(rows, kind="stable")), np.bincount(rows)
            )
            code = to_binaries(codes.ravel(), np.full(len(codes), points.shape[1]))
            yield batch.append_column("code", code).append_column("visits", assignments)

    cell_type = "struct<width: bigint, block: bigint, cell: bigint, is_home: boolean>"
    return vectors.mapInArrow(
        assign_cells,
        f"{vectors.schema.toNullable().toDDL()}, code binary, visits array<{cell_type}>",
    )


def _partition_into_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Partition each cell's join (home vectors against all its vectors) into size-limited tiles.

    Both sides of a skewed cell are hashed into buckets, and each pair of buckets forms a tile.
    Other cells have one bucket per side, and therefore a single tile.
    """
    cell_key = ["width", "block", "cell"]
    skewed_cells = assignments.groupBy(*cell_key).agg(
        F.ceil(F.greatest(F.count_if("is_home"), F.lit(1)) / tile_rows).alias("lefts"),
        F.ceil(F.count("*") / tile_rows).alias("rights"),
    )
    skewed_cells = materialize(skewed_cells.where("rights > 1"), "crowded-cells")
    hot_keys = KeySet(
        skewed_cells.select(*cell_key), skewed_cells.count(), all_giants=True
    )
    bucketed = hot_keys.join(assignments, skewed_cells, "left").fillna(
        1, ["lefts", "rights"]
    )
    left_tiles = "IF(is_home, sequence(i * rights, i * rights + rights - 1), array())"
    right_tiles = "sequence(j, lefts * rights - 1, rights)"
    return (
        bucketed.withColumn("i", F.pmod(F.xxhash64("node"), "lefts"))
        .withColumn("j", F.pmod(F.xxhash64("node"), "rights"))
        .withColumn(
            "tile", F.expr(f"explode(array_union({left_tiles}, {right_tiles}))")
        )
        .withColumn("is_left", F.expr("is_home AND tile DIV rights = i"))
        .withColumn("is_right", F.expr("tile % rights = j"))
        .drop("i", "j", "lefts", "rights")
    )


def _join_tile(tile: pa.Table, grids: dict[int, _GridIndex]) -> pa.Table:
    """Find and tally the links within a tile, skipping pairs matched in an earlier block."""
    width = tile["width"][0].as_py()
    block = tile["block"][0].as_py()
    grid, tile = grids[width], tile.sort_by(
        [("is_home", "descending"), ("node", "ascending")]
    )
    codes = from_binaries(tile["code"].combine_chunks(), "i1")[0].reshape(-1, width)
    vectors = _to_scaled_matrix(tile["embedding"])
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    sides = (np.flatnonzero(tile[side]) for side in ("is_left", "is_right"))
    tally = LinkTally(tile)
    step = max(_MAX_BATCH_VALUES // width, 1)
    for left, right in _range_join(
        codes[:, grid.blocks[block]], *sides, grid.budgets[block]
    ):
        for start in range(0, len(left), step):
            a = left[start : start + step]
            b = right[start : start + step]
            cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (
                norms[a] * norms[b]
            )
            a = a[cosines >= grid.threshold]
            b = b[cosines >= grid.threshold]
            is_new = grid.first_close_block(codes[a], codes[b]) == block
            tally.add(
                np.concatenate([a[is_new], b[is_new]]),
                np.concatenate([b[is_new], a[is_new]]),
            )
    return tally.table()


def _range_join(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs with left < right and squared distance <= `max_sq_dist`."""
    # For narrow blocks, float32 represents the sums exactly.
    points = codes.astype(np.float32 if codes.shape[1] <= 128 else np.float64)
    sq_norms = np.einsum("ij,ij->i", points, points)[:, None]
    ones = np.ones_like(sq_norms)
    lhs = np.hstack([points, sq_norms, ones])
    rhs = np.hstack([-2 * points, ones, sq_norms])[right]
    step = max(_MAX_BATCH_DISTANCES // max(len(right), 1), 1)
    for start in range(0, len(left), step):
        chunk = left[start : start + step]
        offset = np.searchsorted(right, chunk[0], "right")
        if offset < len(right):
            matches = np.flatnonzero(lhs[chunk] @ rhs[offset:].T <= float(max_sq_dist))
            rows, columns = np.divmod(matches, len(right) - offset)
            a, b = chunk[rows], right[offset + columns]
            yield a[a < b], b[a < b]
