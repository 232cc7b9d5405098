"""Compact shingle sets into weighted groups of shared shingles, preserving all pairwise distances.

Most shingles occur in only one document. They count towards its set size and are otherwise dropped.
The rest are merged into weighted *atoms*: groups of shingles that occur in exactly the same
documents. Two near-duplicates of a book reduce to one atom each, whose weight is the exact size of
their intersection.

The same document frequencies drive prefix filtering. With a set's shingles sorted by ascending
frequency, the first one it shares with any similar set lies in its prefix (Bayardo, Ma and Srikant,
2007). One of the documents containing each atom is its *leader*, and a set's blocking keys
(`neighbourhoods`) are the leaders of its prefix atoms. Similar sets always share a blocking key.

Texts are never shuffled. Tasks split their rows into chunks, and each chunk emits one posting per
distinct shingle, however many of its documents contain it, so no shingle is a hot key. The counts
are then regrouped by chunk, together with a manifest of that chunk's documents.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import (
    flat,
    list_lengths,
    lengths_to_offsets,
    expand_ranges,
    find_runs,
    splitmix64,
    to_lists,
)
from touchledger.llm.batches import split_batches, ship_package, sanitize_text
from touchledger.llm.shingles import shingle_sets

BUCKET_TEXT_BYTES = 16 << 20

# Per-chunk posting for a shingle, packed into one 64-bit integer: the number of sets containing it,
# the index of the first such set, and the ID of that group of sets (`circle`).
_HOLDERS_DTYPE = np.dtype([("count", "<u2"), ("first", "<u2"), ("circle", "<i4")])
_POSTINGS_SCHEMA = "bucket bigint, chunk bigint, manifest binary, shingles array<bigint>, holders array<bigint>"
_ATOM_ARRAY_COLUMNS = ("circles", "atoms", "weights", "frequencies", "leaders")
_BUCKET_ATOMS_SCHEMA = "chunk bigint, manifest binary, " + ", ".join(
    f"{name} array<bigint>" for name in _ATOM_ARRAY_COLUMNS
)
_SETS_SCHEMA = (
    "doc_id bigint, text_key bigint, node string, size bigint, "
    "atoms array<bigint>, weights array<bigint>, neighbourhoods array<bigint>"
)


@dataclass
class _Manifest:
    """A chunk's row keys, distinct shingle sets, and the members of each set group (circle)."""

    rows: pa.RecordBatch
    set_of_row: np.ndarray
    nodes: list[str]
    sizes: np.ndarray
    circle_sizes: np.ndarray
    circle_members: np.ndarray


def text_key() -> Column:
    """Return a text hash that distinguishes rows with the same `doc_id`."""
    return F.xxhash64(sanitize_text())


def build_reduced_sets(
    docs: DataFrame, threshold: Fraction, shingle_size: int
) -> DataFrame:
    """Return every row with its shingle set's `size` and ID, `node` (null for an empty set).

    If the set may be similar to another, at least one of its rows also has its `atoms`, their
    `weights` and its `neighbourhoods`. These columns are null in all other rows.
    """
    ship_package(docs.sparkSession)
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        text_key().alias("text_key"),
        sanitize_text().alias("text"),
    )
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = text_bytes // BUCKET_TEXT_BYTES + 1

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk_idx, chunk in enumerate(split_batches(batches, "text")):
            chunk_id = (
                xxhash.xxh3_64_intdigest(f"{partition_id}/{chunk_idx}".encode()) >> 2
            )
            yield _build_shingle_postings(chunk, chunk_id, num_buckets, shingle_size)

    # Sort so that a retried task produces the same chunks.
    postings_df = texts_df.sortWithinPartitions("text_key", "doc_id").mapInArrow(
        emit_postings, _POSTINGS_SCHEMA
    )
    atoms_df = postings_df.groupBy("bucket").applyInArrow(
        lambda group: _compute_bucket_atoms(group), _BUCKET_ATOMS_SCHEMA
    )
    return atoms_df.groupBy("chunk").applyInArrow(
        lambda group: _assemble_chunk_sets(group, threshold), _SETS_SCHEMA
    )


def _build_shingle_postings(
    rows: pa.RecordBatch, chunk: int, buckets: int, shingle_size: int
) -> pa.RecordBatch:
    """Return one row per bucket of the chunk's distinct shingles, plus one manifest row."""
    hashes, sizes = shingle_sets(rows["text"], shingle_size)
    offsets = lengths_to_offsets(sizes)
    set_digests = [
        xxhash.xxh3_128_hexdigest(doc_hashes)
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    nodes, first_rows, set_of_row = np.unique(
        set_digests, return_index=True, return_inverse=True
    )
    sizes = sizes[first_rows]
    hashes = hashes[expand_ranges(offsets[first_rows], sizes)]
    order = np.argsort(hashes)
    hashes, set_ids = (
        hashes[order],
        np.repeat(np.arange(len(nodes), dtype=np.uint16), sizes)[order],
    )
    starts, counts = find_runs(hashes)

    # Each set is a singleton group. Groups of multiple sets are numbered after the singletons.
    postings = np.empty(len(starts), _HOLDERS_DTYPE)
    postings["count"] = counts
    postings["circle"] = postings["first"] = np.minimum.reduceat(set_ids, starts)
    shared_idx = np.flatnonzero(counts > 1)
    signatures = np.add.reduceat(splitmix64(set_ids), starts)[shared_idx]
    _, representatives, group_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    postings["circle"][shared_idx] = len(nodes) + group_ids
    representatives = shared_idx[representatives]
    manifest = _Manifest(
        rows.select(["doc_id", "text_key"]).take(np.arange(len(rows))),
        set_of_row,
        nodes.tolist(),
        sizes,
        np.concatenate([np.ones(len(nodes), np.int64), counts[representatives]]),
        np.concatenate(
            [
                np.arange(len(nodes)),
                set_ids[
                    expand_ranges(starts[representatives], counts[representatives])
                ],
            ]
        ),
    )

    shingles = hashes[starts].view(np.int64)
    postings = postings.view(np.int64)
    bucket_ids = shingles % buckets
    order = np.argsort(bucket_ids << 32 | postings >> 32)
    bucket_starts, lengths = find_runs(bucket_ids[order])
    lengths = np.append(lengths, 0)
    return pa.record_batch(
        {
            "bucket": np.append(bucket_ids[order[bucket_starts]], chunk % buckets),
            "chunk": np.full(len(lengths), chunk),
            "manifest": [None] * len(bucket_starts) + [pickle.dumps(manifest)],
            "shingles": to_lists(shingles[order], lengths),
            "holders": to_lists(postings[order], lengths),
        }
    )


def _compute_bucket_atoms(bucket_rows: pa.Table) -> pa.Table:
    """Compute one bucket's atom weights per chunk and set group, passing manifests through."""
    shingles = flat(bucket_rows["shingles"])
    postings = flat(bucket_rows["holders"]).view(_HOLDERS_DTYPE)
    order = np.argsort(shingles)
    starts, posting_counts = find_runs(shingles[order])
    frequencies = np.add.reduceat(postings["count"][order], starts, dtype=np.int64)
    is_shared = frequencies > 1
    order = order[np.repeat(is_shared, posting_counts)]
    posting_counts = posting_counts[is_shared]
    starts = lengths_to_offsets(posting_counts)[:-1]
    postings = postings[order]
    row_idx = (
        np.searchsorted(
            lengths_to_offsets(list_lengths(bucket_rows["shingles"])), order, "right"
        )
        - 1
    )
    chunk_ids = bucket_rows["chunk"].to_numpy()[row_idx]

    group_ids = postings["circle"].astype(np.int64)
    atoms = (
        np.add.reduceat(splitmix64(chunk_ids + group_ids), starts)
        .view(np.int64)
        .repeat(posting_counts)
    )
    leaders = np.minimum.reduceat(chunk_ids + postings["first"], starts).repeat(
        posting_counts
    )
    frequencies = frequencies[is_shared].repeat(posting_counts)
    order = np.lexsort((atoms, row_idx << 32 | group_ids))
    run_starts, weights = find_runs(row_idx[order], group_ids[order], atoms[order])
    order = order[run_starts]
    lengths = np.bincount(row_idx[order], minlength=len(bucket_rows))
    flat_columns = (
        group_ids[order],
        atoms[order],
        weights,
        frequencies[order],
        leaders[order],
    )
    list_columns = {
        name: to_lists(values, lengths)
        for name, values in zip(_ATOM_ARRAY_COLUMNS, flat_columns, strict=True)
    }
    bucket_atoms = pa.table(
        {
            "chunk": bucket_rows["chunk"],
            "manifest": bucket_rows["manifest"],
            **list_columns,
        }
    )
    return bucket_atoms.filter(
        (lengths > 0) | np.asarray(bucket_rows["manifest"].is_valid())
    )


def _assemble_chunk_sets(chunk_atoms: pa.Table, threshold: Fraction) -> pa.Table:
    """Return one chunk's rows with their reduced sets, merging the atoms from all buckets."""
    manifest: _Manifest = pickle.loads(chunk_atoms["manifest"].drop_null()[0].as_py())
    group_ids, atoms, weights, frequencies, leaders = (
        flat(chunk_atoms[name]) for name in _ATOM_ARRAY_COLUMNS
    )
    order = np.lexsort((group_ids, atoms, frequencies))
    run_starts, _ = find_runs(atoms[order], group_ids[order])
    weights = np.add.reduceat(weights[order], run_starts)
    order = order[run_starts]

    # Expand each atom to every set in its group. A stable sort keeps the rare atoms first.
    group_sizes = manifest.circle_sizes[group_ids[order]]
    set_ids = manifest.circle_members[
        expand_ranges(
            lengths_to_offsets(manifest.circle_sizes)[group_ids[order]], group_sizes
        )
    ]
    by_set = np.argsort(set_ids, kind="stable")
    set_ids = set_ids[by_set]
    order = order.repeat(group_sizes)[by_set]
    weights = weights.repeat(group_sizes)[by_set]
    atom_counts = np.bincount(set_ids, minlength=len(manifest.nodes))

    # Prefix filter: the rarest atom shared by two similar sets must have enough suffix weight.
    cumulative_weights = lengths_to_offsets(weights)
    suffix_weights = (
        cumulative_weights[lengths_to_offsets(atom_counts)[1:]][set_ids]
        - cumulative_weights[:-1]
    )
    in_prefix = (
        suffix_weights * threshold.denominator
        >= manifest.sizes[set_ids] * threshold.numerator
    )
    candidate_set_ids, blocking_keys = np.unique(
        np.stack([set_ids[in_prefix], leaders[order][in_prefix]]), axis=1
    )
    key_counts = np.bincount(candidate_set_ids, minlength=len(manifest.nodes))

    row_set_ids = manifest.set_of_row
    omit_payload = np.ones(len(row_set_ids), bool)
    omit_payload[np.unique(row_set_ids, return_index=True)[1]] = key_counts == 0
    payload_idx = pa.array(row_set_ids, mask=omit_payload)
    return pa.table(
        {
            "doc_id": manifest.rows["doc_id"],
            "text_key": manifest.rows["text_key"],
            "node": pa.array(manifest.nodes).take(
                pa.array(row_set_ids, mask=manifest.sizes[row_set_ids] == 0)
            ),
            "size": manifest.sizes[row_set_ids],
            "atoms": to_lists(atoms[order], atom_counts).take(payload_idx),
            "weights": to_lists(weights, atom_counts).take(payload_idx),
            "neighbourhoods": to_lists(blocking_keys, key_counts).take(payload_idx),
        }
    )
