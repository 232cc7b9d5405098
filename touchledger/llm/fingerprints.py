"""FracMinHash document sketches (Irber et al., 2022).

A sketch keeps every shingle hash in the lowest `fraction` of the hash range. Its size grows with
the text, and all texts sample the same shingles. Unlike fixed-size sketches, this supports
containment queries such as finding a paragraph in a book, and the sketch of a collection is the
union of its members' sketches.

A text with no hash in that range keeps its minimum hash as a fallback, so short texts remain
distinguishable. Containment ignores the fallback. Sketches are ascending arrays of 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import lengths_to_offsets, to_lists
from touchledger.llm.batches import apply_text_udf
from touchledger.llm.shingles import SHINGLE_WORDS, shingle_sets

FRACTION = 1 / 8


def sketch(
    column: str = "text", fraction: float = FRACTION, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of each full text. Null text or text without words gives an empty sketch."""
    max_hash = _max_sampled_hash(fraction)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes, sizes = shingle_sets(texts, shingle_size)
        hashes = (hashes >> 1).astype(np.int64)
        offsets = lengths_to_offsets(sizes)
        is_sampled = hashes <= max_hash
        is_sampled[offsets[:-1][sizes > 0]] = True
        return to_lists(
            hashes[is_sampled], np.diff(lengths_to_offsets(is_sampled)[offsets])
        )

    return apply_text_udf(compute_sketches, "array<bigint>", column)


def fingerprint_documents(docs: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """Return `doc_id` and `sketch` for every row, including duplicates."""
    return docs.select("doc_id", sketch("text", fraction).alias("sketch"))


def resemblance(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two sketches, returning 1 if both are empty."""
    overlap = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(F.try_divide(overlap, union_size), F.lit(1.0))


def containment(query: Column, reference: Column, fraction: float = FRACTION) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`; null if none were sampled."""
    sampled = _sample_hashes(query, fraction)
    return F.try_divide(F.size(F.array_intersect(sampled, reference)), F.size(sampled))


def merge(left: Column, right: Column, fraction: float = FRACTION) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    max_hash = _max_sampled_hash(fraction)
    merged = F.array_sort(F.array_union(left, right))
    return F.filter(merged, lambda value, index: (value <= max_hash) | (index == 0))


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], fraction: float = FRACTION
) -> DataFrame:
    """Merge the sketches in each group, returning one row per `hash` to support any group size."""
    return sketches.select(
        *keys, F.explode(_sample_hashes("sketch", fraction)).alias("hash")
    ).distinct()


def format_sketch(sketch_col: Column) -> Column:
    """Format a sketch as a comma-separated string of decimal hashes."""
    return F.array_join(sketch_col.cast("array<string>"), ",")


def _sample_hashes(sketch_col: Column | str, fraction: float) -> Column:
    max_hash = _max_sampled_hash(fraction)
    return F.filter(sketch_col, lambda value: value <= max_hash)


def _max_sampled_hash(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1.")
    return int(fraction * 2**63) - 1
