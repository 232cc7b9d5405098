"""Word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from touchledger.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    find_runs,
    splitmix64,
    split_words,
)

SHINGLE_WORDS = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A text with fewer than
    `shingle_size` words yields one shingle of all its words, and a text without words yields none.
    """
    doc_idx, word_ids, vocabulary = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that short texts still fill one shingle.
    padding = shingle_size - 1
    padded_hashes = np.zeros(len(word_ids) + padding * len(texts), np.uint64)
    padded_hashes[np.arange(len(word_ids)) + padding * doc_idx] = word_hashes[word_ids]
    word_counts = np.bincount(doc_idx, minlength=len(texts))
    shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    shingle_starts = expand_ranges(
        lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * _HASH_MULTIPLIER + padded_hashes[shingle_starts + offset]
    hashes = splitmix64(hashes)

    for doc_hashes in np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1]):
        doc_hashes.sort()
    doc_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    distinct_idx, _ = find_runs(doc_idx, hashes)
    return hashes[distinct_idx], np.bincount(
        doc_idx[distinct_idx], minlength=len(texts)
    )
