"""Length-limited canonical Huffman coding with independently decodable blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from touchledger.llm.arrays import lengths_to_offsets, expand_ranges, find_runs

# The decoder reads a byte-aligned 32-bit window, of which up to 7 bits are already consumed.
MAX_SUPPORTED_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most `max_bits`; symbols with a count of 0 get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    if not 1 <= max_bits <= MAX_SUPPORTED_CODE_BITS or len(symbols) > 2**max_bits:
        raise ValueError(f"Cannot code {len(symbols)} ids in at most {max_bits} bits.")
    lengths = np.zeros(len(counts), np.uint8)
    lengths[symbols] = len(symbols) == 1

    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[symbols], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(symbols))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)
    num_selected = max(2 * len(symbols) - 2, 0)
    for is_symbol in reversed(levels):
        num_symbols = int(is_symbol[:num_selected].sum())
        lengths[symbols[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, with codewords ordered by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        symbols = np.flatnonzero(lengths)
        self._ordered = symbols[np.argsort(lengths[symbols], kind="stable")].astype(
            np.uint32
        )
        self._spans = 1 << (self._longest - lengths[self._ordered].astype(np.int64))

    @cached_property
    def _words(self) -> np.ndarray:
        """The codeword for each id, left-aligned in a 64-bit integer."""
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._ordered] = lengths_to_offsets(self._spans)[:-1]
        return codewords << (64 - self._longest)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table mapping the lookahead bits to the id whose codeword is their prefix."""
        return np.repeat(self._ordered, self._spans)

    def encode(
        self, ids: np.ndarray, run_lengths: np.ndarray, ids_per_block: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty runs of ids, each byte-aligned and written most significant bit first.

        Returns the encoded bytes, each run's byte size, and each block's bit offset within its run.
        """
        run_offsets = lengths_to_offsets(run_lengths)
        bit_offsets = lengths_to_offsets(self.lengths[ids])
        byte_sizes = -(-np.diff(bit_offsets[run_offsets]) // 8)
        block_counts = -(-run_lengths // ids_per_block)
        run_starts = np.repeat(run_offsets[:-1], block_counts)
        block_starts = run_starts + ids_per_block * expand_ranges(
            np.zeros_like(block_counts), block_counts
        )
        block_offsets = bit_offsets[block_starts] - bit_offsets[run_starts]

        # Codewords do not overlap, so those starting in the same 32-bit word can be summed.
        bit_offsets = bit_offsets[:-1] + np.repeat(
            8 * lengths_to_offsets(byte_sizes)[:-1] - bit_offsets[run_offsets[:-1]],
            run_lengths,
        )
        word_starts, _ = find_runs(bit_offsets >> 5)
        sums = np.add.reduceat(
            self._words[ids] >> (bit_offsets & 31).view(np.uint64), word_starts
        )
        word_indices = bit_offsets[word_starts] >> 5
        packed = np.zeros(byte_sizes.sum() // 4 + 2, np.uint64)
        packed[word_indices] = sums >> 32
        packed[word_indices + 1] |= sums & 0xFFFFFFFF
        return (
            packed.astype(">u4").view(np.uint8)[: byte_sizes.sum()],
            byte_sizes,
            block_offsets,
        )

    def decode(
        self, data: np.ndarray, block_offsets: np.ndarray, block_lengths: np.ndarray
    ) -> np.ndarray:
        """Decode the ids of the blocks at the given bit offsets, vectorized across blocks."""
        num_steps = int(block_lengths.max(initial=0))
        padded = np.concatenate([data, np.zeros(4 * num_steps + 4, np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,))
        ids = np.empty((num_steps, len(block_lengths)), np.uint32)
        bit_offsets = block_offsets.astype(np.int64)
        for step in range(num_steps):
            lookahead = windows[bit_offsets >> 3] << (bit_offsets & 7).astype(np.uint32)
            ids[step] = self._table.take(lookahead >> (32 - self._longest), mode="clip")
            bit_offsets += self.lengths[ids[step]]
        return ids.T[np.arange(num_steps) < block_lengths[:, None]]
