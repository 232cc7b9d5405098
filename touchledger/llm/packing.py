"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards, and
each shard is packed by best-fit decreasing: longest piece first, each into the open sequence with
the least remaining capacity that fits it. Shards have similar length distributions, so sharding
costs about one partially filled sequence per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import from_binaries, expand_ranges, to_binaries
from touchledger.llm.batches import split_batches, ship_package, sanitize_text
from touchledger.llm.tokens import ENCODE_BATCH_BYTES, ID_TYPE, load_encoder
from touchledger.sources.scratch import materialize

CAPACITY = 4096
SHARD_PIECES = 100_000


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each row, append `eos_id` and split the result into pieces of `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and the binary `ids`. A row's last piece may be
    shorter. A null or empty text yields one piece containing only `eos_id`, and duplicate rows
    yield duplicate pieces.
    """
    ship_package(docs.sparkSession)
    tokenizer_definition = Path(tokenizer_file).read_text("utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_definition)
        for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
            ids, doc_lengths = from_binaries(
                encoder.encode(batch["text"], eos_id), ID_TYPE
            )
            piece_counts = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": to_binaries(ids, piece_lengths),
                }
            )

    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pieces_per_shard: int = SHARD_PIECES
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to `pieces`, which must have `doc_id` and `length` columns.

    Each sequence is filled contiguously from offset 0. Pieces of equal length are placed in
    `doc_id` order. The packing tasks receive the piece lengths but not the token data.
    """
    indexed_pieces = pieces.selectExpr(
        "monotonically_increasing_id() AS serial", "struct(*) AS row"
    )
    indexed_pieces = materialize(indexed_pieces, "pieces")
    lengths = indexed_pieces.select("serial", "row.doc_id", "row.length")
    is_valid_length = F.col("length").between(1, capacity)
    total_count, valid_count = lengths.agg(
        F.count("*"), F.count_if(is_valid_length)
    ).first()
    if valid_count < total_count:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    num_shards = max(math.ceil(total_count / pieces_per_shard), 1)

    def pack_shard(shard):
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("serial", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        bin_ids, offsets = best_fit(shard["length"].to_pylist(), capacity)
        sequence_ids = np.array(bin_ids) * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"serial": shard["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        lengths.withColumn("shard", F.pmod(F.xxhash64("serial"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, "serial bigint, sequence_id bigint, offset bigint")
    )
    passthrough_cols = pieces.drop("sequence_id", "offset").columns
    return indexed_pieces.join(assignments, "serial").select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's `ids`, keeping piece `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.expr("aggregate(pieces.ids, X'', (ids, more) -> ids || more) AS ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Run best-fit bin packing in input order and return each item's bin id and offset."""
    open_bins = _BinCapacityTree(capacity)
    num_bins = 0
    bin_ids, offsets = [], []
    for length in lengths:
        if best_bin := open_bins.take_tightest(length):
            bin_id, remaining = best_bin
        else:
            bin_id = num_bins
            remaining = capacity
            num_bins = num_bins + 1
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_bins.put(bin_id, remaining - length)
    return bin_ids, offsets


class _BinCapacityTree:
    """A max segment tree over the remaining capacities of open bins.

    Leaf r holds r if some bin has r tokens of capacity left, and 0 otherwise. Each internal node
    holds the maximum of its children, so insertion and removal take O(log capacity) time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def put(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return its id and remaining capacity, or None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node = node // 2
