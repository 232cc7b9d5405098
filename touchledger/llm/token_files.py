"""Huffman-encoded token ID storage with block-level random access.

A token folder contains `code.json`, with the code length of every ID and the block size, and
`documents`, Parquet files whose names and rows are ordered by `doc_id`. Each row has the document's
global token offset `start`, its `n_tokens`, its `bits`, and `checkpoints`: the bit offset of each
block of IDs. The Huffman code is built from corpus-wide token counts. `code.json` is written last
and marks the folder as complete.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.llm.arrays import (
    flat,
    from_binaries,
    list_lengths,
    lengths_to_offsets,
    expand_ranges,
    to_binaries,
    to_lists,
)
from touchledger.llm.batches import apply_text_udf, split_batches, ship_package
from touchledger.llm.huffman import HuffmanCode, code_lengths
from touchledger.llm.tokens import ENCODE_BATCH_BYTES, ID_TYPE, load_encoder
from touchledger.sources import files
from touchledger.sources.scratch import materialize, scratch_scope

MAX_CODE_BITS = 20
IDS_PER_BLOCK = 256
TOKENS_PER_FILE = 16_000_000
# Every task receives each file's first doc_id and token offset. Past this limit, files grow instead.
MAX_FILES = 100_000

_STORAGE_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, checkpoints array<bigint>, bits binary"
_MIN_DOC_ID = -(2**63)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    eos_id: int,
    max_code_bits: int = MAX_CODE_BITS,
    block_size: int = IDS_PER_BLOCK,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Write each row's tokens and `eos_id` to a new `folder`, about `file_tokens` tokens per file.

    A null or empty text yields only `eos_id`. Null `doc_id`s sort first, and rows with duplicate
    `doc_id`s are all written, ordered by `bits`. Empty input produces a folder with no documents.
    Texts are tokenized once, and only the encoded bits are shuffled.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text("utf-8")
    vocab_size = max(load_encoder(definition).id_count, eos_id + 1)
    id_dtype = "<u2" if vocab_size <= 2**16 else ID_TYPE

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, counts = from_binaries(
            load_encoder(definition).encode(texts, eos_id), ID_TYPE
        )
        return to_binaries(ids.astype(id_dtype), counts)

    with scratch_scope(spark):
        ids = apply_text_udf(tokenize, "binary", max_bytes=ENCODE_BATCH_BYTES).alias(
            "ids"
        )
        tokens_df = docs.select(F.col("doc_id").cast("bigint"), ids)
        n_tokens = F.expr(f"length(ids) DIV {np.dtype(id_dtype).itemsize}")
        tokens_df = materialize(tokens_df.withColumn("n_tokens", n_tokens), "token-ids")
        counts = _count_ids(tokens_df, id_dtype, vocab_size)
        code = HuffmanCode(code_lengths(counts, max_code_bits))
        boundaries = _compute_file_boundaries(
            tokens_df, min(math.ceil(counts.sum() / file_tokens), MAX_FILES)
        )
        encoded_df = _encode(
            tokens_df,
            id_dtype,
            code,
            block_size,
            boundaries,
            _compute_file_offsets(tokens_df, boundaries),
        )

        file_window = Window.partitionBy("file").orderBy("doc_id", "bits")
        running_total = F.sum("n_tokens").over(
            file_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        start = F.col("file_start") + running_total - F.col("n_tokens")
        ordered_df = encoded_df.repartitionById(len(boundaries) + 1, "file").select(
            "doc_id", start.alias("start"), "n_tokens", "checkpoints", "bits"
        )
        ordered_df.write.parquet(f"{folder}/documents")
    header = {"block_ids": block_size, "code_lengths": code.lengths.tolist()}
    files.create_text(spark, f"{folder}/code.json", json.dumps(header))


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**62
) -> DataFrame:
    """Read the `doc_id`, `start`, `n_tokens` and binary `ids` of each document in a token folder.

    Only tokens at corpus offsets in `[start, stop)` are returned, and only the blocks that contain
    them are decoded.
    """
    ship_package(spark)
    header = json.loads(files.read_text(spark, f"{folder}/code.json"))
    code = HuffmanCode(np.array(header["code_lengths"], np.uint8))
    block_size = header["block_ids"]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bits", 2 << 20):
            yield _decode(batch, code, block_size, start, stop)

    stored_df = spark.read.schema(_STORAGE_SCHEMA).parquet(f"{folder}/documents")
    in_range_df = stored_df.where(
        f"start < {stop} AND start + n_tokens > {start} AND {start < stop}"
    )
    return in_range_df.mapInArrow(
        decode_batches, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _count_ids(tokens_df: DataFrame, id_dtype: str, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token ID across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                from_binaries(batch["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _compute_file_boundaries(tokens_df: DataFrame, file_count: int) -> np.ndarray:
    """Return the `doc_id`s at which a new file starts. The choice does not affect token order."""
    quantiles = [i / file_count for i in range(1, file_count)]
    if not quantiles:
        return np.zeros(0, np.int64)
    accuracy = max(10_000, 4 * file_count)
    boundaries = tokens_df.agg(
        F.percentile_approx("doc_id", F.lit(np.array(quantiles)), accuracy)
    ).first()[0]
    return np.unique(np.array(boundaries or [], np.int64))


def _assign_files(batch: pa.RecordBatch, boundaries: np.ndarray) -> np.ndarray:
    doc_ids = batch["doc_id"].fill_null(_MIN_DOC_ID).to_numpy()
    return np.searchsorted(boundaries, doc_ids, "right").astype(np.int32)


def _compute_file_offsets(tokens_df: DataFrame, boundaries: np.ndarray) -> np.ndarray:
    """Return the global token offset at which each file starts."""

    def assign_file_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "file": _assign_files(batch, boundaries),
                    "n_tokens": batch["n_tokens"],
                }
            )

    assigned_df = tokens_df.select("doc_id", "n_tokens").mapInArrow(
        assign_file_ids, "file int, n_tokens bigint"
    )
    totals = (
        assigned_df.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens")).toArrow()
    )
    sizes = np.zeros(len(boundaries) + 1, np.int64)
    sizes[totals["file"].to_numpy()] = totals["n_tokens"].to_numpy()
    return lengths_to_offsets(sizes)


def _encode(
    tokens_df: DataFrame,
    id_dtype: str,
    code: HuffmanCode,
    block_size: int,
    boundaries: np.ndarray,
    file_offsets: np.ndarray,
) -> DataFrame:
    """Huffman-encode each document into bits and checkpoints, and assign it to an output file."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", 1 << 19):
            ids, counts = from_binaries(batch["ids"], id_dtype)
            data, sizes, checkpoints = code.encode(ids, counts, block_size)
            file_ids = _assign_files(batch, boundaries)
            yield pa.record_batch(
                {
                    "file": file_ids,
                    "file_start": file_offsets[file_ids],
                    "doc_id": batch["doc_id"],
                    "n_tokens": counts,
                    "checkpoints": to_lists(checkpoints, -(-counts // block_size)),
                    "bits": to_binaries(data, sizes),
                }
            )

    return tokens_df.mapInArrow(
        encode_batches,
        "file int, file_start bigint, doc_id bigint, n_tokens bigint, "
        "checkpoints array<bigint>, bits binary",
    )


def _decode(
    batch: pa.RecordBatch, code: HuffmanCode, block_size: int, start: int, stop: int
) -> pa.RecordBatch:
    """Decode the tokens of each stored row whose corpus offsets fall in `[start, stop)`."""
    doc_starts = batch["start"].to_numpy()
    n_tokens = batch["n_tokens"].to_numpy()
    slice_starts = np.maximum(start - doc_starts, 0)
    slice_ends = np.minimum(stop - doc_starts, n_tokens)
    block_counts = -(-slice_ends // block_size) - slice_starts // block_size
    block_idx = expand_ranges(slice_starts // block_size, block_counts)
    doc_idx = np.repeat(np.arange(len(batch)), block_counts)

    data, sizes = from_binaries(batch["bits"])
    checkpoint_idx = (
        lengths_to_offsets(list_lengths(batch["checkpoints"]))[doc_idx] + block_idx
    )
    checkpoints = (
        8 * lengths_to_offsets(sizes)[doc_idx]
        + flat(batch["checkpoints"])[checkpoint_idx]
    )
    ids = code.decode(
        data,
        checkpoints,
        np.minimum(slice_ends[doc_idx] - block_idx * block_size, block_size),
    )
    if (skip_counts := slice_starts % block_size).any():
        ids = np.delete(
            ids,
            expand_ranges(
                lengths_to_offsets(slice_ends - slice_starts + skip_counts)[:-1],
                skip_counts,
            ),
        )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "start": doc_starts + slice_starts,
            "n_tokens": slice_ends - slice_starts,
            "ids": to_binaries(
                ids.astype(ID_TYPE, copy=False), slice_ends - slice_starts
            ),
        }
    )
