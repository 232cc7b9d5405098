"""Encode documents of any length to SentencePiece ids using a max-plus scan over their chunks.

Text is split into chunks at fixed offsets, even mid-word. The *state* at a chunk boundary is the
piece that covers the first character after it. For each pair of entry and exit states, a chunk's
transfer matrix holds the score of the model's segmentation between the two pieces, or negative
infinity if the model would split either piece. A tree reduction of the matrices over (max, +)
yields the best state at every boundary. Each chunk is then tokenized between its two states.

Every span of an optimal segmentation is itself optimal for the text it covers, so the ids match
those from encoding the whole text at once. A unigram model picks the best of several finite-score
paths, up to ties; a BPE model has only one finite-score path.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import suppress
from functools import cached_property, lru_cache
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from touchledger.llm.arrays import (
    from_binaries,
    lengths_to_offsets,
    to_binaries,
    to_lists,
)
from touchledger.llm.batches import apply_text_udf, ship_package, slices, sanitize_text
from touchledger.sources.scratch import materialize

CHUNK_CHARACTERS = 16_384

# The number of characters of a piece that lie before and after a chunk boundary.
State = tuple[int, int]
Matrix = dict[tuple[State, State], float]

_SPACE = "▁"
_WORD_START = re.compile(f"(?<=[^{_SPACE}])(?={_SPACE})")
_WHOLE_WORDS = re.compile(f"{_WORD_START.pattern}.*{_WORD_START.pattern}", re.DOTALL)
_BOUNDARY_STATE: State = (0, 0)
# Appending these protobuf fields to a serialized model disables `add_dummy_prefix` and
# `remove_extra_whitespaces`, which must not be applied to text fragments.
_FRAGMENT_NORMALIZER_SPEC = b"\x1a\x04\x18\x00\x20\x00"
_CHUNKS_SCHEMA = "array<struct<before: string, body: string, after: string>>"
_MATRIX_SCHEMA = (
    "array<struct<entry: array<bigint>, exit: array<bigint>, score: double>>"
)


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    keep: Sequence[str] = ("doc_id",),
    chunk_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Tokenize each document and return the `keep` columns, `n_chunks` and `ids`.

    Duplicate rows are preserved. Null or empty text yields no ids. Text that fits in one chunk
    needs no scan and is encoded in its input partition; only chunks of longer texts are shuffled.
    """
    model = Path(model_file).read_bytes()
    text_df = docs.select(F.struct(*keep).alias("kept"), sanitize_text().alias("text"))
    is_long = F.length("text") > chunk_characters
    ids = apply_text_udf(lambda texts: _load_model(model).encode(texts), "array<int>")
    short_df = text_df.where(~is_long).select(
        "kept", F.lit(1).alias("n_chunks"), ids.alias("ids")
    )
    long_df = _encode_in_chunks(text_df.where(is_long), model, chunk_characters)
    return short_df.unionByName(long_df).select("kept.*", "n_chunks", "ids")


def decode_pieces(ids: Column | str, model_file: str | Path) -> Column:
    """Decode each array of token ids to text. Null arrays decode to null."""
    ship_package(SparkSession.active())
    model = Path(model_file).read_bytes()
    return F.arrow_udf(lambda id_lists: _load_model(model).decode(id_lists), "string")(
        ids
    )


def find_best_path(matrices: Sequence[Matrix]) -> list[tuple[State, State]]:
    """Find each chunk's optimal entry and exit states by tree reduction and backtracking."""
    if len(matrices) == 1:
        return [max(matrices[0], key=matrices[0].get)]
    products = [
        _max_plus_product(*matrices[i : i + 2]) for i in range(0, len(matrices) - 1, 2)
    ]
    parent_path = find_best_path(
        [*(matrix for matrix, _ in products), *matrices[2 * len(products) :]]
    )
    path = []
    for (entry, exit_), (_, backpointers) in zip(parent_path, products, strict=False):
        path += [
            (entry, backpointers[entry, exit_]),
            (backpointers[entry, exit_], exit_),
        ]
    return path + parent_path[len(products) :]


def _max_plus_product(
    left: Matrix, right: Matrix
) -> tuple[Matrix, dict[tuple[State, State], State]]:
    """Return the max-plus product and, for each cell, the best intermediate state."""
    scores, backpointers = {}, {}
    for ((entry, mid), left_score), ((right_entry, exit_), right_score) in product(
        left.items(), right.items()
    ):
        if mid == right_entry and left_score + right_score > scores.get(
            (entry, exit_), -np.inf
        ):
            scores[entry, exit_], backpointers[entry, exit_] = (
                left_score + right_score,
                mid,
            )
    return scores, backpointers


def _encode_in_chunks(df: DataFrame, model: bytes, chunk_characters: int) -> DataFrame:
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _load_model(model).chunks(text, chunk_characters)
                for text in texts.to_pylist()
            ]
        )

    def build_matrices(chunks):
        # Runs of one character have the most boundary states, but their chunks repeat, so cache them.
        get_matrix = lru_cache(_load_model(model).transfer_matrix)
        matrices = (get_matrix(**chunk.as_py()).items() for chunk in chunks)
        return pa.array(
            [
                [{"entry": a, "exit": b, "score": score} for (a, b), score in cells]
                for cells in matrices
            ]
        )

    def compute_overhangs(doc_table):
        doc_table = doc_table.sort_by("place")
        matrices = [
            {
                (tuple(cell["entry"]), tuple(cell["exit"])): cell["score"]
                for cell in matrix
            }
            for matrix in doc_table["matrix"].to_pylist()
        ]
        overhangs = [[entry[0], exit_[0]] for entry, exit_ in find_best_path(matrices)]
        return doc_table.select(["serial", "place"]).append_column(
            "overhangs", pa.array(overhangs)
        )

    def tokenize_chunks(chunks, overhangs):
        pairs = zip(chunks, overhangs.to_pylist(), strict=True)
        texts = pa.array(
            [_text_between_cuts(chunk.as_py(), *overhang) for chunk, overhang in pairs]
        )
        return pa.concat_arrays(
            [_load_model(model).segment(texts[batch]) for batch in slices(texts)]
        )

    indexed_df = df.withColumn("serial", F.monotonically_increasing_id())
    chunk_cols = F.posexplode(apply_text_udf(split_texts, _CHUNKS_SCHEMA)).alias(
        "place", "chunk"
    )
    chunks_df = materialize(
        indexed_df.select("serial", "kept", chunk_cols), "text-chunks"
    )
    paths_df = (
        chunks_df.select(
            "serial",
            "place",
            F.arrow_udf(build_matrices, _MATRIX_SCHEMA)("chunk").alias("matrix"),
        )
        .groupBy("serial")
        .applyInArrow(
            compute_overhangs, "serial bigint, place int, overhangs array<bigint>"
        )
    )
    ids = F.arrow_udf(tokenize_chunks, "array<int>")("chunk", "overhangs")
    return (
        chunks_df.join(paths_df, ["serial", "place"])
        .select("serial", "kept", F.struct("place", ids.alias("ids")).alias("part"))
        .groupBy("serial")
        .agg(
            F.first("kept").alias("kept"),
            F.count("*").cast("int").alias("n_chunks"),
            F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias("ids"),
        )
        .drop("serial")
    )


def _text_between_cuts(
    chunk: dict[str, str], entry_overhang: int, exit_overhang: int
) -> str:
    """Return the text from the chunk's entry piece (inclusive) to its exit piece (exclusive)."""
    text = chunk["before"] + chunk["body"]
    return text[len(chunk["before"]) - entry_overhang : len(text) - exit_overhang]


@lru_cache(maxsize=1)
def _load_model(model: bytes) -> _Model:
    return _Model(model)


class _Model:
    """SentencePiece model wrapper that supports both full texts and fragments."""

    def __init__(self, model: bytes):
        self.whole = SentencePieceProcessor(model_proto=model)
        self._model = model

    @cached_property
    def _fragments(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._model + _FRAGMENT_NORMALIZER_SPEC
        )

    @cached_property
    def _pieces(self) -> list[str]:
        return [
            self.whole.id_to_piece(piece_id)
            for piece_id in range(self.whole.vocab_size())
        ]

    @cached_property
    def _scores(self) -> np.ndarray:
        return np.array(
            [self.whole.get_score(piece_id) for piece_id in range(len(self._pieces))]
        )

    @cached_property
    def _widths(self) -> np.ndarray:
        """Character count per id. UTF-8 leading bytes count as 1 and continuation bytes as 0."""
        widths = np.array([len(piece) for piece in self._pieces])
        byte_ids = [
            piece_id for piece_id in range(len(widths)) if self.whole.is_byte(piece_id)
        ]
        if not byte_ids:
            raise ValueError(
                "Cutting texts into chunks needs a model with byte fallback."
            )
        widths[byte_ids] = [
            int(self._pieces[piece_id][1:-1], 16) >> 6 != 0b10 for piece_id in byte_ids
        ]
        return widths

    @cached_property
    def _parts_words(self) -> bool:
        return not any(_WORD_START.search(piece) for piece in self._pieces)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Decoded bytes for each id when it is not at the start of the text."""

        def decode_to_bytes(piece_id: int) -> bytes:
            if self.whole.is_byte(piece_id):
                return bytes([int(self._pieces[piece_id][1:-1], 16)])
            if self.whole.is_control(piece_id) or self.whole.is_unknown(piece_id):
                return self.whole.decode([piece_id]).encode()
            return self._pieces[piece_id].replace(_SPACE, " ").encode()

        return pa.array(map(decode_to_bytes, range(len(self._pieces))), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Normalize full texts and encode them to token ids."""
        return self.segment(
            pa.array(map(self.whole.normalize, texts.to_pylist()), pa.string())
        )

    def segment(self, texts: pa.Array) -> pa.ListArray:
        """Encode normalized texts to token ids, tokenizing each distinct word only once."""
        data, sizes = from_binaries(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[lengths_to_offsets(sizes)] = True
        if self._parts_words:
            first_byte, second_byte, third_byte = _SPACE.encode()
            spaces = np.flatnonzero(data == first_byte)
            spaces = spaces[
                (data[spaces + 1] == second_byte) & (data[spaces + 2] == third_byte)
            ]
            is_boundary[spaces[np.diff(spaces, prepend=-4) > 3]] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            to_binaries(data, np.diff(boundaries)).view(pa.string()).dictionary_encode()
        )
        id_lists = self._fragments.encode(words.dictionary.to_pylist(), num_threads=1)
        lengths = np.fromiter(map(len, id_lists), np.int64)
        ids_by_word = to_lists(np.fromiter(chain(*id_lists), np.int32), lengths).take(
            words.indices
        )
        offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(boundaries, lengths_to_offsets(sizes))
        ]
        return to_lists(ids_by_word.values, np.diff(offsets))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        rows = id_lists.to_numpy(zero_copy_only=False)
        return pa.array(
            (None if ids is None else self._text_of(ids) for ids in rows), pa.string()
        )

    def _text_of(self, ids: np.ndarray) -> str:
        """Decode one id sequence, deferring to the model for the first token and invalid UTF-8."""
        prefix = self.whole.decode(ids[:1].tolist())
        if prefix.strip("\ufffd"):
            with suppress(UnicodeDecodeError):
                return (
                    prefix
                    + from_binaries(self._spellings.take(ids[1:]))[0].tobytes().decode()
                )
        return self.whole.decode(ids.tolist())

    def chunks(self, text: str, size: int) -> list[dict[str, str]]:
        """Normalize and chunk the text, keeping enough context on each side for the longest piece."""
        text, max_width = self.whole.normalize(text), int(self._widths.max())
        return [
            {
                "before": text[max(start - max_width + 1, 0) : start],
                "body": text[start : start + size],
                "after": text[start + size : start + size + max_width],
            }
            for start in range(0, max(len(text), 1), size)
        ]

    def transfer_matrix(self, before: str, body: str, after: str) -> Matrix:
        """Return the finite cells of a chunk's transfer matrix, up to a shared additive constant."""
        if self._parts_words:
            # No piece crosses a word boundary, so complete words add the same score to every cell.
            body = _WHOLE_WORDS.sub("", body, count=1)
        text = before + body + after
        body_start = len(before)
        body_end = len(before + body)
        entry_states = self._states(text, body_start) if before else {_BOUNDARY_STATE}
        exit_states = self._states(text, body_end) if after else {_BOUNDARY_STATE}
        matrix = {}
        for n_before, n_after in product(
            {s[0] for s in entry_states}, {s[1] for s in exit_states}
        ):
            ids = np.array(
                self._fragments.encode(
                    text[body_start - n_before : body_end + n_after]
                ),
                int,
            )
            ids = ids[self._widths[ids] > 0]
            entry = (
                (n_before, int(self._widths[ids[0]]) - n_before)
                if before
                else _BOUNDARY_STATE
            )
            exit_ = (
                (int(self._widths[ids[-1]]) - n_after, n_after)
                if after
                else _BOUNDARY_STATE
            )
            if entry in entry_states and exit_ in exit_states:
                matrix[entry, exit_] = float(
                    self._scores[ids[:-1] if after else ids].sum()
                )
        return matrix

    def _states(self, text: str, boundary: int) -> set[State]:
        """Return the states of all pieces that could cover the character after the boundary."""
        max_width = int(self._widths.max())
        unk_id = self.whole.unk_id()
        return {(0, 1)} | {
            (n_before, n_after)
            for n_before in range(min(max_width, boundary + 1))
            for n_after in range(1, min(max_width - n_before, len(text) - boundary) + 1)
            if self.whole.piece_to_id(text[boundary - n_before : boundary + n_after])
            != unk_id
        }
