"""Encode text as token IDs using a `tokenizers` vocabulary file.

IDs are serialized as one binary value per document, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from pathlib import Path
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from touchledger.llm.arrays import from_binaries, lengths_to_offsets, to_binaries
from touchledger.llm.batches import slices

ID_TYPE = "<u4"
# Preferred batch size for encoding: larger batches contain more repeated words to deduplicate.
ENCODE_BATCH_BYTES = 8 << 20

_WORD_CACHE_SIZE = 500_000
_WORD_BATCH_SIZE = 10_000
_SPLIT_BATCH_BYTES = 1 << 18
_TO_SPACES = bytes.maketrans(whitespace.encode(), b" " * len(whitespace))
_IS_TRAILING_PUNCTUATION = bytes(byte in b'!"#$%&()*+,-./:;?' for byte in range(256))
_ASCII_LETTERS = np.frombuffer(ascii_letters.encode(), np.uint8)
_ACCENTED_LETTERS = np.frombuffer("ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ".encode(), ">u2")
_PROBE_TEXT = "Two  words,\nthen (é)!?\tIt's 12.5% end."
_CLIP_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers and pre-tokenizers that map each letter independently and never split a run of letters.
_CHAR_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _CLIP_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin through Arabic. Some higher code points, such as Hangul, compose with adjacent characters.
_ALPHABET = "".join(map(chr, range(0x800)))


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder` (default: the TOKENIZER_DIR environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Build an encoder from a vocabulary file's contents, cached per worker across tasks."""
    return Encoder(definition)


class Encoder:
    """Encodes whole texts exactly as the tokenizer does, without adding special tokens.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes words independently.
    Each distinct word is then tokenized only once, which is several times faster, and words whose
    letters are all covered by `_spellings` go directly to the model. Other tokenizers receive the
    full texts unchanged.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1
        self._known = pa.record_batch(
            [[], []], pa.schema({"word": "string", "ids": "binary"})
        )
        config = json.loads(definition)
        probe = pa.array([_PROBE_TEXT])
        has_word_suffix = bool(config.pop("model").get("end_of_word_suffix"))
        char_map = _spellings(self._tokenizer, config)
        self._letters = "".join(char_map)
        self._spelled = [char_map.get(character, character) for character in _ALPHABET]
        self._by_word = has_word_suffix and self._word_by_word(probe) == self._whole(
            probe
        )

    def encode(self, texts: pa.Array, eos_id: int) -> pa.BinaryArray:
        """Return the token IDs of each text, with `eos_id` appended."""
        ids = self._word_by_word(texts) if self._by_word else self._whole(texts)
        return pc.binary_join_element_wise(
            ids, np.array(eos_id, ID_TYPE).tobytes(), b""
        )

    def _whole(self, texts: pa.Array) -> pa.BinaryArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )

    def _word_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each distinct word once and concatenate the results per text."""
        words, counts = _pretokenize_in_batches(texts.fill_null(""))
        _, offsets, ids = (
            self._remembered(words.dictionary).take(words.indices).buffers()
        )
        offsets = pa.py_buffer(
            np.frombuffer(offsets, np.int32)[lengths_to_offsets(counts)]
        )
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, ids])

    def _remembered(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token IDs of distinct words, using an LRU cache."""
        hit_idx = pc.index_in(self._known["word"], words)
        miss_idx = np.setdiff1d(
            np.arange(len(words)), hit_idx.drop_null(), assume_unique=True
        )
        miss_batches = np.array_split(miss_idx, len(miss_idx) // _WORD_BATCH_SIZE + 1)
        new_ids = pa.concat_arrays(
            [self._each(words.take(batch)) for batch in miss_batches]
        )
        new_entries = pa.record_batch(
            [words.take(miss_idx), new_ids], self._known.schema
        )
        hit_entries, unused_entries = (
            self._known.filter(mask) for mask in (hit_idx.is_valid(), hit_idx.is_null())
        )
        recent_first = pa.concat_batches([hit_entries, new_entries, unused_entries])
        self._known = recent_first[:_WORD_CACHE_SIZE]
        return recent_first["ids"].take(
            np.argsort(np.concatenate([hit_idx.drop_null(), miss_idx]))
        )

    def _each(self, words: pa.Array) -> pa.BinaryArray:
        """Encode each word, bypassing the full pipeline if it contains only known letters."""
        words = pc.ascii_trim_whitespace(words)
        only_letters = pc.equal(pc.utf8_ltrim(words, self._letters), "")
        use_fast_path = np.asarray(pc.and_(only_letters, pc.not_equal(words, "")))
        fast_idx = np.flatnonzero(use_fast_path)
        slow_idx = np.flatnonzero(~use_fast_path)
        ids = pa.concat_arrays(
            [self._by_model(words.take(fast_idx)), self._whole(words.take(slow_idx))]
        )
        return ids.take(np.argsort(np.concatenate([fast_idx, slow_idx])))

    def _by_model(self, words: pa.Array) -> pa.BinaryArray:
        normalized_words = " ".join(np.asarray(words)).translate(self._spelled).split()
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in normalized_words:
            for token in tokenize(word):
                ids.append(token.id)
            offsets.append(len(ids))
        return to_binaries(np.array(ids, ID_TYPE), np.diff(offsets))


def _spellings(tokenizer: Tokenizer, config: dict) -> dict[str, str]:
    """Map each letter to its normalized model input, or return {} if that may depend on the word.

    Normalization and pre-tokenization cost more than the model, so they are precomputed per letter.
    """
    normalizers = (config.get("normalizer") or {}).get("normalizers")
    pretokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers")
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        not (normalizers and pretokenizers)
        or any(
            step not in _CHAR_LEVEL_NORMALIZERS for step in normalizers + pretokenizers
        )
        or any(set(token.content).isdisjoint(punctuation) for token in added_tokens)
    ):
        return {}
    normalize = tokenizer.normalizer.normalize_str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    prefixed_splits = {
        letter: split(normalize(f"a{letter}"))
        for letter in filter(str.isalpha, _ALPHABET)
    }
    return {
        letter: parts[0][0][1:]
        for letter, parts in prefixed_splits.items()
        if len(parts) == 1
    }


def _pretokenize_in_batches(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words and per-text word counts, batching to limit memory use."""
    batches = [texts[rows] for rows in slices(texts, _SPLIT_BATCH_BYTES)] or [texts]
    words, counts = zip(*map(_pretokenize, batches), strict=True)
    return pa.chunked_array(words).dictionary_encode().combine_chunks(), np.concatenate(
        counts
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return the words of all texts, including leading spaces, and the word count per text.

    Punctuation after a word's last letter is split off to reduce the number of distinct words.
    """
    data, sizes = from_binaries(texts)
    normalized = data.tobytes().translate(_TO_SPACES)
    text_offsets = lengths_to_offsets(sizes)
    data = np.frombuffer(normalized, np.uint8)
    is_boundary = np.append(data == ord(" "), False)
    is_boundary[1:] &= data != ord(" ")
    is_boundary[text_offsets] = True

    punct_starts, punct_ends = _find_true_runs(
        normalized.translate(_IS_TRAILING_PUNCTUATION)
    )
    punct_starts = punct_starts[is_boundary[punct_ends] & (punct_starts >= 2)]
    prev_byte = data[punct_starts - 1]
    prev_two_bytes = data[punct_starts - 2].astype(np.uint16) << 8 | prev_byte
    is_boundary[
        punct_starts[
            np.isin(prev_byte, _ASCII_LETTERS)
            | np.isin(prev_two_bytes, _ACCENTED_LETTERS)
        ]
    ] = True

    word_offsets = np.flatnonzero(is_boundary)
    buffers = [
        None,
        pa.array(word_offsets, pa.int32()).buffers()[1],
        pa.py_buffer(normalized),
    ]
    words = pa.Array.from_buffers(pa.string(), len(word_offsets) - 1, buffers)
    return words, np.diff(np.searchsorted(word_offsets, text_offsets))


def _find_true_runs(flags: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of true flags."""
    edges = np.flatnonzero(
        np.diff(np.frombuffer(flags, bool), prepend=False, append=False)
    )
    return edges[::2], edges[1::2]
