"""Tests for token encoding, sequence packing and token files against the reference tokenizer."""

import heapq
import json
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from touchledger.llm import packing
from touchledger.llm.huffman import HuffmanCode, code_lengths
from touchledger.llm.token_files import read_token_files, write_token_files
from touchledger.llm.tokens import Encoder, vocabulary_file
from touchledger.sources.tables import create_local_dataframe

WORD_VOCABULARY_FILE = vocabulary_file("word_bpe_49k.json")
ROWS = [*((n, generate_text(n, 3 * n)) for n in range(120)), *EDGE_CASE_ROWS]
EDGE_CASE_FRAGMENTS = [
    *"aZé.,!?';()<| \n\t\x1c ̸́İßΣ7😀",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_file(str(WORD_VOCABULARY_FILE))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


def unpack_ids(ids):
    return tuple(np.frombuffer(ids, "<u4").tolist())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer(name):
    tokenizer_json = vocabulary_file(name).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        expected = [
            (*tokenizer.encode(text, add_special_tokens=False).ids, 5) for text in texts
        ]
        assert [
            unpack_ids(ids) for ids in encoder.encode(pa.array(texts), 5).to_pylist()
        ] == expected

    assert_ids_match()


def assert_matches_tokenizer(encoder, tokenizer_json, texts):
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = encoder.encode(pa.array(texts, pa.string()), 5).to_pylist()
    assert [unpack_ids(ids) for ids in actual] == [
        (*encoding.ids, 5) for encoding in encodings
    ]


def test_alphabetic_words_skip_per_word_normalization_and_splitting(monkeypatch):
    tokenizer_json = WORD_VOCABULARY_FILE.read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    slow_path_words = set()
    slow_path = encoder._whole

    def slow_path_spy(words):
        slow_path_words.update(words.to_pylist())
        return slow_path(words)

    monkeypatch.setattr(encoder, "_whole", slow_path_spy)
    texts = [generate_text(seed, 2000).replace(".", ";") for seed in range(50)]
    assert_matches_tokenizer(
        encoder, tokenizer_json, [*texts, "Größe!! ÉTÉ été),\tΟΔΟΣ Слово it's 42"]
    )
    assert slow_path_words == {";", "!!", "),", "it's", "42"}


def test_encoder_matches_tokenizer_for_unicode_letters_in_context():
    tokenizer_json = WORD_VOCABULARY_FILE.read_text("utf-8")
    rng = random.Random(0)
    letters = [letter for letter in map(chr, range(0x2200)) if letter.isalpha()]
    texts = [
        f"{letter} a{letter}, {letter}Z {''.join(rng.choices(letters[i : i + 120], k=4))}"
        for i, letter in enumerate(letters)
    ]
    assert_matches_tokenizer(Encoder(tokenizer_json), tokenizer_json, texts)


@pytest.mark.parametrize("rule", ["replacement", "split", "added token"])
def test_encoder_applies_multi_character_rules(rule):
    config = json.loads(WORD_VOCABULARY_FILE.read_text("utf-8"))
    pattern = {"String": "kilo"}
    if rule == "replacement":
        step = {"type": "Replace", "pattern": pattern, "content": "k"}
        config["normalizer"]["normalizers"].append(step)
    elif rule == "split":
        step = {
            "type": "Split",
            "pattern": pattern,
            "behavior": "Isolated",
            "invert": False,
        }
        config["pre_tokenizer"]["pretokenizers"].insert(0, step)
    else:
        added_tokens = config["added_tokens"]
        added_tokens.append(
            {**added_tokens[-1], "id": added_tokens[-1]["id"] + 1, "content": "kilomu"}
        )
    tokenizer_json = json.dumps(config)
    assert_matches_tokenizer(
        Encoder(tokenizer_json),
        tokenizer_json,
        ["bakilomu kilo", generate_text(1, 2000)],
    )


@pytest.mark.parametrize(
    "texts", [[], ["", ""], [" "], ["ab", ".", "", "cd!", "?e ", " ", "\nf."]]
)
def test_words_do_not_cross_text_boundaries(texts):
    tokenizer_json = WORD_VOCABULARY_FILE.read_text("utf-8")
    assert_matches_tokenizer(Encoder(tokenizer_json), tokenizer_json, texts)


@given(st.lists(st.integers(1, 16)))
def test_best_fit_selects_tightest_bin(lengths):
    free_space = {}
    for length, bin_id, offset in zip(
        lengths, *packing.best_fit(lengths, 16), strict=True
    ):
        min_space = min(
            (space for space in free_space.values() if space >= length), default=16
        )
        assert free_space.get(bin_id, 16) == min_space == 16 - offset
        free_space[bin_id] = min_space - length


@pytest.mark.parametrize("shard_pieces", [100_000, 150])
def test_packing_preserves_all_tokens_without_gaps(spark, tokenize, shard_pieces):
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, ROWS), WORD_VOCABULARY_FILE, 1, 256
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "0 AS offset", "0 AS serial"), 256, shard_pieces
    )
    rows = packed_df.collect()
    expected = Counter(
        (doc_id, start // 256, start, ids[start : start + 256])
        for doc_id, ids in ((doc_id, tokenize(text)) for doc_id, text in ROWS)
        for start in range(0, len(ids), 256)
    )
    assert (
        Counter((row.doc_id, row.piece, row.start, unpack_ids(row.ids)) for row in rows)
        == expected
    )

    sequences = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            4 * row.offset == len(sequences[row.sequence_id]) <= 4 * (256 - row.length)
        )
        sequences[row.sequence_id] += row.ids
    assert len(sequences) <= 1.03 * math.ceil(sum(row.length for row in rows) / 256)
    assembled = packing.assemble_sequences(packed_df).collect()
    assert {row.sequence_id: row.ids for row in assembled} == sequences


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        packing.pack_pieces(
            packing.tokenize_into_pieces(documents(spark, []), WORD_VOCABULARY_FILE, 1)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="length"):
        packing.pack_pieces(
            create_local_dataframe(spark, [(1, 9)], "doc_id BIGINT, length BIGINT"), 8
        )


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=7), st.integers(3, 5))
def test_length_limited_code_is_optimal(counts, max_bits):
    min_cost = min(
        np.dot(sorted(counts, reverse=True), lengths)
        for lengths in combinations_with_replacement(
            range(1, max_bits + 1), len(counts)
        )
        if sum(Fraction(1, 2**length) for length in lengths) <= 1
    )
    lengths = code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and np.dot(counts, lengths) == min_cost


def test_large_length_limit_matches_huffman_cost():
    counts = random.Random(0).choices(range(1, 5000), k=3000)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        heapq.heappush(heap, merged := heapq.heappop(heap) + heapq.heappop(heap))
        cost += merged
    assert np.dot(counts, code_lengths(np.array(counts), 25)) == cost


@settings(deadline=None)
@given(st.lists(st.integers(0, 39), min_size=1), st.sampled_from([6, 12, 20]))
def test_blocks_decode_independently(ids, max_bits):
    code = HuffmanCode(
        code_lengths(np.isin(np.arange(40), ids) * 2 ** np.arange(40), max_bits)
    )
    data, _, checkpoints = code.encode(np.array(ids), np.array([len(ids)]), 4)
    for block, checkpoint in enumerate(checkpoints):
        expected_ids = ids[4 * block : 4 * block + 4]
        assert (
            code.decode(
                data, np.array([checkpoint]), np.array([len(expected_ids)])
            ).tolist()
            == expected_ids
        )


def test_token_files_round_trip_in_order(spark, tokenize, tmp_path):
    write_token_files(
        documents(spark, ROWS),
        str(tmp_path),
        WORD_VOCABULARY_FILE,
        1,
        11,
        16,
        file_tokens=20_000,
    )
    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = Counter((doc_id, tokenize(text)) for doc_id, text in ROWS)
    assert Counter((row.doc_id, unpack_ids(row.ids)) for row in rows) == expected
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    stored_tables = [
        pq.read_table(path) for path in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    stored_doc_ids = [
        doc_id for table in stored_tables for doc_id in table["doc_id"].to_pylist()
    ]
    assert len(stored_tables) > 3 and stored_doc_ids == [row.doc_id for row in rows]
    assert stored_doc_ids == [None, None, *sorted(stored_doc_ids[2:])]

    token_stream = b"".join(row.ids for row in rows)
    for start, stop in [(0, 1), (1003, 2507), (50_001, 50_002), (7, 7)]:
        range_rows = (
            read_token_files(spark, str(tmp_path), start, stop)
            .orderBy("start")
            .collect()
        )
        assert (
            b"".join(row.ids for row in range_rows)
            == token_stream[4 * start : 4 * stop]
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_token_files_handle_zero_or_one_distinct_token(spark, tmp_path, rows):
    write_token_files(documents(spark, rows), str(tmp_path), WORD_VOCABULARY_FILE, 1)
    result = read_token_files(spark, str(tmp_path)).collect()
    assert [(row.start, unpack_ids(row.ids)) for row in result] == [
        (0, (1,)),
        (1, (1,)),
    ][: len(rows)]
