"""Tests for chunked encoding against SentencePiece's encoding of the full text."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from touchledger.llm.sentence_pieces import find_best_path, decode_pieces, encode_pieces
from touchledger.llm.tokens import vocabulary_file
from touchledger.sources.tables import create_local_dataframe

MODEL = vocabulary_file("piece_bpe_32k.model")
CHUNKING_EDGE_CASES = [
    generate_text(1, 200),
    generate_text(2, 200).replace(" ", ""),
    "a" * 150 + " " * 70 + "-" * 90 + "=" * 33,
    "漢字かな😀\U00010348\x00\n\t" * 20,
    "  two leading spaces and a trailing one, over several chunks of text ",
]


@pytest.mark.parametrize(
    "rows, size", [(EDGE_CASE_ROWS, 16_384), (EDGE_CASE_ROWS[:11], 3), ([], 29)]
)
def test_chunked_encoding_matches_sentencepiece_and_round_trips(spark, rows, size):
    rows = [*rows, *enumerate(CHUNKING_EDGE_CASES)]
    model = SentencePieceProcessor(model_file=str(MODEL))
    encoded_df = encode_pieces(documents(spark, rows), MODEL, chunk_characters=size)
    result = encoded_df.withColumn("text", decode_pieces("ids", MODEL)).collect()
    expected = Counter(
        (doc_id, *model.encode(text or ""), text or "") for doc_id, text in rows
    )
    assert Counter((row.doc_id, *row.ids, row.text) for row in result) == expected
    assert max(row.n_chunks for row in result) > 8


def test_unigram_segmentation_is_optimal(spark, tmp_path):
    # The appended protobuf fields set the model type to unigram, keeping the same pieces and scores.
    (tmp_path / "unigram.model").write_bytes(MODEL.read_bytes() + b"\x12\x02\x18\x01")
    model = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    text = generate_text(3, 60).replace(" ", "")
    docs = documents(spark, [(1, text)])
    (row,) = encode_pieces(
        docs, tmp_path / "unigram.model", chunk_characters=17
    ).collect()
    assert model.decode(row.ids) == text
    assert sum(map(model.get_score, row.ids)) == sum(
        map(model.get_score, model.encode(text))
    )


@pytest.mark.parametrize("chunks", [1, 2, 5, 6])
def test_best_path_matches_brute_force(chunks):
    rng = random.Random(chunks)
    transitions = list(product(range(3), repeat=2))
    matrices = [
        {transition: rng.random() for transition in transitions} for _ in range(chunks)
    ]
    paths = (list(pairwise(states)) for states in product(range(3), repeat=chunks + 1))
    assert find_best_path(matrices) == max(
        paths, key=lambda path: sum(map(dict.get, matrices, path))
    )


def test_handles_empty_input_and_null_ids(spark):
    assert encode_pieces(documents(spark, []), MODEL).collect() == []
    null_ids_df = spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS ids")
    assert null_ids_df.select(decode_pieces("ids", MODEL)).first()[0] is None


def test_decoding_random_ids_matches_sentencepiece(spark):
    model = SentencePieceProcessor(model_file=str(MODEL))
    rng = random.Random(0)
    edge_case_ids = [0, 1, 2, *model.encode("  a\U00010348b\n ")]
    id_sequences = [rng.choices(edge_case_ids, k=rng.randrange(7)) for _ in range(2000)]
    df = create_local_dataframe(
        spark, [(ids,) for ids in id_sequences], "ids ARRAY<INT>"
    )
    decoded = df.select("ids", decode_pieces("ids", MODEL)).collect()
    assert all(text == model.decode(ids) for ids, text in decoded)
