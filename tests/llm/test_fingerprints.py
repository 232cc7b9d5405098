"""Tests for fingerprint sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    generate_text,
    shingles,
)
from touchledger.llm import fingerprints
from touchledger.sources.tables import create_local_dataframe


def compare(spark, left, right, fraction=fingerprints.FRACTION):
    texts_df = create_local_dataframe(spark, [(left, right)], "a STRING, b STRING")
    sketches_df = texts_df.select(
        *(fingerprints.sketch(name, fraction).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    return sketches_df.select(
        "*",
        fingerprints.resemblance(a, b).alias("resemblance"),
        fingerprints.containment(a, b, fraction).alias("containment"),
        fingerprints.merge(a, b, fraction).alias("merged"),
    ).first()


@pytest.mark.parametrize("fraction, tolerance", [(1, 1e-12), (1 / 8, 0.06)])
def test_estimates_approximate_exact_values(spark, fraction, tolerance):
    left = generate_text(1, 6000)
    right = mutate_text(left, 2, 400) + generate_text(3, 2000)
    a, b = shingles(left), shingles(right)
    row = compare(spark, left, right, fraction)
    assert len(row.a) == pytest.approx(fraction * len(a), rel=2 * tolerance)
    assert row.resemblance == pytest.approx(len(a & b) / len(a | b), abs=tolerance)
    assert row.containment == pytest.approx(len(a & b) / len(a), abs=tolerance)


def test_containment_detects_passage_in_long_document(spark):
    row = compare(
        spark,
        generate_text(1, 150),
        f"{generate_text(2, 20_000)} {generate_text(1, 150)} {generate_text(3, 20_000)}",
    )
    assert row.containment == 1 and row.resemblance < 0.01


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    tokens = generate_text(1, 900).split()
    comparison = compare(spark, " ".join(tokens[:8]), " ".join(tokens[4:]))
    assert comparison.merged == compare(spark, " ".join(tokens), "").a

    chunks_df = documents(
        spark, [(1, " ".join(tokens[:504])), (1, " ".join(tokens[500:]))]
    )
    merged_df = fingerprints.merge_sketches(
        fingerprints.fingerprint_documents(chunks_df), ["doc_id"]
    )
    assert sorted(row.hash for row in merged_df.collect()) == comparison.merged


def test_handles_short_and_empty_texts(spark):
    assert compare(spark, "Just two", "just\ttwo", 1e-6).resemblance == 1
    assert compare(spark, "Just two", "other words", 1e-6)[2:4] == (0, None)
    assert compare(spark, None, " ") == ([], [], 1, None, [])


def test_handles_edge_cases_and_empty_input(spark):
    rows = fingerprints.fingerprint_documents(
        documents(spark, EDGE_CASE_ROWS), 1
    ).collect()
    expected_sizes = sorted(len(shingles(text)) for _, text in EDGE_CASE_ROWS)
    assert sorted(len(row.sketch) for row in rows) == expected_sizes
    assert fingerprints.fingerprint_documents(documents(spark, [])).collect() == []
