"""Tests for the toxicity and quality classifiers on held-out documents."""

import random

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from touchledger.llm import quality, queries, toxicity
from touchledger.sources.tables import create_local_dataframe

# Synthetic placeholders for abusive words.
INSULTS = ("grobnik", "fuzzwhack", "snarglepox", "qwixjab")
BLANK_IDS = (9001, 9002, 9003)


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id BIGINT, label INT")


def make_toxic_text(seed):
    rng = random.Random(seed)
    tokens = generate_text(seed, 150).split()
    for insult in rng.sample(INSULTS, 3):
        tokens.insert(
            rng.randrange(len(tokens)), rng.choice([insult, f"{insult.upper()}!"])
        )
    return " ".join(tokens)


def make_low_quality_text(seed):
    """Generate deliberately corrupted synthetic text."""
    tokens = words(seed, 80)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:1] * 80)][
        seed % 3
    ]


def test_toxicity_flags_only_toxic_documents(spark):
    rows = [
        (n, make_toxic_text(n) if n % 6 == 0 else generate_text(n, 20 + n))
        for n in range(400)
    ]
    embedded_toxic_row = (
        600,
        f"{generate_text(1, 9000)} {make_toxic_text(2)} {generate_text(3, 9000)}",
    )
    label_rows = [(n, int(n % 6 == 0)) for n in range(300)] + [
        (0, 0),
        (None, 1),
        (301, None),
    ]
    docs = documents(spark, [*rows, embedded_toxic_row, *EDGE_CASE_ROWS])
    model, scores = toxicity.fit_toxicity(
        docs, labels(spark, label_rows), max_examples=200
    )
    scores = scores.collect()
    assert len(scores) == 401 + len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in scores if row.score >= 0.5} == {
        *range(0, 400, 6),
        600,
    }
    assert [row.score for row in scores if row.doc_id in BLANK_IDS] == [0, 0, 0]
    assert docs.where(model.score() >= 0.5).count() == 68


@pytest.mark.parametrize("known", [[], [(9004, 0)], [(9004, 1)]])
def test_toxicity_keeps_all_rows_with_insufficient_labels(spark, known):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered_df = toxicity.drop_toxic(docs, labels(spark, known))
    assert filtered_df.dtypes == docs.dtypes and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("good_in_ten", [2, 5, 9])
def test_quality_learns_scores_and_prior_without_negative_labels(spark, good_in_ten):
    low_quality_ids = {n for n in range(900) if n % 10 >= good_in_ten}
    rows = [
        (
            n,
            (
                make_low_quality_text(n)
                if n in low_quality_ids
                else generate_text(n, 10 + n % 200)
            ),
        )
        for n in range(900)
    ]
    trusted_labels = [(n, 1) for n in range(400) if n not in low_quality_ids] + [
        (1, 1),
        (None, 1),
    ]
    model, scores = quality.fit_quality(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, trusted_labels)
    )
    assert model.prior == pytest.approx(good_in_ten / 10, abs=0.03)
    scores = scores.collect()
    assert len(scores) == 900 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    rejected_ids = {row.doc_id for row in scores if row.score < quality.CUTOFF}
    assert rejected_ids & set(range(900)) == low_quality_ids
    assert rejected_ids >= set(BLANK_IDS) and 9007 not in rejected_ids


def test_quality_without_trusted_documents_drops_only_blank_texts(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered_df = quality.drop_low_quality(docs, labels(spark, []))
    assert (
        filtered_df.dtypes == docs.dtypes
        and filtered_df.count() == len(EDGE_CASE_ROWS) - 4
    )


def test_quality_keeps_all_rows_of_clean_corpus(spark):
    docs = documents(spark, [(n, generate_text(n, 3 + n % 90)) for n in range(500)])
    assert (
        quality.drop_low_quality(
            docs, labels(spark, [(n, 1) for n in range(90)])
        ).count()
        == 500
    )


@pytest.mark.parametrize("fit", [toxicity.fit_toxicity, quality.fit_quality])
def test_empty_input_returns_no_scores(spark, fit):
    assert fit(documents(spark, []), labels(spark, [(1, 1)]))[1].collect() == []


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.toxicity_scores, "toxic", 0.85),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_held_out_accuracy_per_class(spark, data_root, query, label, least):
    sf_dir = str(data_root / "sf0.1")
    predictions_df = query(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id"
    )
    evaluation_df = predictions_df.where("held_out").selectExpr(
        label, f"int(predicted = {label}) AS right"
    )
    assert all(
        accuracy >= least
        for _, accuracy in evaluation_df.groupBy(label).avg("right").collect()
    )
