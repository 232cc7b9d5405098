"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    mutate_text,
    generate_text,
    shingles,
)
from touchledger.llm import shared_shingles
from touchledger.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard


def expected(rows, threshold_pct=75):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text) for _, text in rows]

    def is_similar(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    return Counter(
        zip(
            ids,
            map(len, shingle_sets),
            *brute_force_components(ids, is_similar),
            strict=True,
        )
    )


def collect_clusters(docs, **options):
    clusters_df = cluster_by_jaccard(docs, **options)
    return Counter(map(tuple, clusters_df.drop("text_key", "class_key").collect()))


def make_skewed_corpus():
    """Build a dense cluster, an edit chain, exact duplicates and unrelated texts sharing a passage."""
    near_duplicates = [
        mutate_text(generate_text("family", 120), seed, seed % 6) for seed in range(260)
    ]
    edit_chain = [generate_text("chain", 100)]
    for step in range(40):
        edit_chain.append(mutate_text(edit_chain[-1], step, 2))
    passage = generate_text("passage", 60)
    overlapping_texts = [
        f"{generate_text(seed, seed % 40)} {passage}" for seed in range(80)
    ]
    texts = [
        *near_duplicates,
        *edit_chain,
        *overlapping_texts,
        *[generate_text("copy")] * 30,
        generate_text("copy").upper(),
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "percent, task_sets", [(75, 2048), (75, 100), (50, 2048), (100, 2048)]
)
def test_link_counts_and_clusters_match_brute_force(spark, percent, task_sets):
    rows = make_skewed_corpus()
    result = collect_clusters(
        documents(spark, rows), threshold=percent / 100, task_sets=task_sets
    )
    assert result == expected(rows, percent)


def test_skewed_duplicate_groups_match_brute_force(splitting_spark):
    near_duplicates = [
        mutate_text(generate_text("family", 120), seed, 1) for seed in range(20)
    ]
    rows = [
        *enumerate(
            [
                *near_duplicates,
                *[generate_text("copy")] * 20,
                generate_text(1),
                generate_text(1),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    assert collect_clusters(documents(splitting_spark, rows)) == expected(rows)


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(45)]
    rows = [
        (1, " ".join(tokens[:34])),
        (2, " ".join(tokens[:44])),
        (3, " ".join(tokens[:33:-1])),
    ]
    assert collect_clusters(documents(spark, rows)) == Counter(
        [(1, 30, 1, 1), (2, 40, 1, 1), (3, 7, 0, 3)]
    )
    rows[1] = (2, " ".join(tokens))
    assert collect_clusters(documents(spark, rows)) == Counter(
        [(1, 30, 0, 1), (2, 41, 0, 2), (3, 7, 0, 3)]
    )


def test_sample_with_many_chunks_and_buckets_matches_brute_force(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(shared_shingles, "BUCKET_TEXT_BYTES", 50_000)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(11)
    assert collect_clusters(docs) == expected(docs.select("doc_id", "text").collect())


def test_deduplication_keeps_one_row_per_cluster(spark):
    duplicates = [
        (3, generate_text(1)),
        (2, mutate_text(generate_text(1), 0, 1)),
        (None, generate_text(1)),
        (2, generate_text(1)),
    ]
    docs = documents(spark, [*duplicates, *EDGE_CASE_ROWS])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert id_counts == Counter([2, *(doc_id for doc_id, _ in set(EDGE_CASE_ROWS))])


def test_handles_empty_input_and_blank_texts(spark):
    assert not collect_clusters(documents(spark, []))
    assert collect_clusters(documents(spark, [(1, ""), (2, None)])) == Counter(
        [(1, 0, 0, 1), (2, 0, 0, 2)]
    )
