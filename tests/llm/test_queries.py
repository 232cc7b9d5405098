"""Tests for the built-in queries on null, blank, punctuation-only and very long single-word texts."""

import pytest

from tests.llm.corpus import documents
from touchledger.llm import queries
from touchledger.sources.tables import create_local_dataframe

PER_DOCUMENT_QUERIES = [
    queries.secret_spans,
    queries.personal_data_spans,
    queries.text_duplicates,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.sentence_piece_ids,
    queries.stored_token_ids,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write each document to a separate file so that some tasks receive no words."""
    data_dir = tmp_path_factory.mktemp("bare")
    for row in enumerate([None, " " * 100_000, "?!", "ab" * 100_000]):
        documents(spark, [row], 1).write.mode("append").parquet(
            f"{data_dir}/documents.parquet"
        )
    label_rows = [(n, n % 2, n % 2) for n in range(4)] + [(None, None, None)]
    labels_df = create_local_dataframe(
        spark, label_rows, "doc_id BIGINT, quality INT, toxic INT"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_non_null_result_for_every_document(spark, folder, query):
    rows = query(spark, folder).collect()
    assert {row.doc_id for row in rows} == {0, 1, 2, 3}
    assert not any(None in list(row) for row in rows)
