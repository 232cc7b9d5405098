"""End-to-end tests for the corpus pipeline."""

import re

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from touchledger.llm.jaccard_join import cluster_by_jaccard
from touchledger.sources.tables import read_source


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path):
    sample_df = read_source(spark, sample_dir, "documents")
    docs = documents(
        spark, [*sample_df.select("doc_id", "text").collect(), *EDGE_CASE_ROWS]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = read_source(spark, sample_dir, "labels")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)
    non_toxic_df, high_quality_df, deduplicated_df, redacted_df = stage_dfs

    def compute_retention_rate(stage_df, condition):
        matching_df = labels_df.where(condition)
        return (
            matching_df.join(stage_df, "doc_id", "left_semi").count()
            / matching_df.count()
        )

    assert compute_retention_rate(non_toxic_df, "toxic = 1") < 0.3
    assert compute_retention_rate(high_quality_df, "quality = 0") < 0.05
    assert compute_retention_rate(high_quality_df, "quality = 1 AND toxic = 0") > 0.97
    assert deduplicated_df.count() < high_quality_df.count()
    assert cluster_by_jaccard(deduplicated_df).where("n_links > 0").isEmpty()

    def count_docs_with_secrets(stage_df):
        return sum(
            bool(re.search("[0-9a-f]{24}", row.text)) for row in stage_df.collect()
        )

    assert (
        count_docs_with_secrets(deduplicated_df)
        > 0
        == count_docs_with_secrets(redacted_df)
    )
    assert (
        redacted_df.where("n_chars = length(text)").count() == deduplicated_df.count()
    )
    assert packed_df.where("piece = 0").count() == deduplicated_df.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    assert (
        stage(spark, documents(spark, EDGE_CASE_ROWS), sample_dir)
        .where("doc_id = 9007")
        .collect()
    )
    assert stage(spark, documents(spark, []), sample_dir).collect() == []
