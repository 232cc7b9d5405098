"""Pipeline that turns raw documents into packed training sequences.

The pipeline filters out toxic and low-quality documents, removes near duplicates, redacts secrets
and packs the result. Each stage consumes the previous stage's output, and all but the last preserve
the input schema. Null or empty texts are dropped as low quality, repeated rows are dropped as
duplicates, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm import (
    jaccard_join,
    packing,
    quality,
    queries,
    secret_scan,
    toxicity,
)
from touchledger.llm.tokens import vocabulary_file
from touchledger.sources.scratch import scratch_path, scratch_scope
from touchledger.sources.tables import read_source


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the compression-based toxicity classifier."""
    return toxicity.drop_toxic(docs, queries.training_labels(spark, sf_dir, "toxic"))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, using the trusted documents as positive examples."""
    return quality.drop_low_quality(docs, queries.trusted_documents(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and recompute `n_chars` if the column exists."""
    redacted_df = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token `ids` and sequence position."""
    pieces_df = packing.tokenize_into_pieces(
        docs, vocabulary_file(queries.WORD_VOCABULARY), queries.END_ID
    )
    return packing.pack_pieces(pieces_df).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage writes Parquet to a new subdirectory of `target_dir`, which defaults to scratch space.
    """
    target_dir = target_dir or scratch_path(spark, "corpus")
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{target_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{target_dir}/{name}")
    return docs
