"""Predefined corpus queries. Each takes a Spark session and the directory of the source tables.

The tables are `documents` (`doc_id`, `text`), `embeddings` (`vec_id`, `embedding`) and `labels`
(`doc_id`, `quality`, `toxic`). 20% of the documents are held out for evaluation, and their labels
are excluded from training.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm import packing, pii, quality, secret_scan, toxicity
from touchledger.llm.batches import sanitize_text
from touchledger.llm.embedding_dedup import cluster_embeddings
from touchledger.llm.jaccard_join import cluster_by_jaccard
from touchledger.llm.sentence_pieces import decode_pieces, encode_pieces
from touchledger.llm.token_files import read_token_files, write_token_files
from touchledger.llm.tokens import vocabulary_file
from touchledger.sources.scratch import scratch_path
from touchledger.sources.tables import read_source

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1


def is_held_out() -> Column:
    """Return whether a document is in the holdout set; false if `doc_id` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def training_labels(
    spark: SparkSession, source_dir: str, label_column: str
) -> DataFrame:
    """Return the `doc_id` and `label` of each document in the training split."""
    labels = read_source(spark, source_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", F.col(label_column).alias("label"))


def trusted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the training documents with a positive quality label."""
    return training_labels(spark, source_dir, "quality").where("label = 1")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report secrets per document: match counts by rule, a hash of those matches, and all spans."""
    findings = secret_scan.find_secrets(read_source(spark, source_dir, "documents"))
    return _span_report(findings, secret_scan.RULES)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report PII per document: match counts by rule, a hash of those matches, and all spans."""
    findings = pii.find_personal_data(read_source(spark, source_dir, "documents"))
    return _span_report(findings, pii.RULES)


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's links, cluster and `kept` flag at a cosine similarity of 0.9."""
    clusters = cluster_embeddings(read_source(spark, source_dir, "embeddings"))
    return clusters.withColumn("kept", F.expr("vec_id <=> component_id"))


def text_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.75 over five-word shingles."""
    clusters = cluster_by_jaccard(read_source(spark, source_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without negative labels."""
    docs = read_source(spark, source_dir, "documents")
    _, scores = quality.fit_quality(docs, trusted_documents(spark, source_dir))
    return _to_predictions(scores, quality.CUTOFF)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = read_source(spark, source_dir, "documents")
    _, scores = toxicity.fit_toxicity(docs, training_labels(spark, source_dir, "toxic"))
    return _to_predictions(scores, toxicity.CUTOFF)


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's position."""
    docs = read_source(spark, source_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, vocabulary_file(WORD_VOCABULARY, tokenizer_dir), END_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def sentence_piece_ids(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    model_file = vocabulary_file(PIECE_MODEL, tokenizer_dir)
    docs = read_source(spark, source_dir, "documents")
    docs = docs.select(
        "doc_id", "text", F.sha2(sanitize_text(), 256).alias("text_sha256")
    )
    encoded = encode_pieces(docs, model_file, keep=["doc_id", "text_sha256"])
    decoded = encoded.withColumn(
        "decoded_sha256", F.sha2(decode_pieces("ids", model_file), 256)
    )
    return decoded.selectExpr(
        "doc_id",
        "n_chunks",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "decoded_sha256",
        "decoded_sha256 = text_sha256 AS round_trip",
    )


def stored_token_ids(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to `target_dir` (scratch space by default) and summarise their contents."""
    output_dir = target_dir or scratch_path(spark, "token-files")
    docs = read_source(spark, source_dir, "documents")
    write_token_files(
        docs, output_dir, vocabulary_file(WORD_VOCABULARY, tokenizer_dir), END_ID
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def _span_report(findings: DataFrame, rules: Iterable[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in rules
        ),
        F.sha2(format_spans(filter_spans(*rules)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
