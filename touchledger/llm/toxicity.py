"""Toxicity classification using compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a
document is compressed with both, and its *gain* is the fraction of bytes that the toxic dictionary
saves. Windows are single words and their stems: abuse is typically a few words among hundreds, and
in longer windows random differences between the dictionaries mask it. For the same reason, the
toxic dictionary's training data excludes windows that are also common in non-toxic documents.

A document's evidence is the maximum number of windows in any one passage that reach a gain
threshold, counting each distinct word once. The threshold, and the logistic regression that maps
evidence and length to a probability, are calibrated on all labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import (
    from_binaries,
    find_runs,
    split_words,
    to_binaries,
    to_lists,
)
from touchledger.llm.batches import apply_text_udf, sanitize_text
from touchledger.relational import union_by_name
from touchledger.sources.scratch import materialize

CUTOFF = 0.5
MAX_EXAMPLES = 10_000
GAIN_THRESHOLDS = (0.2, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.7)
PASSAGE_WORDS = 512
STEM_LETTERS = 5

# Upper limits on the data taken from the examples for dictionary training.
_TOXIC_WORDS = 20_000
_NON_TOXIC_WORDS = 200_000
_MAX_PASSAGES = 20_000
_NON_TOXIC_PASSAGES = 1500
_NON_TOXIC_BYTES = 32 << 10

_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], "u1"
)
# Zstandard stores tiny inputs uncompressed unless part of the input is guaranteed to compress.
_PADDING = b" " + bytes(24)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the toxic and non-toxic Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, words: pa.Array) -> np.ndarray:
        """Return each window's relative byte savings with the toxic vs. non-toxic dictionary."""
        if not self.toxic:
            return np.zeros(len(words))
        padded = pc.binary_join_element_wise(
            b" ", words.cast(pa.binary()), _PADDING, b""
        )
        windows = padded.to_numpy(zero_copy_only=False)
        baseline_lengths = _compressed_lengths(windows, self.ordinary)
        return (
            baseline_lengths - _compressed_lengths(windows, self.toxic)
        ) / np.maximum(baseline_lengths, 1)

    def evidence(self, column: str = "text") -> Column:
        """Return each text's number of `windows` and its `hits` at each of `GAIN_THRESHOLDS`."""

        def compute_evidence(texts: pa.Array) -> pa.Array:
            doc_idx, positions, window_ids, windows = _extract_windows(texts)
            gains = self.gains(windows)[window_ids]
            positions = positions + doc_idx * PASSAGE_WORDS
            hits = np.zeros((len(texts), len(GAIN_THRESHOLDS)), np.int32)
            for level, threshold in enumerate(GAIN_THRESHOLDS):
                is_hit = gains >= threshold
                passage_ends = np.searchsorted(
                    positions[is_hit], positions[is_hit] + PASSAGE_WORDS
                )
                np.maximum.at(
                    hits[:, level],
                    doc_idx[is_hit],
                    passage_ends - np.arange(len(passage_ends)),
                )
            window_counts = np.bincount(doc_idx, minlength=len(texts))
            hit_lists = to_lists(
                hits.ravel(), np.full(len(texts), len(GAIN_THRESHOLDS))
            )
            return pa.StructArray.from_arrays(
                [window_counts, hit_lists], ["windows", "hits"]
            )

        return apply_text_udf(
            compute_evidence, "struct<windows: bigint, hits: array<int>>", column
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the selected index into `GAIN_THRESHOLDS`, and logistic coefficients."""

    dictionaries: CompressionDictionaries
    level: int
    curve: tuple[float, float, float]

    def probability(self, evidence: Column) -> Column:
        """Return the toxicity probability given `evidence`, or 0 for a text without words."""
        intercept, hits_coef, windows_coef = self.curve
        log_hits = F.log1p(evidence["hits"][self.level])
        log_windows = F.log1p(evidence["windows"])
        odds_against = F.exp(
            -(intercept + hits_coef * log_hits + windows_coef * log_windows)
        )
        return F.when(evidence["windows"] > 0, 1 / (1 + odds_against)).otherwise(0.0)

    def score(self, column: str = "text") -> Column:
        """Return the document-level toxicity probability of each text in `column`."""
        return self.probability(self.dictionaries.evidence(column))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model on `labels` (`doc_id`, `label`); return it with each row's `doc_id` and `score`.

    The dictionaries are trained on at most `max_examples` documents per class. Training ignores
    null labels and IDs, and treats documents with conflicting labels as toxic. A null or empty text
    scores 0. Without toxic examples, nothing scores as toxic.
    """
    model, scored_df = _fit_and_score(docs, labels, max_examples)
    return model, scored_df.select("doc_id", "score")


def drop_toxic(docs: DataFrame, labels: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Return the rows of `docs` that score below `cutoff`, with all their columns.

    Rows are materialized to scratch storage with their evidence until the model is calibrated. This
    is far cheaper than compressing every window again, and no text is shuffled.
    """
    _, scored_df = _fit_and_score(
        docs, labels, MAX_EXAMPLES, [F.struct("*").alias("row")]
    )
    return scored_df.where(F.col("score") < cutoff).select("row.*")


def train_dictionaries(examples_df: DataFrame) -> CompressionDictionaries:
    """Train both dictionaries on a size-limited DataFrame with `text` and `toxic` columns."""

    def extract_window_lists(texts: pa.Array) -> pa.Array:
        doc_idx, _, window_ids, windows = _extract_windows(texts)
        return to_lists(
            windows.take(window_ids), np.bincount(doc_idx, minlength=len(texts))
        )

    words = F.filter(
        apply_text_udf(extract_window_lists, "array<string>"),
        lambda word: F.length(word) <= 64,
    )
    examples_df = materialize(
        examples_df.select("toxic", words.alias("words")).distinct(), "examples"
    )
    word_counts_df = (
        examples_df.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("ordinary"),
        )
    )
    word_counts_df = materialize(word_counts_df, "word-counts")
    toxic_words = _find_toxic_words(examples_df, word_counts_df)
    toxic_dict = _train_dictionary(
        _extract_passages(examples_df.where("toxic"), toxic_words),
        32 * len(toxic_words),
    )
    non_toxic_sample_df = (
        examples_df.where("NOT toxic")
        .orderBy(F.xxhash64("words"))
        .limit(_NON_TOXIC_PASSAGES)
    )
    non_toxic_dict = _train_dictionary(
        _extract_passages(non_toxic_sample_df), _NON_TOXIC_BYTES
    )

    # Non-toxic words that share a stem or suffix with toxic words would be false positives unless
    # they are also added to the non-toxic dictionary.
    common_words = word_counts_df.where("ordinary >= toxic").orderBy(
        F.desc("ordinary"), "word"
    )
    common_words = (
        common_words.limit(_NON_TOXIC_WORDS).toArrow()["word"].combine_chunks()
    )
    false_positives = common_words.filter(
        CompressionDictionaries(toxic_dict, non_toxic_dict).gains(common_words)
        >= GAIN_THRESHOLDS[0]
    )
    return CompressionDictionaries(
        toxic_dict,
        f" {' '.join(false_positives.to_pylist())} ".encode() + non_toxic_dict,
    )


def _fit_and_score(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    passthrough_cols: Sequence[Column] = (),
) -> tuple[ToxicityModel, DataFrame]:
    """Fit the model and return it with each row's `doc_id`, `score` and `passthrough_cols`."""
    valid_labels_df = labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
    labels = valid_labels_df.groupBy("doc_id").agg(
        F.bool_or(F.col("label").cast("int") == 1).alias("toxic")
    )
    labels = materialize(labels, "toxic-labels")
    dictionaries = train_dictionaries(_sample_examples(docs, labels, max_examples))
    evidence_df = docs.select(
        "doc_id", dictionaries.evidence().alias("evidence"), *passthrough_cols
    )
    evidence_df = materialize(evidence_df, "toxic-evidence")
    model = ToxicityModel(dictionaries, *_calibrate(evidence_df.join(labels, "doc_id")))
    return model, evidence_df.withColumn("score", model.probability(F.col("evidence")))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled texts per class, deterministically by `doc_id` hash."""
    matched_labels_df = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    class_dfs = (
        matched_labels_df.where(F.col("toxic") == is_toxic)
        for is_toxic in (True, False)
    )
    sampled_df = union_by_name(
        *(df.orderBy(F.xxhash64("doc_id")).limit(max_examples) for df in class_dfs)
    )
    return docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )


def _find_toxic_words(examples_df: DataFrame, word_counts_df: DataFrame) -> list[str]:
    """Return the words that are strongly and significantly overrepresented in toxic documents."""
    toxic_count, total_count = examples_df.agg(
        F.count_if("toxic"), F.count("*")
    ).first()
    toxic_rate = (toxic_count + 1) / (total_count + 2)
    log_likelihood_ratio = F.expr(
        f"(toxic - 1) * ln(toxic / (toxic + ordinary) / {toxic_rate}D) + "
        f"coalesce(ordinary * ln(ordinary / (toxic + ordinary) / {1 - toxic_rate}D), 0)"
    )
    is_overrepresented = F.col("toxic") / toxic_rate >= 8 * F.col("ordinary") / (
        1 - toxic_rate
    )
    toxic_words_df = word_counts_df.where(
        is_overrepresented & (log_likelihood_ratio >= math.log(toxic_count + 1))
    )
    return [
        row.word
        for row in toxic_words_df.orderBy(log_likelihood_ratio.desc(), "word").take(
            _TOXIC_WORDS
        )
    ]


def _extract_passages(
    examples_df: DataFrame, allowed_words: Sequence[str] | None = None
) -> list[bytes]:
    """Return up to one training passage per example, optionally restricted to `allowed_words`."""
    words = F.col("words")
    if allowed_words is not None:
        words = F.array_intersect(words, F.split(F.lit(" ".join(allowed_words)), " "))
    passages_df = examples_df.select(
        F.array_join(F.slice(words, 1, PASSAGE_WORDS), " ").alias("sample")
    )
    sampled_rows = (
        passages_df.where("sample != ''")
        .orderBy(F.xxhash64("sample"))
        .take(_MAX_PASSAGES)
    )
    return sorted(f" {row.sample} ".encode() for row in sampled_rows)


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a raw dictionary of about `size` bytes, or concatenate the samples if too few."""
    np.random.default_rng(0).shuffle(samples)
    size = max(size, 1024)
    if len(samples) < 8 or sum(map(len, samples)) <= size:
        return b"".join(samples)
    # Strip the header so both dictionaries use the same entropy tables and differ only in content.
    return zstandard.train_dictionary(
        size, samples, k=32, d=6, split_point=1.0
    ).as_bytes()[8:]


def _compressed_lengths(windows: Sequence[bytes], content: bytes) -> np.ndarray:
    """Return each window's compressed size in bytes, minus that of a padding-only frame."""
    params = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=64, dict_size=len(content), min_match=6, write_content_size=0
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    lengths = np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))
    return lengths - len(compress(_PADDING[1:]))


def _extract_windows(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return each window's text index, word position and ID in text order, plus the vocabulary.

    The first occurrence of a word in a text yields two windows: the word and its stem. Words are
    lower-cased and split on non-alphanumeric ASCII characters.
    """
    data, sizes = from_binaries(pc.utf8_lower(texts))
    doc_idx, word_ids, words = split_words(
        to_binaries(_BYTE_NORMALIZATION_TABLE[data], sizes).view(pa.string())
    )
    by_word = (
        np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids))) & 0xFFFFFFFF
    )
    positions = np.sort(by_word[find_runs(word_ids[by_word], doc_idx[by_word])[0]])
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LETTERS), "-", ""
    )
    stems = stems.dictionary_encode()
    window_ids = np.column_stack(
        [
            word_ids[positions],
            len(words) + stems.indices.to_numpy()[word_ids[positions]],
        ]
    )
    windows = pa.concat_arrays([words, stems.dictionary])
    return (
        doc_idx[positions].repeat(2),
        positions.repeat(2),
        window_ids.ravel(),
        windows,
    )


def _calibrate(labelled_df: DataFrame) -> tuple[int, tuple[float, float, float]]:
    """Return the index of the best-fitting gain threshold and its logistic coefficients.

    Spark aggregates the labelled documents into a histogram with a bounded number of bins.
    """
    histogram = (
        labelled_df.select("toxic", "evidence.*")
        .select("toxic", "windows", F.posexplode("hits").alias("level", "hits"))
        .where("windows > 0")
        .groupBy(
            "level",
            F.round(F.log1p("hits"), 1),
            F.round(F.log1p("windows"), 1),
            "toxic",
        )
        .count()
    )
    histogram = np.array(sorted(histogram.collect()), float).reshape(-1, 5)
    fits = [
        _fit_logistic(*histogram[histogram[:, 0] == level, 1:].T)
        for level in range(len(GAIN_THRESHOLDS))
    ]
    # Among thresholds with near-equal loss, the strictest generalizes best to unseen words.
    min_loss = min(loss for loss, _ in fits)
    level = max(level for level, (loss, _) in enumerate(fits) if loss <= min_loss + 1)
    return level, fits[level][1]


def _fit_logistic(
    log_hits: np.ndarray,
    log_windows: np.ndarray,
    is_toxic: np.ndarray,
    counts: np.ndarray,
) -> tuple[float, tuple[float, float, float]]:
    """Return a logistic fit's log loss and coefficients, with a weak prior that 3+ hits is toxic."""
    features = np.column_stack([np.ones(len(log_hits)), log_hits, log_windows])
    prior = np.array([-5.0, 4.0, 0.0])
    coefs = np.zeros(3)

    def log_loss(candidate: np.ndarray) -> float:
        return float(
            counts @ np.logaddexp(0, (1 - 2 * is_toxic) * (features @ candidate))
        )

    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (counts * (probs - is_toxic)) + coefs - prior
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.eye(3)
        candidates = coefs - np.outer(
            0.5 ** np.arange(12), np.linalg.solve(hessian, gradient)
        )
        coefs = min(
            candidates,
            key=lambda candidate: log_loss(candidate)
            + np.sum((candidate - prior) ** 2) / 2,
        )
    if coefs[2] > 0:
        # Document length may discount hits but must not raise the score, so refit without it.
        return _fit_logistic(log_hits, np.zeros(len(log_hits)), is_toxic, counts)
    return log_loss(coefs), tuple(coefs.tolist())
