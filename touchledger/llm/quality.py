"""A text quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives and the corpus is the unlabelled set. Given the class prior p
(the fraction of good documents), the negative risk can be estimated without any negative examples.
The non-negative PU risk estimator (Kiryo et al., 2017)

    p * E_trusted[1 - score] + max(0, E_corpus[score] - p * E_trusted[score])

clamps the second term at zero to prevent overfitting. The model is linear in language-independent
text features and uses the sigmoid loss. The prior p is estimated with a preliminary model that
ranks trusted against unlabelled text (Garg et al., 2021).

Each training step scans the materialized features of all documents once and collects a few sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import (
    flat,
    from_binaries,
    lengths_to_offsets,
    split_words,
    to_lists,
)
from touchledger.llm.batches import apply_text_udf
from touchledger.sources.scratch import materialize

CUTOFF = 0.3
FEATURES = (
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "words_without_letters",
    "repeats_of_previous_word",
    "long_words",
    "redundancy",
)

_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:!?'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_L2_PENALTY = 2e-4
_MAX_STEPS = 12
_STEP_SIZES = np.array([0.03, 0.125, 0.5, 1.0, 2.0, 4.0])
_SCORE_BINS = 200


def text_features(column: str = "text") -> Column:
    """Compute the `FEATURES` of each full text as square roots of byte or word fractions.

    A text with no words yields an empty array.
    """
    return apply_text_udf(_extract_features, "array<float>", column)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `FEATURES`, with the estimated fraction of good text as its `prior`."""

    weights: tuple[float, ...]
    intercept: float
    prior: float

    def probability(self, features: Column) -> Column:
        """Return a score from 0 to 1 for a feature vector, or 0 if the vector is empty."""
        margin = sum(
            F.get(features, i) * weight for i, weight in enumerate(self.weights)
        )
        return F.coalesce(1 / (1 + F.exp(-self.intercept - margin)), F.lit(0.0))

    def score(self, column: str = "text") -> Column:
        """Return the quality score of each full text."""
        return self.probability(text_features(column))


def fit_quality(docs: DataFrame, trusted: DataFrame) -> tuple[QualityModel, DataFrame]:
    """Fit on the `trusted` `doc_id`s and return the model and each row's `doc_id` and `score`.

    Every row of `docs` is an unlabelled example, including duplicates. Null or empty texts score 0
    and are excluded from training. With no trusted documents there is no training signal, so all
    other texts score 0.5.
    """
    trusted = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    features = docs.select("doc_id", text_features().alias("features"))
    rows = materialize(
        features.join(trusted, "doc_id", "left").hint("rebalance"), "text-features"
    )
    examples = rows.selectExpr("features", "trusted <=> true AS trusted")
    model = _train(examples.where("size(features) > 0"))
    return model, rows.select(
        "doc_id", model.probability(F.col("features")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, threshold: float = CUTOFF
) -> DataFrame:
    """Keep rows of `docs` that score at least `threshold`. Texts are re-read to avoid a shuffle."""
    model, _ = fit_quality(docs, trusted)
    return docs.where(model.score() >= threshold)


def _extract_features(texts: pa.Array) -> pa.Array:
    row_ids, word_ids, words = split_words(texts)
    word_bytes, lengths = from_binaries(words)
    starts = lengths_to_offsets(lengths)[:-1]

    def sum_by_row(per_word: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, per_word, len(texts))

    n_words = np.bincount(row_ids, minlength=len(texts))
    n_bytes = sum_by_row(lengths[word_ids])
    byte_counts = [
        sum_by_row(
            np.add.reduceat(np.isin(word_bytes, list(chars)), starts, dtype=float)[
                word_ids
            ]
        )
        for chars in _BYTE_CLASSES
    ]
    no_letter = ~np.asarray(pc.match_substring_regex(words, r"\pL"))
    repeated = (np.diff(word_ids, prepend=-1) == 0) & (
        np.diff(row_ids, prepend=-1) == 0
    )
    word_counts = [
        sum_by_row(no_letter[word_ids]),
        sum_by_row(repeated),
        sum_by_row(lengths[word_ids] > 30),
    ]
    compress = zstandard.ZstdCompressor(level=1).compress
    contents = texts.cast(pa.binary()).to_pylist()
    # Prose compresses to about a third at best, so only savings beyond that count as redundancy.
    redundancy = [
        max(1 - 3 * len(compress(text)) / max(len(text), 1), 0) for text in contents
    ]

    ratios = np.vstack(
        [byte_counts / n_bytes.clip(1), word_counts / n_words.clip(1), redundancy]
    ).T
    values = np.sqrt(ratios[n_words > 0]).astype(np.float32)
    return to_lists(values.ravel(), (n_words > 0) * len(FEATURES))


def _train(examples: DataFrame) -> QualityModel:
    indices = range(len(FEATURES))
    moments = [
        F.array(*(fn(F.col("features")[i]) for i in indices))
        for fn in (F.avg, F.stddev_pop)
    ]
    n_trusted, mean, stddev = examples.agg(F.count_if("trusted"), *moments).first()
    if not n_trusted:
        return QualityModel((0.0,) * len(FEATURES), 0.0, 1.0)
    risk = _NonNegativeRisk(examples, np.array(mean), np.maximum(stddev, 0.1))
    # With a prior of 0.5, the objective reduces to classifying trusted versus unlabelled text.
    return risk.minimise(_estimate_prior(examples, risk.minimise(0.5)))


def _estimate_prior(examples: DataFrame, ranker: QualityModel) -> float:
    """Estimate the class prior as the ratio of corpus to trusted acceptance rates.

    Uses the score threshold that minimises the upper confidence bound on that ratio. A trusted
    pseudocount is added below every threshold so that rare good text is not classified as bad.
    """
    score_bin = F.floor((1 - ranker.probability(F.col("features"))) * _SCORE_BINS)
    bins = (
        examples.groupBy(score_bin).agg(F.count("*"), F.count_if("trusted")).collect()
    )
    cum_counts = np.cumsum(sorted(bins), axis=0)[:, 1:]
    corpus_rate, trusted_rate = (cum_counts / (cum_counts[-1] + [0, 1]))[
        cum_counts[:, 1] > 0
    ].T
    margin = sum(math.sqrt(math.log(40) / (2 * n_rows)) for n_rows in cum_counts[-1])
    best = np.argmin((corpus_rate + margin) / trusted_rate)
    return min(float(corpus_rate[best] / trusted_rate[best]), 1.0)


@dataclass
class _NonNegativeRisk:
    """The non-negative PU risk over all `examples`, for weights on standardised features."""

    examples: DataFrame
    centre: np.ndarray
    spread: np.ndarray

    def minimise(self, prior: float) -> QualityModel:
        """Minimise the risk with Gauss-Newton steps, running a line search in each pass."""
        candidates = np.zeros((1, len(self.centre) + 1))
        min_risk = math.inf
        for _ in range(_MAX_STEPS):
            (corpus_mean, trusted_mean), curvatures = self._acceptance(candidates)
            neg_risk = corpus_mean - prior * trusted_mean
            risks = (
                prior * (1 - trusted_mean)
                + neg_risk.clip(0)
                + _L2_PENALTY / 2 * (candidates**2).sum(axis=1)
            )
            best = risks.argmin()
            if risks[best] < min_risk:
                weights = candidates[best]
            if risks[best] > min_risk - 1e-4:
                break
            min_risk = risks[best]

            # The first feature is the constant 1, so row 0 of a curvature matrix is the gradient.
            corpus_curvature, trusted_curvature = curvatures[:, best]
            inverse = np.linalg.inv(
                corpus_curvature + _L2_PENALTY * np.eye(len(weights))
            )
            pos_grad = _L2_PENALTY * weights - prior * trusted_curvature[0]
            neg_grad = corpus_curvature[0] - prior * trusted_curvature[0]
            # Scale the negative risk's gradient so that it only drives that risk down to zero.
            excess = neg_risk[best] - neg_grad @ inverse @ pos_grad
            scale = np.clip(excess / (neg_grad @ inverse @ neg_grad + 1e-30), 0, 1)
            candidates = weights - _STEP_SIZES[:, None] * (
                inverse @ (pos_grad + scale * neg_grad)
            )
        raw_weights = weights[1:] / self.spread
        return QualityModel(
            tuple(raw_weights.tolist()),
            float(weights[0] - raw_weights @ self.centre),
            prior,
        )

    def _acceptance(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean score s and mean curvature s (1 - s) x x' for each candidate weight
        vector, over both the corpus and the trusted subset.
        """
        mean = self.centre
        stddev = self.spread
        n_params = candidates.shape[1]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, len(candidates), 2 + n_params * n_params))
            for batch in batches:
                inputs = (
                    flat(batch["features"]).reshape(-1, n_params - 1) - mean
                ) / stddev
                inputs = np.column_stack([np.ones(len(batch)), inputs])
                for group_idx, x in enumerate(
                    (inputs, inputs[np.asarray(batch["trusted"])])
                ):
                    for candidate_idx, scores in enumerate(
                        (1 + np.tanh(candidates @ x.T / 2)) / 2
                    ):
                        curvature = (x.T * scores * (1 - scores)) @ x
                        sums[group_idx, candidate_idx] += [
                            len(x),
                            scores.sum(),
                            *curvature.ravel(),
                        ]
            yield pa.record_batch(
                {"place": np.arange(sums.size), "total": sums.ravel()}
            )

        partial_sums = self.examples.mapInArrow(
            aggregate_partition, "place bigint, total double"
        )
        totals = sorted(partial_sums.groupBy("place").sum("total").collect())
        sums = np.array(totals)[:, 1].reshape(2, len(candidates), -1)
        means = sums[..., 1:] / sums[..., :1]
        return means[..., 0], means[..., 1:].reshape(
            2, len(candidates), n_params, n_params
        )
