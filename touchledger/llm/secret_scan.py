"""Secret detection using regex rules and formats inferred from labelled credentials.

Each credential is reduced to its *shape*, one character-class symbol per character, and a
probabilistic automaton is fitted to the shapes of each kind. A candidate is any long run of key
characters with both a letter and a digit. It is reported as a `format` span if it is far more
likely under one of these automata than under a background model of the corpus's ordinary long
tokens. This detects keys that have no preceding keyword. The model stores only shapes, so it cannot
leak a secret.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm.automata import END, Automaton, _are_compatible
from touchledger.llm.batches import (
    apply_text_udf,
    split_batches,
    ship_package,
    sanitize_text,
)
from touchledger.sources.scratch import materialize

# Regex rules. The `value` group captures the credential. A match whose value is too short is
# dropped, and the search resumes after it.
RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
    r"(?P<value>[A-Za-z0-9+/_.=-]+)",
    "access": r"(?P<value>AKIA[A-Z0-9]{16,})",
    "hex": r"(?P<value>[0-9a-f]{24,})",
}
MIN_VALUE_LENGTH = 6
INFERRED_KIND = "format"
MAX_EXAMPLES = 2000
MIN_LOG_ODDS = 10.0
PLACEHOLDER = "[SECRET]"

# Character classes, keyed by shape symbol. Hexadecimal letters have their own classes.
_CHAR_CLASSES = {
    "9": string.digits,
    "f": "abcdef",
    "z": string.ascii_lowercase[6:],
    "F": "ABCDEF",
    "Z": string.ascii_uppercase[6:],
    "+": "+/",
    "_": "_",
    "-": "-",
    "=": "=",
}
_SHAPE_TABLE = str.maketrans(
    {char: symbol for symbol, chars in _CHAR_CLASSES.items() for char in chars}
)
_SYMBOLS = END + "".join(_CHAR_CLASSES)
_LONG_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_COMPILED_RULES = {kind: re.compile(rule, re.ASCII) for kind, rule in RULES.items()}
_MAX_EXAMPLE_LENGTH = 256
_EXAMPLES_PER_STRATUM = 100
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


@dataclass(frozen=True)
class SecretScanner:
    """A scanner with an automaton per credential kind and a background model of long tokens."""

    formats: dict[str, Automaton]
    ordinary: Automaton
    min_log_odds: float = MIN_LOG_ODDS

    def log_odds(self, candidate: str) -> float:
        """Return the log-likelihood ratio of the best-fitting format to the background model."""
        shape = candidate.translate(_SHAPE_TABLE)
        log_likelihoods = (
            automaton.log_likelihood(shape) for automaton in self.formats.values()
        )
        return max(log_likelihoods, default=-np.inf) - self.ordinary.log_likelihood(
            shape
        )

    def spans(self, column: str = "text") -> Column:
        """Return (`kind`, `start`, `end`) spans in code points, sorted by start then rule order."""
        return apply_text_udf(
            lambda texts: pa.array(self._find(texts), pa.list_(_SPAN_TYPE)),
            "array<struct<kind: string, start: bigint, end: bigint>>",
            column,
        )

    def redacted(self, column: str = "text") -> Column:
        """Replace each group of overlapping spans with `PLACEHOLDER`. Nulls are preserved."""

        def redact(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(_redact_spans, texts.to_pylist(), self._find(texts)), pa.string()
            )

        return F.when(
            F.col(column).isNotNull(), apply_text_udf(redact, "string", column)
        )

    def _find(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, kind, match in _rule_matches(texts):
            spans_by_row[row].append((kind, *match.span()))
        for row, text in _iter_matching_texts(texts, "[0-9]"):
            for token in _LONG_TOKEN.finditer(text):
                is_candidate = re.search("[0-9]", token[0]) and re.search(
                    "[A-Za-z]", token[0]
                )
                if is_candidate and self.log_odds(token[0]) >= self.min_log_odds:
                    spans_by_row[row].append((INFERRED_KIND, *token.span()))
        return [_sort_and_deduplicate_spans(spans) for spans in spans_by_row]


def fit_scanner(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> SecretScanner:
    """Learn formats from the rule matches in `docs` and from `credentials` (`kind`, `value`).

    Each kind is fitted on at most `max_examples` distinct credentials of up to 256 characters.
    The background model uses all of the corpus's long tokens outside rule matches.
    """
    ship_package(docs.sparkSession)
    training_data = docs.select(sanitize_text().alias("text")).mapInArrow(
        _extract_training_data, "kind string, value string, step bigint, count bigint"
    )
    if credentials is not None:
        training_data = training_data.unionByName(
            credentials.select("kind", "value"), True
        )
    characters = "".join(_CHAR_CLASSES.values())
    training_data = training_data.withColumns(
        {
            "shape": F.translate(
                "value", characters, characters.translate(_SHAPE_TABLE)
            ),
            "lot": F.xxhash64("value"),
        }
    )
    training_data = materialize(training_data.drop("value"), "credential-shapes")

    eligible = training_data.where(
        f"kind IS NOT NULL AND length(shape) <= {_MAX_EXAMPLE_LENGTH}"
    )
    examples = (
        sample_examples(eligible, max_examples)
        .groupBy("kind")
        .agg(F.collect_list("shape"))
    )
    formats = {
        kind: _are_compatible(sorted(shapes)) for kind, shapes in examples.collect()
    }
    return SecretScanner(formats, _fit_background_automaton(training_data))


def sample_examples(shapes: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` distinct (`kind`, `shape`, `lot`) rows per kind by `lot` hash.

    Sampling uses small strata because Spark only pushes a window limit below the shuffle when the
    limit is low. A single window per kind would sort all of its credentials in one task.
    """
    n_strata = math.ceil(max_examples / _EXAMPLES_PER_STRATUM)
    window = Window.partitionBy("kind", F.pmod("lot", F.lit(n_strata))).orderBy("lot")
    distinct = shapes.select("kind", "shape", "lot").distinct()
    ranked = distinct.withColumn("draw", F.row_number().over(window))
    return ranked.where(F.col("draw") <= max_examples // n_strata).drop("draw")


def find_secrets(docs: DataFrame, credentials: DataFrame | None = None) -> DataFrame:
    """Return the `doc_id` and `spans` of every row, including duplicates.

    Null or empty texts have no spans. Each rule yields its leftmost non-overlapping matches.
    Inferred spans are added to these and never replace them. Without labelled credentials, only the
    rules apply.
    """
    return docs.select("doc_id", fit_scanner(docs, credentials).spans().alias("spans"))


def redact_secrets(docs: DataFrame, credentials: DataFrame | None = None) -> DataFrame:
    """Redact secrets in `text`, preserving all rows and columns of `docs`."""
    return docs.withColumn("text", fit_scanner(docs, credentials).redacted())


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Iterate over (row index, text) for texts matching `pattern`, using a linear-time search."""
    rows = np.flatnonzero(pc.match_substring_regex(texts, pattern))
    return zip(rows, texts.take(rows).to_pylist(), strict=True)


def _rule_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    for kind, rule in RULES.items():
        for row, text in _iter_matching_texts(texts, rule):
            for match in _COMPILED_RULES[kind].finditer(text):
                if len(match["value"]) >= MIN_VALUE_LENGTH:
                    yield row, kind, match


def _sort_and_deduplicate_spans(
    spans: list[tuple[str, int, int]],
) -> list[tuple[str, int, int]]:
    """Sort spans by start offset, dropping inferred spans that duplicate a rule match."""
    rule_ranges = {span[1:] for span in spans if span[0] != INFERRED_KIND}
    deduped = (
        span
        for span in spans
        if span[0] != INFERRED_KIND or span[1:] not in rule_ranges
    )
    return sorted(deduped, key=lambda span: span[1])


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _extract_training_data(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield rule-matched credentials, then symbol bigram counts for the remaining long tokens."""
    schema = pa.schema(
        {"kind": "string", "value": "string", "step": "int64", "count": "int64"}
    )
    symbol_ids = bytes(
        _SYMBOLS.find(chr(byte).translate(_SHAPE_TABLE)) % 256 for byte in range(256)
    )
    counts = np.zeros(len(_SYMBOLS) ** 2, np.int64)
    for texts in (batch["text"] for batch in split_batches(batches, "text")):
        credentials = []
        spans = [[] for _ in range(len(texts))]
        for row, kind, match in _rule_matches(texts):
            credentials.append({"kind": kind, "value": match["value"]})
            spans[row].append((kind, *match.span()))
        yield pa.RecordBatch.from_pylist(credentials, schema)
        redacted = " ".join(
            map(
                _redact_spans,
                texts.to_pylist(),
                map(_sort_and_deduplicate_spans, spans),
            )
        )
        tokens = END.join(["", *_LONG_TOKEN.findall(redacted), ""])
        symbols = np.frombuffer(tokens.encode().translate(symbol_ids), np.uint8)
        counts += np.bincount(
            symbols[:-1] * len(_SYMBOLS) + symbols[1:], minlength=len(counts)
        )
    bigram_rows = [
        {"step": bigram, "count": count} for bigram, count in enumerate(counts)
    ]
    yield pa.RecordBatch.from_pylist(bigram_rows, schema)


def _fit_background_automaton(training_data: DataFrame) -> Automaton:
    """Fit a bigram automaton with add-one smoothing. Its state is the previous symbol."""
    counts = np.ones(len(_SYMBOLS) ** 2)
    for bigram, count in (
        training_data.where("step IS NOT NULL").groupBy("step").sum("count").collect()
    ):
        counts[bigram] += count
    counts = counts.reshape(len(_SYMBOLS), -1)
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True)).tolist()
    return Automaton(
        [
            {symbol: (row[state], state) for state, symbol in enumerate(_SYMBOLS)}
            for row in log_probs
        ]
    )
