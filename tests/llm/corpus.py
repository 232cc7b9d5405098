"""Helpers for building small test corpora of synthetic text from random syllables."""

import random
import re
from itertools import combinations

from touchledger.sources.tables import create_local_dataframe

SYLLABLES = "ba de ki lo mu ren sta thi vel wo an er ion ul".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score node serial row size ids spans label toxic trusted features text_key start length "
    "kept place component_id"
).split()


def words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(seed, num_words=80):
    tokens = words(seed, num_words)
    sentences = (
        " ".join(tokens[start : start + 9]) for start in range(0, num_words, 9)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def mutate_text(text, seed, num_edits):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (None, "A row without an id, but with some words in it."),
    (None, None),
    (9005, "This very row comes twice, word for word."),
    (9005, "This very row comes twice, word for word."),
    (9006, "One id with a first text."),
    (9006, "And the same id with another one."),
    (-7, "Émoji 😀 and 漢字, a hard space, İ. J̌, é, \x00 and <|endoftext|>!"),
    (9007, generate_text("long", 30_000)),
    (9008, "x" * 40_000),
]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame of (doc_id, text) rows, adding null and name-conflicting columns."""
    df = create_local_dataframe(spark, rows, "doc_id BIGINT, text STRING")
    conflicting_exprs = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS]
    enriched_df = df.selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    return enriched_df.selectExpr("*", *conflicting_exprs).repartition(num_partitions)


def shingles(text, width=5):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_components(ids, has_edge):
    """Compare all pairs to find each row's degree and the lowest id in its connected component."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if has_edge(left, right):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                for node in (merged := components[left] | components[right]):
                    components[node] = merged
    min_ids = [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
    return degrees, min_ids
