"""PII detection by bootstrapping (Agichtein and Gravano, 2000), using only Spark expressions.

Validated regex rules find the *seeds*: email addresses, IP addresses, card and phone numbers. The
words around each identifier in the corpus form its context *patterns*, such as "reach me _".
Patterns and distinct identifiers form a bipartite graph that is scored iteratively. A pattern's
confidence for a PII kind rises with the trusted identifiers it co-occurs with, and falls with those
of other kinds and with matches that failed validation. High-confidence patterns then label their
unknown identifiers, such as a phone number without a country code, and those support further
patterns in the next iteration.

Texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm.batches import sanitize_text
from touchledger.operators.skew import find_skewed_keys, skew_aware_join
from touchledger.relational import union_by_name
from touchledger.sources.scratch import materialize

# Each rule is a required character, used as a prefilter, and a regex. Lookbehinds and possessive
# quantifiers keep matching linear and stack depth constant; they do not change what matches.
RULES = {
    "email": (
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"[0-9](?:[ -]?[0-9])++"),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]"),
}
DISCOVERED_KIND_PREFIX = "context_"
BOOTSTRAP_ITERATIONS = 3
MIN_CONFIDENCE = 0.7
MIN_SUPPORT = 4

# Matches any token containing a digit or an at sign, plus any digit groups that follow it.
_IDENTIFIER_PATTERN = (
    r"(?<![\w.%+@/-])[A-Za-z_.%+/-]*+[0-9@][\w.%+@/-]*+(?:[ ()]{1,2}[0-9][0-9.-]*+)*+"
)
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARACTERS = 60
# Weight of an unknown identifier as evidence against a pattern; one of another kind counts fully.
_UNKNOWN_WEIGHT = 0.2


def find_personal_data(
    docs: DataFrame,
    turns: int = BOOTSTRAP_ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Return the `doc_id` and PII `spans` of every row, including duplicate rows.

    A span has a `kind`, a `start` and `end` in code points, and a `confidence`. Null or empty texts
    have no spans. Seeds come first, ordered by rule and then by start, with confidence 1. Discovered
    spans follow, their kind prefixed with `context_`; they never overlap a seed. A pattern needs at
    least `min_support` distinct identifiers and a confidence of at least `min_confidence`. If two
    kinds tie for an identifier, the one whose name sorts last is used.
    """
    doc_matches = materialize(_scan(docs), "pii-matches")
    mentions = materialize(_extract_mentions(doc_matches), "pii-mentions")
    discovered = _bootstrap_identifiers(mentions, turns, min_confidence, min_support)
    unlabeled_mentions = mentions.where("kind IS NULL").drop("kind")
    detections = union_by_name(
        mentions.where("valid").withColumn("confidence", F.lit(1.0)),
        skew_aware_join(unlabeled_mentions, discovered, ["identifier"], how="inner"),
    )
    rule_order = F.array_position(F.lit(list(RULES)), F.col("kind"))
    kind = F.when(F.col("valid"), F.col("kind")).otherwise(
        F.concat(F.lit(DISCOVERED_KIND_PREFIX), "kind")
    )
    span = F.struct(kind.alias("kind"), "start", "end", "confidence").alias("span")
    spans = F.sort_array(
        F.collect_list(F.struct(~F.col("valid"), rule_order, "start", span))
    )["span"]
    return (
        doc_matches.select("serial", "doc_id")
        .join(detections.groupBy("serial").agg(spans.alias("spans")), "serial", "left")
        .select("doc_id", F.coalesce("spans", F.array()).alias("spans"))
    )


def _scan(docs: DataFrame) -> DataFrame:
    """Extract each row's rule and generic identifier `matches`, with their surrounding context.

    Spark does not return match offsets, so they are later derived from the gaps between matches.
    """
    search_rules = {**RULES, "other": ("", _IDENTIFIER_PATTERN)}
    df = docs.select("doc_id", sanitize_text().alias("text"))
    df = df.withColumn("text", F.expr("IF(text RLIKE '[0-9@]', text, '')"))
    match_exprs = []
    for name, (required_char, regex) in search_rules.items():
        values_col = f"{name}_values"
        gaps_col = f"{name}_gaps"
        matched_values = F.regexp_extract_all("text", F.lit(regex), 0)
        df = df.withColumn(
            values_col, F.when(F.col("text").contains(required_char), matched_values)
        )
        df = df.withColumn(
            gaps_col, F.when(F.size(values_col) > 0, F.split("text", regex))
        )
        match_exprs.append(
            f"""transform(coalesce({values_col}, array()), (value, place) -> named_struct(
                'search', '{name}', 'place', place, 'value', value,
                'gap', length({gaps_col}[place]),
                'before', right({gaps_col}[place], {_CONTEXT_CHARACTERS}),
                'after', left({gaps_col}[place + 1], {_CONTEXT_CHARACTERS})))"""
        )
    all_matches_expr = f"concat({', '.join(match_exprs)}) AS matches"
    return df.selectExpr(
        "monotonically_increasing_id() AS serial", "doc_id", all_matches_expr
    )


def _extract_mentions(doc_matches: DataFrame) -> DataFrame:
    """Return one row per seed, and per invalid match or other identifier that overlaps no seed."""
    match_window = Window.partitionBy("serial", "search").orderBy("place")
    end_offset = F.sum(F.col("gap") + F.length("value")).over(match_window)
    matches = (
        doc_matches.select("serial", F.inline("matches"))
        .repartition("serial")
        .withColumn("start", end_offset - F.length("value"))
        .withColumn("kind", F.nullif("search", F.lit("other")))
        .withColumn(
            "value", F.expr("IF(kind IS NULL, trim(TRAILING './-' FROM value), value)")
        )
        .where(F.expr(f"kind = 'email' OR length(value) >= {_MIN_IDENTIFIER_LENGTH}"))
        .withColumn("digits", F.regexp_replace("value", "[^0-9]", ""))
        .withColumns(
            {"end": F.col("start") + F.length("value"), "valid": _is_valid_match()}
        )
        # A number that fails validation is evidence against a pattern only if it is card-length.
        .where(
            "valid OR kind IS NULL OR kind = 'ip' OR length(digits) BETWEEN 16 AND 19"
        )
    )
    doc_window = Window.partitionBy("serial")
    prev_seed_end = F.expr("max(IF(valid, end, NULL))").over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.expr("min(IF(valid, start, NULL))").over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    return (
        matches.withColumn("touches", overlaps_seed)
        .where("valid OR NOT touches")
        .select(
            "serial",
            "kind",
            "valid",
            "start",
            "end",
            F.xxhash64(F.lower("value")).alias("identifier"),
            _context_patterns().alias("patterns"),
        )
    )


def _is_valid_match() -> Column:
    doubled_digit = "element_at(array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9), int(substr(digits, -place, 1)) + 1)"
    luhn_check = f"""aggregate(sequence(1, length(digits)), 0, (total, place) ->
        total + IF(place % 2 = 0, {doubled_digit}, int(substr(digits, -place, 1)))) % 10 = 0"""
    return F.expr(f"""CASE kind
            WHEN 'email' THEN true
            WHEN 'ip' THEN forall(split(value, '[.]'), part -> double(part) <= 255)
            WHEN 'card' THEN IF(length(digits) BETWEEN 16 AND 19, {luhn_check}, false)
            WHEN 'phone' THEN length(digits) BETWEEN 8 AND 15
            ELSE false END""")


def _context_patterns() -> Column:
    """Build a match's context patterns: one or two words before, one on each side, and two after."""
    words_before, words_after = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    far_left, left = (
        F.try_element_at(words_before, F.lit(index)) for index in (-2, -1)
    )
    right, far_right = (F.try_element_at(words_after, F.lit(index)) for index in (1, 2))
    space = F.lit(" ")
    return F.array_compact(
        F.array(
            F.concat(left, F.lit(" _")),
            F.concat(far_left, space, left, F.lit(" _")),
            F.concat(left, F.lit(" _ "), right),
            F.concat(F.lit("_ "), right, space, far_right),
        )
    )


def _bootstrap_identifiers(
    mentions: DataFrame, turns: int, min_confidence: float, min_support: int
) -> DataFrame:
    """Return each `identifier` discovered by bootstrapping, with its `kind` and `confidence`.

    An identifier counts once per pattern, however often it occurs. Joins are skew-aware, so the
    edges of a hot key, such as the pattern "the _" or an address on every page, are never shuffled
    to one partition.
    """
    edges = mentions.select("identifier", F.explode("patterns").alias("pattern"))
    edges = materialize(edges.distinct(), "pii-edges")
    skewed_keys = {
        column: find_skewed_keys(edges, [column]) for column in edges.columns
    }
    seeds = (
        mentions.where("kind IS NOT NULL")
        .groupBy("identifier")
        .agg(F.max(F.when(F.col("valid"), F.col("kind"))).alias("kind"))
        .selectExpr("identifier", "kind", "1D AS confidence", "false AS discovered")
    )
    labeled = materialize(seeds, "pii-identifiers")
    for _ in range(turns):
        graph = materialize(
            skew_aware_join(edges, labeled, ["identifier"], skewed_keys["identifier"]),
            "pii-graph",
        )
        patterns = materialize(
            _confident_patterns(graph, min_confidence, min_support), "patterns"
        )
        best_label = F.max(F.struct("confidence", "kind")).alias("best")
        unlabeled_edges = graph.where("discovered IS NULL").select(*edges.columns)
        newly_labeled = (
            skew_aware_join(
                unlabeled_edges, patterns, ["pattern"], skewed_keys["pattern"], "inner"
            )
            .groupBy("identifier")
            .agg(best_label)
            .selectExpr(
                "identifier", "best.kind", "best.confidence", "true AS discovered"
            )
        )
        newly_labeled = materialize(newly_labeled, "pii-identifiers")
        if newly_labeled.isEmpty():
            break
        labeled = union_by_name(labeled, newly_labeled)
    return labeled.where("discovered").drop("discovered")


def _confident_patterns(
    graph: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Return each `pattern` that meets both thresholds, with its best `kind` and `confidence`."""
    stats_by_kind = graph.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("trust"),
        F.count("*").alias("support"),
        F.sum(F.coalesce("confidence", F.lit(_UNKNOWN_WEIGHT))).alias("weight"),
    )
    best_label = F.max(
        F.when(F.col("kind").isNotNull(), F.struct("trust", "kind", "support"))
    )
    return (
        stats_by_kind.groupBy("pattern")
        .agg(best_label.alias("best"), F.sum("weight").alias("weight"))
        .where(F.col("best.support") >= min_support)
        .selectExpr("pattern", "best.kind", "best.trust / (weight + 1) AS confidence")
        .where(F.col("confidence") >= min_confidence)
    )
