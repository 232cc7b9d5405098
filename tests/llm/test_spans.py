"""Tests for secret and PII detection against reference regular expressions.

All credentials, addresses and numbers in this module are synthetic.
"""

import math
import random
import re
import string
from collections import Counter

import pytest

from tests.comparing import physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from touchledger.llm import pii, secret_scan
from touchledger.llm.automata import _are_compatible
from touchledger.sources.tables import create_local_dataframe


def digits(match):
    return [int(char) for char in match[0] if char.isdigit()]


def passes_luhn(match):
    reversed_digits = digits(match)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and checksum % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def find_reference_spans(rules, text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def make_random_docs(fragments, num_docs):
    rng = random.Random(0)
    return [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for n in range(num_docs)
    ]


def random_string(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def collect_spans(spans_df, kinds):
    return Counter(
        (row.doc_id, *(span[:3] for span in row.spans if span.kind in kinds))
        for row in spans_df.collect()
    )


def test_secret_spans_match_reference_regexes(spark):
    fragments = [
        *"=:\"' 😀é",
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "ſecret",
        "AKIA",
        "Q7" * 4,
    ]
    rows = [
        *make_random_docs([*fragments, "token=", "0a1b2c3d4e5f", "xy"], 3000),
        *EDGE_CASE_ROWS,
    ]
    expected = Counter(
        (
            doc_id,
            *sorted(find_reference_spans(SECRET_RULES, text), key=lambda span: span[1]),
        )
        for doc_id, text in rows
    )
    assert (
        collect_spans(secret_scan.find_secrets(documents(spark, rows)), SECRET_RULES)
        == expected
    )


def test_state_merging_generalizes_and_preserves_format():
    automaton = _are_compatible(
        "zz_" + random_string(n, "9f", 10 + n % 9) for n in range(800)
    )
    assert len(automaton.states) < 40
    assert automaton.log_likelihood("zz_" + "f9" * 7) > -20
    assert automaton.log_likelihood("z_z" + "f9" * 7) == -math.inf
    for state in automaton.states:
        assert sum(
            math.exp(log_prob) for log_prob, _ in state.values()
        ) == pytest.approx(1)


def test_learned_formats_detect_secrets_without_keywords(spark):
    def make_api_key(seed):
        return "zq_" + random_string(seed, string.ascii_letters + string.digits, 32)

    def make_ticket(seed):
        return "-".join(
            random_string(f"{seed}{part}", "GHJKLMNPQ23456789", 6) for part in range(4)
        )

    rows = [
        (n, f"{generate_text(n)} api_key: {make_api_key(n)} internationalisation")
        for n in range(200)
    ]
    rows += [(500, f"😀 {make_api_key(500)}."), (501, make_ticket(501))]
    rows += [(502, "misunderstandings2020 ELECTROENCEPHALOGRAPHY 4111111111111111")]
    tickets = [("ticket", make_ticket(n)) for n in range(300)]
    examples_df = create_local_dataframe(spark, tickets, "kind STRING, value STRING")
    spans_by_doc = dict(
        secret_scan.find_secrets(documents(spark, rows), examples_df).collect()
    )
    assert [spans_by_doc[n] for n in (500, 501, 502)] == [
        [("format", 2, 37)],
        [("format", 0, 27)],
        [],
    ]


def test_sampling_limits_examples_per_kind_before_shuffle(spark):
    kind_expr = "IF(id < 30, 'rare', 'common') AS kind"
    shapes_df = spark.range(20_000).selectExpr(
        kind_expr, "'f9' AS shape", "xxhash64(id) AS lot"
    )
    sampled_df = secret_scan.sample_examples(
        shapes_df.union(shapes_df), secret_scan.MAX_EXAMPLES
    )
    assert re.search("WindowGroupLimit .* Partial", physical_plan(sampled_df))
    expected = {"rare": 30, "common": secret_scan.MAX_EXAMPLES}
    assert dict(sampled_df.groupBy("kind").count().collect()) == expected


def test_redaction_changes_only_the_secrets(spark):
    docs = documents(
        spark, [(1, f'é token = "{"3f" * 20}" and AKIA{"Q7" * 8}.'), *EDGE_CASE_ROWS]
    )
    redacted_df = secret_scan.redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = Counter([(1, 'é [SECRET]" and [SECRET].'), *EDGE_CASE_ROWS])
    assert Counter(row[:2] for row in redacted_df.collect()) == expected


def test_pii_spans_match_reference_regexes(spark):
    fragments = [
        *"@.. -+()_😀",
        "ann",
        "b.example",
        "@c.test",
        "7",
        "256",
        "0012",
        "10.0.",
        "+1 555",
    ]
    rows = [
        *make_random_docs(
            [*fragments, "4111 1111 1111 1111", "5500005555555559"], 3000
        ),
        *EDGE_CASE_ROWS[:-1],
    ]
    expected = Counter(
        (doc_id, *find_reference_spans(PII_RULES, text)) for doc_id, text in rows
    )
    assert (
        collect_spans(pii.find_personal_data(documents(spark, rows)), PII_RULES)
        == expected
    )


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "1 " * 100_000,
        "x" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    texts += ["+1" + "-" * 300_000, "to 10.0.0.1 " * 20_000]
    spans_df = pii.find_personal_data(documents(spark, list(enumerate(texts))))
    assert [len(row.spans) for row in spans_df.orderBy("doc_id").collect()] == [
        0,
        0,
        0,
        1,
        0,
        20_000,
    ]


def test_context_patterns_discover_identifiers_iteratively(spark):
    seed_texts = [f"Please ring +1 555 010 {n:04d} soon." for n in range(40)]
    local_phone_texts = [
        f"Please ring 555-02{n:02d} soon. Our hotline 555-02{n:02d}." for n in range(12)
    ]
    texts = [
        *seed_texts,
        *local_phone_texts,
        "Our hotline 0800 123 456.",
        "Part number 555-9999 is sold out.",
    ]
    docs = documents(spark, list(enumerate(texts)))

    def discover_identifiers(iterations):
        rows = (
            pii.find_personal_data(docs, iterations)
            .where("doc_id >= 51")
            .orderBy("doc_id")
            .collect()
        )
        return [
            [(span.kind, texts[n][span.start : span.end]) for span in spans]
            for n, spans in rows
        ]

    local_phone_matches = [("context_phone", "555-0211")] * 2
    assert discover_identifiers(1) == [local_phone_matches, [], []]
    assert discover_identifiers(3) == [
        local_phone_matches,
        [("context_phone", "0800 123 456")],
        [],
    ]


def test_splitting_skewed_patterns_and_identifiers_preserves_spans(
    spark, splitting_spark
):
    seed_texts = [f"Please ring +1 555 010 {n:04d} soon." for n in range(40)]
    hot_key_texts = [
        f"{generate_text(n, 5)} 555-0200 {generate_text(-n, 5)}" for n in range(20)
    ]
    rows = list(enumerate([*seed_texts, "Please ring 555-0200 soon.", *hot_key_texts]))
    baseline_spans, split_spans = (
        dict(pii.find_personal_data(documents(session, rows)).collect())
        for session in (spark, splitting_spark)
    )
    assert split_spans == baseline_spans
    assert [span.kind for n in range(40, 61) for span in split_spans[n]] == [
        "context_phone"
    ] * 21


def test_patterns_are_not_learned_from_duplicates_or_invalid_matches(spark):
    duplicates = ["Please ring +1 555 010 0000 soon."] * 50
    ip_like_texts = [f"It runs version {n * 60}.0.0.1 now." for n in range(12)]
    texts = [
        *duplicates,
        *ip_like_texts,
        "Please ring 555-0200 soon.",
        "It runs version 7.1-beta now.",
    ]
    spans_df = pii.find_personal_data(documents(spark, list(enumerate(texts))))
    assert {span.kind for row in spans_df.collect() for span in row.spans} == {
        "phone",
        "ip",
    }


@pytest.mark.parametrize("find", [secret_scan.find_secrets, pii.find_personal_data])
def test_empty_input_returns_no_spans(spark, find):
    assert find(documents(spark, [])).collect() == []
