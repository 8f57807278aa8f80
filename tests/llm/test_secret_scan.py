"""Test trigram queries and the indexed scan against regex searches. All credentials are fake."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    build_trigram_index,
    find_secrets,
)
from farebox.llm.trigram_query import derive_query, evaluate, trigrams_of
from farebox.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lowered,
    create_edge_case_documents,
)

ACCESS_KEY = "AKIA" + "X7" * 8

FRAGMENTS = [
    *[
        "PassWord",
        "passwd",
        "secret",
        "token",
        "API_KEY",
        "apikey",
        "to\u212aen",
        "ſecret",
    ],
    *[
        "=",
        " = ",
        '": "',
        ":",
        " ",
        "\n",
        "é😀",
        "short",
        "longer",
        "ab12" * 5,
        "f00d",
        "AKIA",
    ],
    *[ACCESS_KEY, "Bearer ", "ftp://me:madeup@", "-----BEGIN RSA PRIVATE KEY-----"],
    f"eyJ{'a' * 9}.eyJ{'b' * 9}.{'c' * 16}",
]

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "[ab]", "[^a]", ".", "é", r"\b", "[a-c]", "(?=a)"]
    ),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{0}"]),
    )
    | st.builds("(?i:{})".format, inner),
    max_leaves=6,
)


def brute_force_scan(text, rules=DEFAULT_RULES) -> tuple:
    spans = [
        (match.start(rule.group), rule_index, rule.kind, match.end(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((start, kind, end) for start, _, kind, end in sorted(spans))


def count_spans_by_id(secrets_df) -> Counter:
    return Counter((row.doc_id, tuple(row.secrets)) for row in secrets_df.collect())


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        (r"AKIA[A-Z0-9]+", {"aki", "kia"}),
        (r"api_?key", {"api", "pi_", "i_k", "_ke", "pik", "ike", "key"}),
        (r"(abc\d+|xyz)+.[01]23", {"abc", "xyz", "023", "123"}),
    ],
)
def test_derives_required_trigrams(pattern, trigrams):
    assert trigrams_of(derive_query(pattern)) == trigrams


@pytest.mark.parametrize(
    "pattern",
    [r"[0-9a-f]{24,}", "abc|d", "(abc)*", r"\p{L}abc", "[a-z&&[^b]]cd", "(?iu)secret"],
)
def test_unindexable_patterns_require_full_scan(pattern):
    assert derive_query(pattern) is None


@settings(max_examples=1500, deadline=None)
@given(
    PATTERNS, st.lists(st.sampled_from(["a", "b", "B", "c", "é", " ", "abc", "CAB"]))
)
def test_trigram_query_has_no_false_negatives(pattern, parts):
    query = derive_query(pattern)
    text = "".join(parts)
    if query and re.search(pattern, text):
        assert evaluate(query, lowered(text).__contains__)


def test_spans_match_hand_computed_examples(spark):
    truncated_key = ACCESS_KEY[:-1]
    texts = [
        "😀 Token = 'abcdef'",
        "token=token: abcdefg",
        f"secret:{'0' * 24} {truncated_key}",
    ]
    secrets_df = find_secrets(documents(spark, enumerate(texts))).orderBy("doc_id")
    expected = [[(11, "assign", 17)], [], [(7, "assign", 31), (7, "hex", 31)]]
    assert [row.secrets for row in secrets_df.collect()] == expected


def test_scan_matches_brute_force_on_random_texts(spark):
    rng = random.Random(0)
    rows = [
        (n - 999, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))))
        for n in range(2000)
    ]
    expected = Counter((doc_id, brute_force_scan(text)) for doc_id, text in rows)
    assert len({kind for _, spans in expected for _, kind, _ in spans}) == len(
        DEFAULT_RULES
    )
    assert count_spans_by_id(find_secrets(documents(spark, rows))) == expected


def test_stored_index_prunes_candidates_only_for_rules_with_trigrams(spark):
    docs_df = documents(spark, [(1, "pin 1234"), (2, "pin 5678")])
    index_df = materialize(build_trigram_index(docs_df.filter("doc_id = 1")))
    assert {row.trigram for row in index_df.collect()} == {
        "pin",
        "in ",
        "n 1",
        " 12",
        "123",
        "234",
    }
    rules = [SecretRule("pin", r"pin \d+"), SecretRule("digits", r"\d{4}")]
    assert count_spans_by_id(find_secrets(docs_df, rules, index_df)).keys() == {
        (1, ((0, "pin", 8), (4, "digits", 8))),
        (2, ((4, "digits", 8),)),
    }


def test_handles_edge_case_rows_and_secrets_spanning_window_boundaries(spark):
    extra_rows = [(100 * n, "é😀" * 8190 + "x" * n + ACCESS_KEY) for n in range(6)]
    extra_rows += [
        (None, ACCESS_KEY),
        (1, ACCESS_KEY),
        (1, ACCESS_KEY),
        (9, "token=abcdef " * 20_000),
    ]
    docs_df = create_edge_case_documents(spark).unionByName(
        documents(spark, extra_rows), allowMissingColumns=True
    )
    secrets_df = find_secrets(docs_df)
    assert secrets_df.columns == docs_df.columns
    assert count_spans_by_id(secrets_df) == Counter(
        (row[0], brute_force_scan(row[1])) for row in EDGE_CASE_ROWS + extra_rows
    )


def test_empty_input_has_no_secrets(spark):
    assert find_secrets(documents(spark, [])).collect() == []
