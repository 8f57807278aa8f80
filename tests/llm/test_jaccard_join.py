"""Tests for sketch bounds, and for the Jaccard join and its components against brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm.components import connected_components
from farebox.llm.jaccard_join import JaccardJoin
from farebox.llm.parity_sketch import (
    JaccardRule,
    build_parity_sketch,
    build_shingle_set,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    shingles,
)


def make_number_sequence(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


def brute_force_jaccard_join(rows, join: JaccardJoin) -> Counter:
    shingle_sets = [shingles(row[1], join.shingle_words) for row in rows]
    components = [{index} for index in range(len(rows))]
    threshold = Fraction(str(join.threshold))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and j not in components[i] and len(a & b) >= threshold * len(a | b):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    component_doc_ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return Counter(
        (row[0], len(shingle_set), min(doc_ids, default=None), len(component))
        for row, shingle_set, doc_ids, component in zip(
            rows, shingle_sets, component_doc_ids, components
        )
    )


def generate_near_duplicate_corpus() -> list[tuple[int, str]]:
    """Generate a corpus with near-duplicates above and below any similarity threshold.

    It also contains a chain of cumulative edits, exact duplicates, and shared boilerplate.
    """
    rng, texts = random.Random(7), []

    def apply_random_edits(text: str, num_edits: int) -> str:
        tokens = text.split()
        for _ in range(num_edits):
            i = rng.randrange(len(tokens))
            tokens[i : i + 1] = rng.choices(["x", "y"], k=rng.randint(0, 2))
        return " ".join(tokens)

    for seed, length, copies in [(1, 130, 120), (2, 66, 40), (3, 260, 30), (4, 9, 15)]:
        texts += [
            apply_random_edits(generate_text(seed, length), rng.randint(0, 6))
            for _ in range(copies)
        ]
    texts.append(generate_text(5, 120))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2))
    texts += [generate_text(6, 50)] * 200
    texts += [
        f"{generate_text(7, 80)} {generate_text(100 + n, n % 25)}" for n in range(75)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@given(st.text("aAb \n\v\u00a0É"), st.integers(1, 5))
def test_hash_count_equals_shingle_count(text, size):
    assert len(build_shingle_set(text.encode(), size)) == len(shingles(text, size))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300), st.integers(0, 40), st.integers(0, 40), st.integers(40, 100)
)
def test_sketches_have_no_false_negatives(shared, left_only, right_only, threshold_pct):
    left = build_shingle_set(make_number_sequence(-left_only, shared).encode(), 1)
    right = build_shingle_set(make_number_sequence(0, shared + right_only).encode(), 1)
    assert (
        np.bitwise_count(
            build_parity_sketch(left, 3) ^ build_parity_sketch(right, 3)
        ).sum()
        <= left_only + right_only
    )

    rule = JaccardRule(Fraction(threshold_pct, 100))
    is_match = 100 * shared >= threshold_pct * (left_only + shared + right_only)
    assert rule.merge_linked([left, right], np.array([0, 1])).tolist() == [
        0,
        0 if is_match else 1,
    ]
    prefix_keys = [
        {
            key
            for max_distance, keys in rule.band_keys(shingle_set)
            for key in sorted(keys)[: max_distance + 1]
        }
        for shingle_set in (left, right)
    ]
    assert not is_match or prefix_keys[0] & prefix_keys[1]


@pytest.mark.parametrize("join", [JaccardJoin(), JaccardJoin(4, 0.85, block_size=6)])
def test_components_match_brute_force(spark, join):
    rows = generate_near_duplicate_corpus()
    assert Counter(
        join.components(documents(spark, rows)).collect()
    ) == brute_force_jaccard_join(rows, join)


def test_links_between_equivalence_classes_match_brute_force(spark):
    rows = [*generate_near_duplicate_corpus(), (1000, None), (1001, "")]
    representatives = {}
    shingle_sets = {doc_id: frozenset(shingles(text, 5)) for doc_id, text in rows}
    classes = {
        doc_id: representatives.setdefault(shingle_set or doc_id, doc_id)
        for doc_id, shingle_set in shingle_sets.items()
    }
    expected = [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(
            ((rep_id, shingle_sets[rep_id]) for rep_id in representatives.values()), 2
        )
        if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    members, pairs = JaccardJoin(block_size=30).links(documents(spark, rows))
    assert dict(members.collect()) == classes
    assert sorted(pairs.collect()) == expected


def test_threshold_is_inclusive_across_size_bands(spark):
    # 119 of 140 is exactly the 85% threshold; 118 of 140 is just below it.
    texts = [
        make_number_sequence(0, 140),
        make_number_sequence(0, 119),
        make_number_sequence(500, 640),
        make_number_sequence(500, 618),
    ]
    result = JaccardJoin(1, 0.85).components(documents(spark, enumerate(texts)))
    expected = [(0, 140, 0, 2), (1, 119, 0, 2), (2, 140, 2, 1), (3, 118, 3, 1)]
    assert sorted(result.collect()) == expected


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (8, generate_text(4, 59_000)),
        (9, "Two words"),
        (10, "two\tWORDS"),
        (11, "two words more"),
    ]
    docs = create_edge_case_documents(spark).unionByName(
        documents(spark, extra_rows), allowMissingColumns=True
    )
    join = JaccardJoin()
    assert Counter(join.components(docs).collect()) == brute_force_jaccard_join(
        EDGE_CASE_ROWS + extra_rows, join
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_shuffled_chain_forms_one_component(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), (71, 70), (70, 71), (80, 80)]
    result = connected_components(spark.createDataFrame(edges, "one long, other long"))
    assert sorted(result.collect()) == [*((node, 0) for node in range(1, 60)), (71, 70)]
