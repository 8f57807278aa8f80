"""Test target allocation, minimum-cost flow routing and seeded document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.llm.expressions import word_count
from farebox.llm.mixing import mix_sources
from farebox.llm.quota_flow import allocate_capped_targets, route_tokens
from farebox.llm.recipe import mix_by_source
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    words,
)

DOC_SIZE_SCHEMA = "doc_id long, sources array<string>, tokens long"


def run_mix_sources(docs_df, weights, **options):
    return mix_sources(docs_df, F.col("sources"), F.col("tokens"), weights, **options)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    # Initial shares are 20, 40 and 60. Capping c at 15 raises b to 70, which is then capped at 50.
    targets = allocate_capped_targets(
        {"a": 1, "b": 2, "c": 3}, {"a": 900, "b": 50, "c": 15, "d": 9}, 120
    )
    assert targets == {"a": 55, "b": 50, "c": 15, "d": 0}


def test_shared_pool_is_allocated_to_source_with_no_other_pool():
    allocations = route_tokens(
        {("a", "b"): 80, ("a",): 80}, {"a": 80, "b": 80}, max_epochs=3
    )
    assert allocations == {"a": {("a",): 80}, "b": {("a", "b"): 80}}


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=4, max_size=4),
    st.tuples(*[st.integers(0, 7)] * 3),
)
def test_routing_finds_min_cost_max_flow(pool_sizes, targets):
    pools = dict(zip([("a", "b"), ("b", "c"), ("a",), ("c",)], pool_sizes))
    quotas = dict(zip("abc", targets))

    def score_flow(tokens_by_pool: Counter) -> tuple[int, int]:
        epochs = [
            token // pools[pool]
            for pool in pools
            for token in range(tokens_by_pool[pool])
        ]
        return len(epochs), -sum(epoch**2 for epoch in epochs)

    def enumerate_allocations(source: str) -> list[Counter]:
        source_pools = [pool for pool in pools if source in pool]
        amounts = product(range(quotas[source] + 1), repeat=2)
        return [
            Counter(dict(zip(source_pools, pair)))
            for pair in amounts
            if sum(pair) <= quotas[source]
        ]

    flows = (
        sum(parts, Counter()) for parts in product(*map(enumerate_allocations, quotas))
    )
    best_score = max(
        score_flow(flow)
        for flow in flows
        if all(flow[pool] <= 3 * pools[pool] for pool in pools)
    )
    allocations = route_tokens(pools, quotas, max_epochs=3)
    assert all(allocations[source].total() <= quotas[source] for source in quotas)
    assert all(source in pool for source in quotas for pool in allocations[source])
    assert score_flow(sum(allocations.values(), Counter())) == best_score


def test_overlapping_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    source_sets = [
        ["web"],
        ["web"],
        ["web", "news"],
        ["news", "web"],
        ["news", "law"],
        ["law"],
    ]
    rows = [
        (doc_id, rng.choice(source_sets), rng.randint(1, 40)) for doc_id in range(3000)
    ]
    docs_df = spark.createDataFrame(rows, DOC_SIZE_SCHEMA)
    weights = {"web": 1, "news": 1, "law": 2}
    decisions = run_mix_sources(docs_df, weights).decisions.collect()

    sampled_tokens = Counter()
    total = sum(size for *_, size in rows)
    for document, size, assigned_sources in decisions:
        assert (
            set(assigned_sources) <= set(document.sources)
            and len(assigned_sources) <= 2
        )
        sampled_tokens.update(
            {
                source: size * assigned_sources.count(source)
                for source in assigned_sources
            }
        )
    assert all(
        abs(sampled_tokens[name] - total * weight / 4) < 2 * 40
        for name, weight in weights.items()
    )
    assert sorted(
        run_mix_sources(docs_df.repartition(5), weights).decisions.collect()
    ) == sorted(decisions)
    assert sorted(
        run_mix_sources(docs_df, weights, seed=1).decisions.collect()
    ) != sorted(decisions)


def test_small_source_meets_target_despite_long_document(spark):
    # Each source has one 200-token document and 100 4-token documents. In a third of all orderings
    # the 50% cutoff falls inside the long one, which would miss the target by up to 100 tokens.
    names = [f"source {i}" for i in range(12)]
    source_size_pairs = product(names, [200, *[4] * 100])
    rows = [
        (doc_id, [name], size) for doc_id, (name, size) in enumerate(source_size_pairs)
    ]
    mix = run_mix_sources(
        spark.createDataFrame(rows, DOC_SIZE_SCHEMA),
        dict.fromkeys(names, 1),
        budget=12 * 300,
    )
    token_totals_df = mix.documents().groupBy(F.col("sources")[0]).sum("tokens")
    assert dict(token_totals_df.collect()) == dict.fromkeys(names, 300)


def test_sources_sharing_one_pool_split_the_shortfall(spark):
    rows = [
        (1, ["a", "b"], 10),
        (2, None, 5),
        (3, ["a", "b"], None),
        (4, ["unweighted"], 5),
    ]
    mix = run_mix_sources(
        spark.createDataFrame(rows, DOC_SIZE_SCHEMA), {"a": 1, "b": 1}, budget=60
    )
    assert mix.quotas.collect() == [
        ("a", 10, 30, 15),
        ("b", 10, 30, 15),
        ("unweighted", 5, 0, 0),
    ]
    assert [row.doc_id for row in mix.documents().collect()] == [1, 1, 1]


def test_exceeding_max_pools_raises(spark):
    with pytest.raises(ValueError, match="more than 1 source sets"):
        run_mix_sources(
            spark.createDataFrame([(1, ["a"], 1), (2, ["b"], 1)], DOC_SIZE_SCHEMA),
            {},
            max_pools=1,
        )


def test_edge_case_rows_get_one_decision_each_and_null_source_is_weighted_last(spark):
    docs_df = create_edge_case_documents(spark).filter("doc_id IS DISTINCT FROM 5")
    mix = mix_by_source(docs_df, word_count("text"))
    decisions = mix.decisions.select(
        "document.doc_id", "size", F.size("drawn_for")
    ).collect()
    expected = [(row[0], len(words(row[1]))) for row in EDGE_CASE_ROWS if row[0] != 5]
    assert Counter(row[:2] for row in decisions) == Counter(expected)
    assert all(copies <= 3 * (size > 0) for _, size, copies in decisions)
    # Of 346 words, the null source is capped at 3 x its 41 words and the rest is split 1:2.
    targets = dict(mix.quotas.select("source", "target").collect())
    assert targets == pytest.approx({"books": 223 / 3, "web": 446 / 3, None: 123})


def test_empty_input_produces_empty_mix(spark):
    mix = mix_by_source(documents(spark, []), word_count("text"))
    assert mix.decisions.collect() == mix.quotas.collect() == []
