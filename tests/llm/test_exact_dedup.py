"""Tests for Misra-Gries error bounds, and for hot- and cold-key dedup against brute force."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from farebox.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lowered,
    create_edge_case_documents,
)


def generate_skewed_rows() -> list[tuple[int, str]]:
    texts = (
        ["Hot", "hOT"] * 200 + ["warm"] * 150 + [f"cold {n // 3}" for n in range(650)]
    )
    return list(enumerate(random.Random(0).sample(texts, len(texts))))


def brute_force_dedup(rows) -> Counter:
    ids_by_digest = defaultdict(list)
    marked_rows = Counter()
    for doc_id, text, *_ in rows:
        ids_by_digest[sha256(lowered(text).encode()).hexdigest()].append(doc_id)
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        marked_rows.update(
            (member_id, ids[0], len(ids), i == 0, digest)
            for i, member_id in enumerate(ids)
        )
    return marked_rows


@pytest.mark.parametrize("partitions", [1, 40])
def test_misra_gries_is_bounded_and_finds_all_heavy_hitters(spark, partitions):
    rows = generate_skewed_rows()
    summary = dict(
        misra_gries(documents(spark, rows).repartition(partitions), "text", 9).collect()
    )
    assert {"Hot", "hOT", "warm"} <= summary.keys() and len(summary) <= 9
    for text, count in Counter(text for _, text in rows).items():
        assert count - len(rows) / 10 <= summary.get(text, 0) <= count


@pytest.mark.parametrize("counters", [1, 9, 4096])
def test_hot_key_split_does_not_change_result(spark, counters):
    rows = generate_skewed_rows()
    docs = documents(spark, rows)
    expected = brute_force_dedup(rows)
    assert Counter(mark_exact_duplicates(docs, counters).collect()) == expected
    retained_ids = [
        row.doc_id for row in drop_exact_duplicates(docs, counters).collect()
    ]
    assert sorted(retained_ids) == sorted({keep_id for _, keep_id, *_ in expected})


def test_lowercases_only_ascii_letters(spark):
    texts = ["Été A", "été a", "Été a", "\u212a", "k", "k "]
    result = mark_exact_duplicates(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert [row.keep_id for row in result.collect()] == [2, 1, 2, 3, 4, 5]


@pytest.mark.parametrize("counters", [1, 4096])
def test_handles_edge_case_rows(spark, counters):
    duplicated_docs = create_edge_case_documents(spark).union(
        create_edge_case_documents(spark)
    )
    assert Counter(
        mark_exact_duplicates(duplicated_docs, counters).collect()
    ) == brute_force_dedup(EDGE_CASE_ROWS * 2)


def test_empty_input_returns_no_duplicates(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
