"""Tests for bottom-k estimates against exact shingle sets, and for lossless sketch merging."""

import pytest

from farebox.llm.fingerprints import BottomK, as_hex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    shingles,
)


def make_number_sequence(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


def estimates(spark, sketch: BottomK, pairs) -> list[tuple]:
    texts = spark.createDataFrame(pairs, "one string, other string").coalesce(2)
    fingerprints = texts.select(
        *(sketch.of(name).alias(name) for name in texts.columns)
    )
    return fingerprints.select(
        sketch.resemblance("one", "other"),
        sketch.containment("one", "other"),
        sketch.distinct_shingles("one"),
    ).collect()


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [
        ("a b c d", "B\tc  D e f"),
        ("a", "a b"),
        (None, " "),
        ("", "a"),
        ("a b a b", None),
    ]
    expected = [(2 / 5, 2 / 3, 3), (0, 0, 1), (1, 1, 0), (0, 1, 0), (0, 0, 2)]
    assert estimates(spark, BottomK(shingle_words=2), pairs) == expected


def test_long_texts_are_estimated_within_three_standard_errors(spark):
    pairs = [
        (make_number_sequence(0, 9000), make_number_sequence(shift, 12_000))
        for shift in range(0, 10_000, 1500)
    ]
    for (left, right), result in zip(pairs, estimates(spark, BottomK(k=400), pairs)):
        a, b = shingles(left, 5), shingles(right, 5)
        assert result[:2] == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a)), abs=0.08
        )
        assert result[2] == pytest.approx(len(a), rel=0.15)


def test_containment_is_null_when_contained_text_is_not_sampled(spark):
    (result,) = estimates(
        spark,
        BottomK(k=2),
        [(make_number_sequence(0, 6), make_number_sequence(0, 9000))],
    )
    assert result[1] is None


def test_fingerprint_keeps_k_smallest_hashes_and_is_mergeable(spark):
    sketch = BottomK(k=50)
    full_text = make_number_sequence(0, 10_004)
    chunks = [
        (None, make_number_sequence(start, start + 1004))
        for start in range(0, 10_000, 1000)
    ] * 2
    fingerprints = documents(spark, [*chunks, (1, None)]).withColumn(
        "hashes", sketch.of("text")
    )
    merged = dict(sketch.merge_groups(fingerprints, ["doc_id"], "hashes").collect())
    full_text_df = documents(spark, [(1, full_text)])
    fingerprint, all_hashes = full_text_df.select(
        sketch.of("text"), BottomK(k=99_999).of("text")
    ).first()
    assert len(all_hashes) == 10_000
    assert (
        merged == {None: fingerprint, 1: []} and fingerprint == sorted(all_hashes)[:50]
    )


def test_handles_edge_case_rows(spark):
    result = (
        create_edge_case_documents(spark).select(as_hex(BottomK().of("text"))).collect()
    )
    fingerprints = [row[0] for row in result]
    assert list(map(len, fingerprints)) == [
        16 * min(128, len(shingles(row[1], 5))) for row in EDGE_CASE_ROWS
    ]
    assert fingerprints[0] == fingerprints[1] == fingerprints[-2] != fingerprints[2]


def test_long_text_is_not_truncated(spark):
    prefix = "again " * 50_000
    (result,) = estimates(
        spark,
        BottomK(),
        [(prefix + generate_text(1, 500), prefix + generate_text(2, 500))],
    )
    assert result[0] < 0.05


def test_empty_input_returns_no_fingerprints(spark):
    fingerprints = documents(spark, []).withColumn("hashes", BottomK().of("text"))
    assert BottomK().merge_groups(fingerprints, ["source"], "hashes").collect() == []
