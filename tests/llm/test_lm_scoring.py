"""Test lattice scores against exhaustive segmentation and word scores against Python counts."""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import lm_scoring
from farebox.llm.subword_lattice import PieceModel
from farebox.llm.tokenizing import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    words,
)

PIECE_WEIGHTS = {
    b" ": 9,
    b" a": 5,
    b"a": 7,
    b"b": 3,
    b"ab": 4,
    b"aba": 2,
    b" bab": 6,
    "é".encode(): 1,
}
SMALL_MODEL = PieceModel.from_scores(
    {piece: math.log(weight) for piece, weight in PIECE_WEIGHTS.items()}
)

# The end token and the 248 other bytes that can occur in a word each get the minimum weight.
TOTAL_WEIGHT = sum(PIECE_WEIGHTS.values()) + 248 + 1


def enumerate_segmentations(word_bytes: bytes) -> Iterator[list[float]]:
    """Yield the piece probabilities for each possible segmentation of the bytes."""
    if not word_bytes:
        yield []
    for length in range(1, len(word_bytes) + 1):
        if weight := PIECE_WEIGHTS.get(word_bytes[:length], length == 1):
            yield from (
                [weight / TOTAL_WEIGHT, *rest]
                for rest in enumerate_segmentations(word_bytes[length:])
            )


def chance(word: str) -> float:
    return sum(map(math.prod, enumerate_segmentations(f" {word}".encode())))


@pytest.fixture(scope="module")
def given_model():
    path = tokenizer_file("piece_bpe_32k.model")
    return PieceModel.from_sentencepiece(path, scores_are_ranks=True)


@settings(deadline=None)
@given(st.lists(st.text("abé😀", min_size=1, max_size=7), max_size=5))
def test_lattice_probabilities_and_counts_match_brute_force(sample_words):
    word_array = pa.array(sample_words, pa.string())
    counts = np.arange(len(sample_words)) + 1
    np.testing.assert_allclose(
        np.exp(SMALL_MODEL.word_log_probs(word_array)), list(map(chance, sample_words))
    )

    # The pieces in PIECE_WEIGHTS have distinct probabilities, so they can be keyed by weight.
    expected = Counter()
    for word, count in zip(sample_words, counts):
        for piece_probs in enumerate_segmentations(f" {word}".encode()):
            for prob in piece_probs:
                expected[round(prob * TOTAL_WEIGHT)] += (
                    count * math.prod(piece_probs) / chance(word)
                )
    weights = np.rint(np.exp(SMALL_MODEL.log_probs) * TOTAL_WEIGHT).astype(int)
    actual = np.bincount(weights, SMALL_MODEL.expected_counts(word_array, counts))
    np.testing.assert_allclose(actual, [expected[weight] for weight in range(10)])


def test_document_probability_is_product_of_word_and_end_token_probabilities(spark):
    texts = ["AB  bab\nab", "é", "", None]
    rows = lm_scoring.score_by_lattice(
        documents(spark, enumerate(texts)), SMALL_MODEL
    ).collect()
    expected = [
        math.log10(math.prod(map(chance, words(text))) / TOTAL_WEIGHT) for text in texts
    ]
    assert [row.score for row in rows] == pytest.approx(expected)


def test_adaptation_favours_in_domain_held_out_text(spark, given_model):
    counts = lm_scoring.count_words(
        documents(spark, ((n, generate_text(n, 300)) for n in range(100)))
    )
    adapted_model = lm_scoring.adapt_piece_model(given_model, counts)
    assert np.exp(adapted_model.log_probs).sum() == pytest.approx(1)
    held_out_df = documents(
        spark, [(1, generate_text(999, 200)), (2, generate_text(999, 200, "east"))]
    )
    before, after = (
        [row.score for row in lm_scoring.score_by_lattice(held_out_df, model).collect()]
        for model in (given_model, adapted_model)
    )
    assert after[0] > 0.7 * before[0] and after[1] < before[1]


@pytest.mark.parametrize("broadcast_words", [0, 20, 10_000])
def test_word_scores_of_edge_case_rows_match_python_counts(spark, broadcast_words):
    docs_df = create_edge_case_documents(spark).selectExpr("*", "text AS own")
    counts = lm_scoring.count_words(docs_df.filter("source = 'web'"))
    scored_df = lm_scoring.score_by_word_counts(docs_df, counts, broadcast_words)

    expected_counts = Counter(
        token
        for row in EDGE_CASE_ROWS
        if row[3] == "web"
        for token in [*words(row[1]), " "]
    )
    assert (counts.tokens, counts.different_tokens) == (
        expected_counts.total(),
        len(expected_counts),
    )
    rows = scored_df.collect()
    assert Counter((row.doc_id, row.own) for row in rows) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    for row in rows:
        token_counts = np.array(
            [expected_counts[token] for token in [*words(row.own), " "]]
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        expected = np.log10(
            (token_counts + 1) / (expected_counts.total() + len(expected_counts) + 1)
        ).sum()
        assert row.base_score == pytest.approx(expected)


def test_lattice_scores_of_edge_case_rows_are_finite(spark, given_model):
    rows = lm_scoring.score_by_lattice(
        create_edge_case_documents(spark), given_model
    ).collect()
    assert [row[:4] for row in rows] == EDGE_CASE_ROWS
    assert all(-math.inf < row.score < 0 for row in rows)
    assert rows[0].score == rows[1].score == rows[-2].score


def test_empty_corpus_has_no_known_tokens(spark):
    empty_df = documents(spark, [])
    counts = lm_scoring.count_words(empty_df)
    adapted_model = lm_scoring.adapt_piece_model(SMALL_MODEL, counts)
    np.testing.assert_allclose(adapted_model.log_probs, SMALL_MODEL.log_probs)
    row = lm_scoring.score_by_word_counts(
        documents(spark, [(1, "a b")]), counts
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    scored_df = lm_scoring.score_by_lattice(empty_df, adapted_model)
    assert lm_scoring.score_by_word_counts(scored_df, counts).collect() == []
