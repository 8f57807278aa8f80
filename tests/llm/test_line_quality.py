"""Test the CRF against brute-force enumeration and the quality classifier on held-out texts."""

from itertools import product

import numpy as np
import pytest

from farebox.llm.chain_crf import ChainCrf, fit_chain_crf
from farebox.llm.line_quality import fit_quality_model, score_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"

FEATURES = np.random.default_rng(0).normal(size=(8, 3))
POSITIONS = np.array([0, 1, 2, 3, 0, 0, 1, 2])
OBSERVED_LABELS = np.array([1, 1, 0, 1, 0, 0, 0, 1])


def field(parameters: np.ndarray) -> ChainCrf:
    return ChainCrf(parameters[:3], parameters[3:].reshape(2, 2))


def generate_sample_text(seed: int) -> str:
    """Generate prose, deliberately corrupting it for every third seed."""
    text = generate_text(seed, 20 + seed % 150)
    if seed % 3:
        return text
    corrupted = [
        text.upper(),
        text.replace(" ", " | "),
        text.replace(" ", "### "),
        "buy " * 99,
    ]
    return corrupted[seed % 4]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n in range(400)], LABEL_SCHEMA
    )
    docs_df = documents(spark, ((n, generate_sample_text(n)) for n in range(400)))
    return fit_quality_model(docs_df, labels_df, max_documents=300)


def test_marginals_loss_and_gradient_match_brute_force():
    parameters = np.random.default_rng(1).normal(size=7)
    crf = field(parameters)
    non_initial = np.flatnonzero(POSITIONS)
    paths = np.array(list(product([0, 1], repeat=8)))
    transition_scores = crf.transitions[
        paths[:, non_initial - 1], paths[:, non_initial]
    ].sum(axis=1)
    path_probs = np.exp(paths @ FEATURES @ crf.weights + transition_scores)
    path_probs /= path_probs.sum()
    np.testing.assert_allclose(crf.marginals(FEATURES, POSITIONS), path_probs @ paths)

    loss, gradient = crf.loss(FEATURES, POSITIONS, OBSERVED_LABELS)
    assert loss == pytest.approx(
        -np.log(path_probs[(paths == OBSERVED_LABELS).all(axis=1)][0])
    )
    perturbed_crfs = map(field, parameters + 1e-6 * np.eye(7))
    perturbed_losses = [
        other.loss(FEATURES, POSITIONS, OBSERVED_LABELS)[0] for other in perturbed_crfs
    ]
    np.testing.assert_allclose(
        (np.array(perturbed_losses) - loss) / 1e-6, gradient, atol=1e-4
    )


def test_fit_converges_to_optimum():
    crf = fit_chain_crf(FEATURES, POSITIONS, OBSERVED_LABELS, penalty=1)
    _, gradient = crf.loss(FEATURES, POSITIONS, OBSERVED_LABELS)
    np.testing.assert_allclose(
        gradient, -np.append(crf.weights, crf.transitions), atol=1e-2
    )


def test_classifies_held_out_texts(spark, model):
    scored_df = score_quality(
        documents(spark, ((n, generate_sample_text(n)) for n in range(500, 700))), model
    )
    assert all((row.score > 0.5) == (row.doc_id % 3 > 0) for row in scored_df.collect())


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    good, bad = generate_text(1000, 900), generate_text(1001, 300).replace(" ", "### ")
    text = f"{good}\n\n{bad}"
    (row,) = score_quality(documents(spark, [(1, text)]), model).collect()
    assert [score > 0.5 for score in row.line_scores] == [True] * 30 + [False] * 10
    lengths = [len(line) for line in text.splitlines() if line]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))
    assert row.score == pytest.approx(len(good) / len(text), abs=0.03)


def test_handles_edge_case_rows_and_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (5, 1),
        (5, 0),
        (2, 0),
        (6, 0),
        (7, None),
        (None, 1),
        (4, 9),
        (99, 1),
    ]
    docs_df = create_edge_case_documents(spark)
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_lines=50
    )
    rows = score_quality(docs_df, model).collect()
    assert [row[:4] for row in rows] == EDGE_CASE_ROWS
    assert rows[0].score == rows[1].score == rows[3].score > 0.5 > rows[9].score
    assert all(
        0 < row.score <= 1 if (row.text or "").strip() else row.score == 0
        for row in rows
    )


def test_model_fit_without_labels_gives_neutral_score(spark):
    docs_df = with_conflicting_columns(documents(spark, [(1, generate_text(1, 90))]))
    model = fit_quality_model(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert score_quality(docs_df, model).first().score == 0.5
    assert score_quality(documents(spark, []), model).collect() == []
