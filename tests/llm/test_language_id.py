"""Tests for language identification: held-out accuracy, rejection, and edge cases."""

from collections import Counter

import numpy as np
import pytest

from farebox.llm.language_id import fit_language_centroids, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    create_edge_case_documents,
    generate_text,
)


def generate_labelled_rows(languages, seeds, label=None):
    return [
        (n, generate_text(n, 5 + n % 90, lang), label or lang)
        for lang in languages
        for n in seeds
    ]


def predict(spark, model, rows):
    predictions = identify_languages(documents(spark, rows), model)
    return predictions.select("lang", "lang_pred", "score", "rejected").collect()


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_centroids(
        documents(spark, generate_labelled_rows(["north", "south"], range(100)))
    )


def test_held_out_texts_are_classified_correctly_and_not_rejected(spark, model):
    predictions = predict(
        spark, model, generate_labelled_rows(["north", "south"], range(500, 600))
    )
    assert all(row.lang_pred == row.lang and 0 < row.score <= 1 for row in predictions)
    assert not any(row.rejected for row in predictions)
    assert Counter(model.languages) == {"north": 4, "south": 4}
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=0), 1, rtol=1e-5)


def test_unknown_languages_are_rejected_but_keep_their_nearest_label(spark, model):
    unknown_language_rows = [
        (1, generate_text(1, 80, "east")),
        (2, "Kuinka paljon jäätelö maksaa kaupassa " * 9),
    ]
    predictions = predict(spark, model, unknown_language_rows)
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in predictions)


def test_long_text_is_not_truncated(spark, model):
    text = "1234 " * 100_000 + generate_text(1, 50, "south")
    assert predict(spark, model, [(1, text)])[0].lang_pred == "south"


def test_score_is_tf_idf_cosine_similarity(spark):
    # The n-grams of "ab" are a, b, _a, ab, b_, _ab and ab_, all with weight 1.
    # "a" shares a and _a, and has two out-of-vocabulary n-grams.
    model = fit_language_centroids(
        documents(spark, [(1, "ab", "north"), (2, "12", "north")])
    )
    cosine = 2 / np.sqrt(7 * (2 + 2 * (1 + np.log(2)) ** 2))
    predictions = predict(spark, model, [(1, "AB!"), (2, "a")])
    assert [row.score for row in predictions] == pytest.approx([1, cosine])


def test_multiple_centroids_improve_score_for_language_with_two_scripts(spark):
    rows = generate_labelled_rows(
        ["north", "east"], range(40), "both"
    ) + generate_labelled_rows(["south"], range(40))
    scores = []
    for num_centroids in (1, 2):
        model = fit_language_centroids(
            documents(spark, rows), centroids_per_language=num_centroids
        )
        (prediction,) = predict(spark, model, [(1, generate_text(999, 200, "east"))])
        scores.append(prediction.score)
        assert prediction.lang_pred == "both"
    # A single centroid lies halfway between the scripts, which share no n-gram.
    assert scores[1] == pytest.approx(np.sqrt(2) * scores[0], rel=0.05)


def test_unsampled_rows_relabel_mislabelled_cluster_by_majority_vote(spark):
    mislabelled_rows = generate_labelled_rows(["south"], range(100), label="north")
    docs = documents(
        spark,
        generate_labelled_rows(["north", "south"], range(1000, 2000))
        + mislabelled_rows,
    )
    model = fit_language_centroids(docs, texts_per_language=200)
    assert model.languages.count("south") > 4
    predictions = predict(
        spark, model, generate_labelled_rows(["south"], range(500, 600))
    )
    assert {row.lang_pred for row in predictions} == {"south"}


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    predictions = identify_languages(docs, fit_language_centroids(docs)).collect()
    assert [row[:4] for row in predictions] == EDGE_CASE_ROWS
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred == (row.lang or row.lang_pred) != "und"
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


@pytest.mark.parametrize("training", [[], [(1, "123", "north"), (2, "words", None)]])
def test_empty_model_rejects_only_texts_without_letters(spark, training):
    model = fit_language_centroids(documents(spark, training))
    predictions = predict(spark, model, [(1, "words"), (2, "123")])
    assert [row[1:] for row in predictions] == [("und", 0, False), ("und", 0, True)]
    assert predict(spark, model, []) == []
