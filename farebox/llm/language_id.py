"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed letter n-grams. Spherical k-means fits a few
centroids per language to capture its scripts and styles. A text is assigned the language of the
centroid with the highest cosine similarity, and is rejected if that similarity is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import (
    flatten_characters,
    map_slices,
    map_texts,
    build_struct_array,
)
from farebox.llm.bounded import collect_bounded, seeded_sample
from farebox.session import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 15
_BUCKETS = 2**_BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_TEXTS_PER_CENTROID = 16
_KMEANS_ITERATIONS = 12


class _SparseVectors(NamedTuple):
    """CSR matrix: row i spans ``offsets[i]:offsets[i + 1]`` of ``buckets`` and ``values``."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        row_slices = (slice(*bounds) for bounds in pairwise(self.offsets))
        return np.array(
            [self.values[row] @ matrix.take(self.buckets[row], 0) for row in row_slices]
        )


@dataclass(frozen=True)
class LanguageCentroids:
    """A fitted classifier. Column i of ``centroids`` corresponds to ``languages[i]``.

    Short texts score low against every centroid, so the rejection threshold depends on length:
    ``typical_scores[b]`` is the mean score of training texts with about 2**b distinct n-grams.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    typical_scores: tuple[float, ...]


def fit_language_centroids(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 2000,
    max_languages: int = 256,
    seed: int = 0,
) -> LanguageCentroids:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Document frequencies and typical scores use all labelled rows. Only clustering uses a sample,
    of at most ``texts_per_language`` distinct texts. Each centroid takes the most common label of
    all rows assigned to it, which can correct a cluster of mislabelled texts.
    Raises an error if there are more than ``max_languages`` distinct labels.
    """
    collect_bounded(
        labelled_df.select("lang").dropna().distinct(), max_languages, "languages"
    )
    train_df = labelled_df.select("lang", "text").dropna()
    idf = _compute_idf(train_df)
    sample_df = seeded_sample(train_df, texts_per_language, seed, per=F.col("lang"))
    languages, centroids = _cluster_languages(sample_df, idf, centroids_per_language)

    assigned_df = train_df.select(
        "lang", _nearest_centroid(idf, centroids).alias("nearest")
    )
    stats_df = materialize(
        assigned_df.groupBy("lang", "nearest.centroid", "nearest.band").agg(
            F.count("*").alias("texts"),
            F.sum(F.expr("nearest.score::decimal(9, 8)")).alias("sum"),
        )
    ).filter("band >= 0")
    label_ranks_df = stats_df.groupBy("centroid", "lang").agg(
        (-F.sum("texts")).alias("rank")
    )
    centroid_labels = dict(
        label_ranks_df.groupBy("centroid")
        .agg(F.min(F.struct("rank", "lang")).lang)
        .collect()
    )
    band_means = dict(
        stats_df.groupBy("band")
        .agg(F.sum("sum").cast("double") / F.sum("texts"))
        .collect()
    )
    interp_points = sorted({-1: 0.0, **band_means}.items())
    return LanguageCentroids(
        idf,
        centroids,
        tuple(
            centroid_labels.get(index, language)
            for index, language in enumerate(languages)
        ),
        tuple(np.interp(range(_BUCKET_BITS + 1), *zip(*interp_points)).tolist()),
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageCentroids, min_score_ratio: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score``, and ``rejected``, without a shuffle.

    A text is rejected if its score is below ``min_score_ratio`` times the typical score for its
    length. Rejected texts keep their predicted language, and ties go to the first centroid. Null
    texts and texts with no letters are labelled ``und``, score 0 and are rejected. A model with no
    learned languages predicts ``und`` for every text and rejects only those with no letters.
    """
    nearest = _nearest_centroid(model.idf, model.centroids)
    has_letters = nearest.band >= 0
    language = F.get(F.lit(list(model.languages)), nearest.centroid)
    min_score = F.get(F.lit(list(model.typical_scores)), nearest.band) * min_score_ratio
    return docs_df.withColumns(
        {
            "lang_pred": F.when(has_letters, language).otherwise(UNDETERMINED),
            "score": nearest.score,
            "rejected": ~has_letters | (nearest.score < min_score),
        }
    )


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count hashed lowercase letter n-grams, collapsing each run of non-letters to one separator."""
    chars, row_ids = flatten_characters(
        [f" {text.lower()} " for text in texts.to_pylist()]
    )
    is_letter = np.strings.isalpha(chars)
    keep_mask = is_letter.copy()
    keep_mask[0] = True
    keep_mask[1:] |= is_letter[:-1] | (row_ids[1:] != row_ids[:-1])
    code_points = (chars.view(np.uint32) * is_letter)[keep_mask]
    row_ids = row_ids[keep_mask]

    flat_indices = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[shift:]) * _HASH_FACTOR
        start_row_ids = row_ids[: len(hashes)]
        is_valid = start_row_ids == row_ids[shift:] if shift else code_points > 0
        flat_indices.append(
            (start_row_ids << _BUCKET_BITS | hashes >> (32 - _BUCKET_BITS))[is_valid]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    offsets = np.searchsorted(flat_indices >> _BUCKET_BITS, np.arange(len(texts) + 1))
    return _SparseVectors(offsets, (flat_indices % _BUCKETS).astype(np.int32), counts)


def _vectorize(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    counts = _count_ngrams(texts)
    weights = (1 + np.log(counts.values)) * idf[counts.buckets]
    row_ids = counts.rows()
    return counts._replace(
        values=weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids]
    )


def _compute_idf(docs_df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights, using an extra last bucket to count all texts with letters."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_BUCKETS + 1, np.int64)
        for batch in batches:
            offsets, buckets, _ = _count_ngrams(batch["text"])
            doc_freqs += np.bincount(buckets, minlength=len(doc_freqs))
            doc_freqs[-1] += np.count_nonzero(np.diff(offsets))
        nonzero_buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "texts": doc_freqs[nonzero_buckets]}
        )

    partial_counts_df = map_slices(
        docs_df.select("text"), count_doc_freqs, "bucket long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    smoothed_freqs = 1 + np.bincount(totals["bucket"], totals["texts"], _BUCKETS + 1)
    return 1 + np.log(smoothed_freqs[-1] / smoothed_freqs[:-1])


def _cluster_languages(
    sample_df: DataFrame, idf: np.ndarray, num_clusters: int
) -> tuple[list[str], np.ndarray]:
    """Cluster each language in a single task and return the centroid labels and centroids."""

    def vectorize_batch(texts: pa.Array) -> pa.Array:
        offsets, buckets, values = _vectorize(texts, idf)
        return pa.ListArray.from_arrays(
            offsets, build_struct_array(bucket=buckets, value=values)
        )

    def cluster_language(group: pa.Table) -> pa.Table:
        vectors = group.sort_by("draw_rank")["vector"].combine_chunks()
        field_arrays = (field.to_numpy() for field in vectors.values.flatten())
        centroids = _spherical_kmeans(
            _SparseVectors(np.unique(vectors.offsets), *field_arrays), num_clusters
        )
        centroid_array = pa.array(centroids, pa.list_(pa.float32()))
        return pa.table(
            {"lang": group["lang"][: len(centroids)], "centroid": centroid_array}
        )

    vector = map_texts(vectorize_batch, "array<struct<bucket: int, value: double>>")
    centroid_table = (
        sample_df.select("lang", "draw_rank", vector.alias("vector"))
        .groupBy("lang")
        .applyInArrow(cluster_language, "lang string, centroid array<float>")
        .toArrow()
        .sort_by("lang")
    )
    if not centroid_table.num_rows:
        return [UNDETERMINED], np.zeros((_BUCKETS, 1), np.float32)
    return centroid_table["lang"].to_pylist(), np.stack(
        centroid_table["centroid"].to_numpy(), axis=1
    )


def _spherical_kmeans(vectors: _SparseVectors, num_clusters: int) -> list[np.ndarray]:
    """Fit up to ``num_clusters`` unit centroids. Round-robin seeding assumes random row order."""
    num_texts = len(vectors.offsets) - 1
    row_ids = vectors.rows()
    if not num_texts:
        return []
    num_clusters = min(num_clusters, max(1, num_texts // _TEXTS_PER_CENTROID))
    assignments = np.arange(num_texts) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = vectors.buckets * num_clusters + assignments[row_ids]
        sums = np.bincount(
            flat_indices, vectors.values, _BUCKETS * num_clusters
        ).reshape(_BUCKETS, num_clusters)
        norms = np.linalg.norm(sums, axis=0)
        centroids = np.ascontiguousarray(sums[:, norms > 0] / norms[norms > 0])
        prev_assignments = assignments
        assignments = vectors.dot(centroids).argmax(axis=1)
        if np.array_equal(prev_assignments, assignments):
            break
    return list(centroids.T.astype(np.float32))


def _nearest_centroid(idf: np.ndarray, centroids: np.ndarray) -> Column:
    """Return the nearest ``centroid``, its ``score`` and the length ``band`` (-1 if no letters)."""

    def predict_batch(texts: pa.Array) -> pa.Array:
        vectors = _vectorize(texts, idf)
        similarities = vectors.dot(centroids)
        _, bit_lengths = np.frexp(np.diff(vectors.offsets))
        return build_struct_array(
            centroid=similarities.argmax(axis=1).astype(np.int32),
            score=similarities.max(axis=1).clip(0, 1),
            band=bit_lengths - 1,
        )

    return map_texts(predict_batch, "struct<centroid: int, score: double, band: int>")
