"""Document quality scoring with a conditional random field that labels each line good or bad.

Each line is represented by its own surface features and those of the adjacent lines. The features
use no vocabulary, so one model serves all languages. A document's score is the length-weighted
mean probability that its lines are good, which is the expected fraction of good text.
"""

from collections import Counter
from itertools import accumulate
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import flatten_characters, map_texts, build_struct_array
from farebox.llm.bounded import seeded_sample
from farebox.llm.chain_crf import ChainCrf, fit_chain_crf
from farebox.session import materialize

# Punctuation common in prose, and sentence terminators.
_PROSE_PUNCTUATION = ".,;:'\"()-’“”«»，。、"
_SENTENCE_ENDS = (".", "?", "。")

_CHARACTER_CLASSES = 6
_WORD_FEATURES = 7
_LINE_FEATURES = 2 * (_CHARACTER_CLASSES + _WORD_FEATURES)


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 8000,
    max_lines: int = 100_000,
    seed: int = 0,
) -> ChainCrf:
    """Fit a CRF on labels with a ``doc_id`` and a ``quality`` of 0 or 1, ignoring other values.

    Trains on a seeded sample of at most ``max_documents`` whole documents and ``max_lines`` total
    lines. Lines inherit their document's label. Two of every three documents are concatenated into
    one sequence, so the model also sees quality transitions within a text.
    Duplicate labels count once, and conflicting labels both count. With no training data, the
    model scores every line 0.5.
    """

    def featurize_batch(texts: pa.Array) -> pa.Array:
        offsets, _, features = _extract_line_features(texts)
        return pa.ListArray.from_arrays(offsets * _LINE_FEATURES, features.ravel())

    valid_labels_df = labels_df.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    matched_labels_df = valid_labels_df.join(docs_df.select("doc_id"), "doc_id", "semi")
    features_df = materialize(
        docs_df.select("doc_id", "text")
        .join(
            F.broadcast(seeded_sample(matched_labels_df, max_documents, seed)), "doc_id"
        )
        .select(
            "draw_rank",
            "quality",
            map_texts(featurize_batch, "array<float>").alias("features"),
        )
    )
    train_table = _take_within_line_limit(features_df, max_lines)
    doc_features = train_table["features"].combine_chunks()
    offsets = doc_features.offsets.to_numpy() // _LINE_FEATURES
    positions = _line_positions(np.append(np.delete(offsets, np.s_[2::3]), offsets[-1]))
    features = _add_neighbour_features(
        doc_features.values.to_numpy().reshape(-1, _LINE_FEATURES), positions
    )
    return fit_chain_crf(
        features, positions, np.repeat(train_table["quality"], np.diff(offsets))
    )


def score_quality(docs_df: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a document ``score`` from 0 to 1, and ``line_scores`` for the non-blank lines.

    Scores depend only on the text, so duplicate rows score the same. A null or blank text has no
    lines and scores 0. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        offsets, lengths, features = _extract_line_features(texts)
        positions = _line_positions(offsets)
        line_probs = model.marginals(
            _add_neighbour_features(features, positions), positions
        )
        doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        doc_lengths = np.maximum(np.bincount(doc_indices, lengths, len(texts)), 1)
        return build_struct_array(
            score=np.bincount(doc_indices, lengths * line_probs, len(texts))
            / doc_lengths,
            line_scores=pa.ListArray.from_arrays(
                offsets, line_probs.astype(np.float32)
            ),
        )

    scores = map_texts(
        score_batch, "struct<score: double, line_scores: array<float>>", 2**20
    )
    return docs_df.withColumns(
        {"score": scores.score, "line_scores": scores.line_scores}
    )


def _take_within_line_limit(features_df: DataFrame, max_lines: int) -> pa.Table:
    """Collect one row per sampled document in ``draw_rank`` order, up to ``max_lines`` total lines."""
    line_count = F.size("features") / _LINE_FEATURES
    eligible_df = features_df.filter(line_count.between(1, max_lines))
    doc_sizes = sorted(
        eligible_df.groupBy("draw_rank").agg(F.max(line_count)).collect()
    )
    running_totals = accumulate(size for _, size in doc_sizes)
    max_rank = max(
        (
            rank
            for (rank, _), total in zip(doc_sizes, running_totals)
            if total <= max_lines
        ),
        default=0,
    )
    grouped = eligible_df.filter(F.col("draw_rank") <= max_rank).groupBy(
        "draw_rank", "quality"
    )
    return (
        grouped.agg(F.min("features").alias("features")).toArrow().sort_by("draw_rank")
    )


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text line offsets, and the length and features of each non-blank line."""
    lines, word_features, offsets = [], [], [0]
    for text in texts.tolist():
        doc_lines = list(filter(None, map(str.strip, text.splitlines())))
        line_counts = Counter(doc_lines)
        word_features += [
            _extract_word_features(line, line_counts[line]) for line in doc_lines
        ]
        lines += doc_lines
        offsets.append(len(lines))
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    base_features = np.hstack(
        [
            _count_character_classes(lines) / lengths[:, None],
            np.reshape(word_features, (-1, _WORD_FEATURES)),
        ],
        dtype=np.float32,
    )
    # Square roots help a linear model distinguish small values from zero.
    return (
        np.array(offsets),
        lengths,
        np.hstack([base_features, np.sqrt(base_features)]),
    )


def _count_character_classes(lines: list[str]) -> np.ndarray:
    """Count symbols, lowercase and uppercase letters, digits, spaces and punctuation per line."""
    chars, line_indices = flatten_characters(lines)
    code_points = chars.view(np.uint32)
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("<U1")
    predicates = (
        np.strings.isalpha,
        np.strings.isupper,
        np.strings.isdigit,
        np.strings.isspace,
    )
    class_lookup = np.zeros(len(alphabet), np.uint8)
    for class_id, predicate in enumerate(predicates, 1):
        class_lookup[predicate(alphabet)] = class_id
    class_lookup[np.isin(alphabet, list(_PROSE_PUNCTUATION))] = _CHARACTER_CLASSES - 1
    flat_indices = line_indices * _CHARACTER_CLASSES + class_lookup[code_points]
    counts = np.bincount(flat_indices, minlength=len(lines) * _CHARACTER_CLASSES)
    return counts.reshape(-1, _CHARACTER_CLASSES)


def _extract_word_features(line: str, occurrences: int) -> tuple[float, ...]:
    words = line.split()
    return (
        1 / len(words),
        1 - len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        1 - 1 / occurrences,
        len(line) / (len(line) + 200),
        line[0].isupper(),
        line.endswith(_SENTENCE_ENDS),
    )


def _line_positions(offsets: np.ndarray) -> np.ndarray:
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def _add_neighbour_features(features: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Add a bias term and adjacent lines' features, reusing a line's own at sequence boundaries."""
    indices = np.arange(len(positions))
    prev_indices = indices - (positions > 0)
    next_indices = indices + (np.roll(positions, -1) > 0)
    return np.hstack(
        [
            np.ones((len(indices), 1)),
            features,
            features[prev_indices],
            features[next_indices],
        ]
    )
