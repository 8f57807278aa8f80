"""Document likelihood scoring with a subword lattice model and a word-count baseline.

Both models split a text into ASCII-lowercased words followed by an end-of-sequence (EOS) token.
Pieces never cross word boundaries, so a document's lattice is the concatenation of its word
lattices, and its marginal probability is the product of theirs. Each task can therefore score
words independently and cache the frequent ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import (
    WHOLE_BATCH_BYTES,
    WordCache,
    map_slices,
    map_texts,
    build_struct_array,
)
from farebox.llm.bounded import find_count_cutoff
from farebox.llm.subword_lattice import PieceModel
from farebox.session import materialize

_MAX_BROADCAST_WORD_LENGTH = 64


@dataclass(frozen=True)
class WordCounts:
    """A (``word``, ``count``) frequency table, plus corpus totals that include EOS tokens."""

    table: DataFrame
    documents: int
    tokens: int
    different_tokens: int


def count_words(docs: DataFrame) -> WordCounts:
    """Count words in all rows, including duplicates. Materializes the table in shared storage."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, word_indices, _ = _dictionary_encode_words(batch["text"])
            yield pa.record_batch({"word": words, "count": np.bincount(word_indices)})

    partial_counts = map_slices(
        docs.select("text"), count_batches, "word string, count long", WHOLE_BATCH_BYTES
    )
    counts_df = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_words, vocab_size = counts_df.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    num_docs = docs.count()
    return WordCounts(
        counts_df, num_docs, num_words + num_docs, vocab_size + (num_docs > 0)
    )


def adapt_piece_model(
    model: PieceModel,
    counts: WordCounts,
    iterations: int = 2,
    prior_weight: float = 10_000,
) -> PieceModel:
    """Fit a model's piece probabilities to a corpus using expectation maximization.

    The vocabulary is fixed, and the initial scores act as a prior of ``prior_weight``
    pseudo-counts. Each iteration scans the word frequency table and collects one count per piece.
    """
    prior = prior_weight * np.exp(model.log_probs)
    prior[-1] += counts.documents
    for _ in range(iterations):
        model = model.with_counts(prior + _compute_expected_counts(model, counts.table))
    return model


def score_by_lattice(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``score``: the text's log10 probability, marginalized over all subword segmentations.

    The score is always finite. Null or empty text is scored as a single EOS token, and duplicate
    rows get the same score. Requires no shuffle.
    """
    cached_log_probs = WordCache(lambda words: pa.array(model.word_log_probs(words)))

    def score_texts(texts: pa.Array) -> pa.Array:
        words, doc_indices = _flatten_words(texts)
        totals = (
            np.bincount(doc_indices, cached_log_probs(words), len(texts))
            + model.log_probs[-1]
        )
        return pa.array(totals / math.log(10))

    return docs.withColumn("score", map_texts(score_texts, "double", WHOLE_BATCH_BYTES))


def score_by_word_counts(
    docs: DataFrame, counts: WordCounts, max_broadcast_words: int = 2**17
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score``.

    ``base_score`` is the unigram log10 probability with add-one smoothing. Up to
    ``max_broadcast_words`` of the most frequent short words are looked up map-side to keep hot keys
    out of the shuffle. The rest are joined to the full table, so the limit does not affect the
    result. Null or empty text counts as one EOS token, and duplicate rows get the same score.
    """
    frequent_words = _collect_frequent_words(counts, max_broadcast_words)

    def look_up_counts(texts: pa.Array) -> pa.Array:
        words, word_indices, doc_indices = _dictionary_encode_words(texts)
        lookup_indices = pc.index_in(words, frequent_words["word"])
        freqs = (
            frequent_words["count"]
            .take(lookup_indices)
            .fill_null(0)
            .to_numpy()[word_indices]
        )
        is_rare = freqs == 0
        offsets = np.searchsorted(doc_indices[is_rare], np.arange(len(texts) + 1))
        return build_struct_array(
            words=np.bincount(doc_indices, minlength=len(texts)),
            gain=np.bincount(doc_indices, np.log10(freqs + 1), len(texts)).astype(
                float
            ),
            rare=pa.ListArray.from_arrays(offsets, words.take(word_indices[is_rare])),
        )

    lookup_schema = "struct<words: long, gain: double, rare: array<string>>"
    lookup_results = docs.select(
        F.struct("*").dropFields("text").alias("document"),
        map_texts(look_up_counts, lookup_schema, WHOLE_BATCH_BYTES).alias("found"),
    )
    row_id = F.monotonically_increasing_id().alias("row")
    rows = materialize(lookup_results.select(row_id, "document", "found.*"))
    rare_stats = (
        rows.select("row", F.explode("rare").alias("word"))
        .join(counts.table, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.expr("sum(log10(count + 1)) AS rare_gain"),
        )
    )
    num_tokens = F.col("words") + 1
    num_unknown = (
        F.size("rare") - F.zeroifnull("rare_known") + int(counts.documents == 0)
    )
    log_numerator = (
        F.col("gain") + F.zeroifnull("rare_gain") + math.log10(counts.documents + 1)
    )
    log_denominator = num_tokens * math.log10(
        counts.tokens + counts.different_tokens + 1
    )
    scored = (
        F.col("document")
        .withField("n_tokens", num_tokens)
        .withField("n_known", num_tokens - num_unknown)
        .withField("base_score", log_numerator - log_denominator)
    )
    return (
        rows.join(rare_stats, "row", "left")
        .select(scored.alias("scored"))
        .select("scored.*")
    )


def _flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the index of the text each came from."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    return (
        word_lists.flatten().filter(non_empty),
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the dictionary index and text index of each occurrence."""
    words, doc_indices = _flatten_words(texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), doc_indices


def _compute_expected_counts(model: PieceModel, counts_df: DataFrame) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros_like(model.log_probs)
        for batch in batches:
            piece_counts += model.expected_counts(
                batch["text"], batch["count"].to_numpy()
            )
        piece_ids = np.flatnonzero(piece_counts)
        yield pa.record_batch({"piece": piece_ids, "uses": piece_counts[piece_ids]})

    partial_counts = map_slices(
        counts_df.withColumnRenamed("word", "text"),
        run_e_step,
        "piece long, uses double",
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(totals["piece"], totals["uses"], len(model.log_probs))


def _collect_frequent_words(counts: WordCounts, limit: int) -> pa.Table:
    short_words = counts.table.filter(
        F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )
    return (
        short_words.filter(F.col("count") > find_count_cutoff(short_words, limit))
        .toArrow()
        .combine_chunks()
    )
