"""Named queries that each apply one operator to the ``documents`` table of a data folder."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.data_folder import read_table
from farebox.llm import lm_scoring, recipe
from farebox.llm.exact_dedup import mark_exact_duplicates
from farebox.llm.expressions import word_count
from farebox.llm.jaccard_join import JaccardJoin
from farebox.llm.language_id import fit_language_centroids, identify_languages
from farebox.llm.line_quality import fit_quality_model, score_quality
from farebox.llm.packing import explode_pieces
from farebox.llm.secret_scan import BASE_RULES, DEFAULT_RULES, find_secrets
from farebox.llm.subword_lattice import PieceModel
from farebox.llm.tokenizing import tokenizer_file


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the weighted mix, with its source's target."""
    docs = _read_documents(spark, data_dir, "source")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("words"))
    mix = recipe.mix_by_source(doc_sizes, F.col("words"))
    join_condition = F.col("document.source").eqNullSafe(F.col("source"))
    num_copies = F.size("drawn_for")
    return mix.decisions.join(F.broadcast(mix.quotas), join_condition).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * num_copies).alias("taken"),
        "source",
        num_copies.alias("copies"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, fitting centroids with one of four folds held out."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions = identify_languages(
        docs, fit_language_centroids(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    pieces = explode_pieces(recipe.pack_for_training(_read_documents(spark, data_dir)))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        _read_documents(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, fitting the model with one of five label folds held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return mark_exact_duplicates(_read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the base rules.

    Base rule spans cover the whole match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in base_kinds) for rule in DEFAULT_RULES
    ]
    return find_secrets(_read_documents(spark, data_dir), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log likelihood, fitting the models with one of seven folds held out."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, 7))
    counts = lm_scoring.count_words(docs.filter("NOT held_out"))
    vocab_path = tokenizer_file("piece_bpe_32k.model")
    pretrained = PieceModel.from_sentencepiece(vocab_path, scores_are_ranks=True)
    scored = lm_scoring.score_by_lattice(
        docs, lm_scoring.adapt_piece_model(pretrained, counts)
    )
    train_tokens = F.lit(counts.tokens).cast("long").alias("train_tokens")
    return lm_scoring.score_by_word_counts(scored, counts).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
