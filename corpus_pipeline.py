"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the output of the previous stage, and the data directory. All but
the last return rows of their input with every column unchanged, regardless of column name. Null
text is treated as empty, text is never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.data_folder import read_table
from farebox.llm import recipe
from farebox.llm.exact_dedup import drop_exact_duplicates
from farebox.llm.expressions import word_count
from farebox.llm.jaccard_join import JaccardJoin
from farebox.llm.language_id import fit_language_centroids, identify_languages
from farebox.llm.packing import explode_pieces
from farebox.session import materialize_result, get_or_create_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are far from every labelled language's centroid.

    Rows without a ``lang`` are excluded from fitting but are still classified. Duplicate rows get
    the same result.
    """
    wrapped_docs = docs.select(F.struct("*").alias("document"), "text")
    classified = identify_languages(wrapped_docs, fit_language_centroids(docs))
    return classified.filter("NOT rejected").select("document.*")


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, has its target share of words.

    Upsampled documents keep their ids. Documents without words are dropped.
    """
    return recipe.mix_by_source(docs, word_count("text")).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates. Return each piece with its ids and sequence position."""
    return explode_pieces(recipe.pack_for_training(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared directory as Parquet.

    Once a stage's output is written, its temporary tables and the previous stage's output are
    deleted, so the shared directory never holds more than two versions of the corpus.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    arguments = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    arguments.add_argument("data", help="folder that holds documents.parquet")
    arguments.add_argument("output", help="new folder for the pieces of the sequences")
    options = arguments.parse_args()
    run(get_or_create_session("corpus-pipeline"), options.data).write.parquet(
        options.output
    )
