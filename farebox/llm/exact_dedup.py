"""Skew-aware exact deduplication that avoids shuffling large duplicate groups.

A Misra-Gries summary finds candidate hot digests, which are then counted exactly. The id to keep
for each confirmed hot digest is broadcast, so its duplicates are resolved map-side. Only the
remaining rows are shuffled by digest, and none of their groups is large.

Texts are compared after ASCII lowercasing, with null treated as empty. Each group keeps the row
with the largest ``doc_id``. Null ids rank last, and exactly one row is kept in a tie.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farebox.llm.bounded import find_count_cutoff
from farebox.llm.expressions import lower_ascii
from farebox.session import materialize


def misra_gries(df: DataFrame, column: str, num_counters: int) -> DataFrame:
    """Return up to ``num_counters`` values of ``column`` with lower-bound counts ``at_least``.

    For n rows, counts are underestimated by at most n / (num_counters + 1), so any value more
    frequent than that is included. This is the mergeable variant (Agarwal et al., 2012): when a
    summary exceeds its capacity, the (num_counters + 1)-th largest count is subtracted from all
    counters. This happens once per partition and again after summing across partitions.
    """
    summary_window = (
        Window.partitionBy("summary")
        .orderBy(F.desc("count"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = F.zeroifnull(
        F.nth_value("count", num_counters + 1).over(summary_window)
    )
    summaries_df = (
        df.select(F.col(column).alias("value"), F.spark_partition_id().alias("summary"))
        .repartition("summary")
        .groupBy("summary", "value")
        .count()
        .withColumn("count", F.col("count") - decrement)
        .filter("count > 0")
    )
    merged_df = materialize(
        summaries_df.groupBy("value").agg(F.sum("count").alias("count"))
    )
    lower_bound = (F.col("count") - find_count_cutoff(merged_df, num_counters)).alias(
        "at_least"
    )
    return merged_df.select(F.col("value").alias(column), lower_bound).filter(
        "at_least > 0"
    )


def mark_exact_duplicates(docs_df: DataFrame, num_counters: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are read once and never shuffled. At most ``num_counters`` hot digests are broadcast, and
    no shuffled group exceeds 1 / ``num_counters`` of the rows. The setting does not affect results.
    """
    digests_df = _materialize_digests(docs_df)
    joined_df = digests_df.join(
        _build_hot_digest_lookup(digests_df, num_counters), "text_sha256", "left"
    )
    group_window = _dedup_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shuffled_df = joined_df.filter(~_is_hot_duplicate()).withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": F.coalesce("group_size", F.count("*").over(group_window)),
            "kept": F.row_number().over(_dedup_window()) == 1,
        }
    )
    marked_df = shuffled_df.unionByName(
        joined_df.filter(_is_hot_duplicate()).withColumn("kept", F.lit(False))
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs_df: DataFrame, num_counters: int = 4096) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with all input columns unchanged."""
    hashed_df = docs_df.select(F.struct("*").alias("document"), "doc_id", _digest())
    return (
        hashed_df.join(
            _build_hot_digest_lookup(_materialize_digests(docs_df), num_counters),
            "text_sha256",
            "left",
        )
        .filter(~_is_hot_duplicate())
        .withColumn("rank", F.row_number().over(_dedup_window()))
        .filter("rank = 1")
        .select("document.*")
    )


def _digest() -> Column:
    return F.sha2(lower_ascii("text"), 256).alias("text_sha256")


def _materialize_digests(docs_df: DataFrame) -> DataFrame:
    return materialize(docs_df.select("doc_id", _digest()))


def _build_hot_digest_lookup(digests_df: DataFrame, num_counters: int) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each hot digest, with a broadcast hint."""
    candidates_df = F.broadcast(misra_gries(digests_df, "text_sha256", num_counters))
    hot_digests_df = (
        digests_df.join(candidates_df, "text_sha256", "semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, digests_df.count() // (num_counters + 1)))
    )
    return F.broadcast(materialize(hot_digests_df))


def _is_hot_duplicate() -> Column:
    """Check whether a row matched a hot digest and its ``doc_id`` differs from ``keep_id``."""
    return F.col("group_size").isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )


def _dedup_window() -> WindowSpec:
    return Window.partitionBy("text_sha256").orderBy(F.desc_nulls_last("doc_id"))
