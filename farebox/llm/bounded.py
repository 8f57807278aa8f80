"""Helpers that bound result size on large tables: a checked collect, top-k cutoff and sampling."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from farebox.operators.joins import join_lookup


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}")
    return rows


def find_count_cutoff(group_counts: DataFrame, limit: int) -> int:
    """Return the largest ``count`` outside the top ``limit`` rows, or 0 if there is none.

    At most ``limit`` groups exceed this cutoff. Only distinct counts are sorted, and n source rows
    produce at most sqrt(2n) of them.
    """
    histogram = group_counts.groupBy("count").agg(F.count("*").alias("ties"))
    ranked = histogram.withColumn(
        "rank", F.sum("ties").over(Window.orderBy(F.desc("count")))
    )
    return ranked.filter(F.col("rank") > limit).agg(F.max("count")).first()[0] or 0


def seeded_sample(
    df: DataFrame, sample_size: int, seed: int, per: Column | None = None
) -> DataFrame:
    """Return the ``sample_size`` distinct rows with the smallest hashes.

    If ``per`` is given, the sample is stratified by its non-null values. Each row's rank by hash is
    added as ``draw_rank``. The sample does not depend on partitioning. Each stratum is prefiltered
    to about twice the sample size before the shuffle, so even a large one sends few rows to a task.
    """
    hashed = df.select(
        F.struct("*").alias("row"),
        (F.lit(True) if per is None else per).alias("stratum"),
        F.xxhash64(F.lit(seed), "*").alias("draw"),
    )
    stratum_sizes = hashed.groupBy("stratum").agg(
        F.approx_count_distinct("draw").alias("different")
    )
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("different")
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    return (
        join_lookup(hashed, stratum_sizes, ["stratum"], "draw")
        .filter(expected_rank <= 2 * sample_size + 32)
        .dropDuplicates(["stratum", "draw"])
        .select("row.*", rank.alias("draw_rank"))
        .filter(F.col("draw_rank") <= sample_size)
    )
