"""Exact-size stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import join_lookup

_BANDS = 1024


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    key_col: str,
    one_in: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's n rows, with ``weight`` summing to n.

    Selects the rows with the smallest hashes of the unique ``key_col``, so the sample does not
    depend on partitioning. To avoid sorting whole strata, a histogram of narrow hash buckets
    locates the cutoff bucket, and only rows up to that bucket are shuffled. Hashes above twice
    the sampling rate go into one overflow bucket, which is only needed for small strata.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_col), 11) / 2**53
    bucketed = df.withColumns(
        {
            "stratum": F.struct(*strata_cols),
            "lot": normalized_hash,
            "band": F.least(
                F.floor(normalized_hash * (one_in * _BANDS / 2)), F.lit(_BANDS)
            ),
        }
    )
    stratum_window = Window.partitionBy("stratum")
    cutoffs = (
        bucketed.groupBy("stratum", "band")
        .agg(F.count("*").alias("in_band"))
        .withColumns(
            {
                "size": F.sum("in_band").over(stratum_window),
                "so_far": F.sum("in_band").over(stratum_window.orderBy("band")),
            }
        )
        .withColumn("wanted", F.expr(f"(size + {one_in - 1}) DIV {one_in}"))
        .filter("so_far >= wanted AND so_far - in_band < wanted")
        .selectExpr(
            "stratum",
            "band AS last_band",
            "wanted - (so_far - in_band) AS from_last_band",
            "size / wanted AS weight",
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("stratum", "band").orderBy("lot", key_col)
    )
    return (
        join_lookup(bucketed, cutoffs, ["stratum"], key_col)
        .filter("band <= last_band")
        .withColumn("draw", rank_in_bucket)
        .filter("band < last_band OR draw <= from_last_band")
        .select(*df.columns, "weight")
    )
