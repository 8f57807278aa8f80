"""Exact quantiles computed without collecting a group's values into a single partition."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.ordering import with_preceding_total
from farebox.session import checkpoint


def _value_block(value_col: str) -> Column:
    """Bucket values into order-preserving log-scale blocks about 0.1% wide, with NaN last."""
    scaled_sql = f"signum({value_col}) * coalesce(log1p(abs(CAST({value_col} AS DOUBLE))), 0) * 1024"
    return F.expr(f"floor(nanvl({scaled_sql}, double('Infinity')))")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with its ``size`` and a named quantile for each of ``probabilities``.

    Each quantile is the value at 1-based position ``ceil(probability * size)`` in ascending order,
    so it is always an observed value. Null values are skipped and null group keys form their own
    groups. Equal values are counted before the first shuffle. Each column in ``sum_cols`` is also
    summed, as ``NAME_sum``.
    """
    partial_aggs = {
        "copies": F.count("*"),
        **{f"{name}_sum": F.sum(name) for name in sum_cols},
    }
    histogram = checkpoint(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(*(aggregate.alias(name) for name, aggregate in partial_aggs.items()))
        .select(F.struct(*group_cols).alias("key"), value_col, *partial_aggs)
    )
    group_sizes = histogram.groupBy("key").agg(F.sum("copies").alias("size"))
    ranked = with_preceding_total(
        histogram, ["key"], value_col, F.col("copies"), [_value_block(value_col)]
    )

    def build_quantile_expr(probability: Fraction) -> Column:
        rank_condition = f"(preceding + copies) * {probability.denominator} >= size * {probability.numerator}"
        return F.expr(f"min({value_col}) FILTER (WHERE {rank_condition})")

    final_aggs = {
        name: build_quantile_expr(probability)
        for name, probability in probabilities.items()
    }
    final_aggs |= {f"{name}_sum": F.sum(f"{name}_sum") for name in sum_cols}
    return (
        ranked.join(group_sizes, "key")
        .groupBy("key", "size")
        .agg(*(aggregate.alias(name) for name, aggregate in final_aggs.items()))
        .select("key.*", "size", *final_aggs)
    )
