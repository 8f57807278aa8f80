"""Join a large table to a derived lookup, with range pruning and salting for skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import checkpoint

# Lookup rows are no wider than a trip row, so this is about 100 MB at most.
MAX_BROADCAST_ROWS = 400_000

_SAMPLE_FRACTION = 0.01
_MAX_FILTER_RANGES = 100


def prune_by_ranges(df: DataFrame, column: str, ranges: DataFrame) -> DataFrame:
    """Pre-filter a join input so the scan can skip ``column`` values outside all (low, high) ranges.

    This is only an optimization. If there are too many ranges for one predicate, all rows are
    returned and the join does the filtering.
    """
    bounds = ranges.distinct().take(_MAX_FILTER_RANGES + 1)
    if len(bounds) > _MAX_FILTER_RANGES:
        return df
    predicates = (F.col(column).between(low, high) for low, high in bounds)
    return df.filter(reduce(or_, predicates, F.lit(False)))


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the skewed join keys, with the number of salt buckets for each in ``_salts``.

    There are fewer hot keys than shuffle partitions. They are estimated from a sample, which
    affects load balancing but not the join result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = checkpoint(
        df.select(*on).sample(_SAMPLE_FRACTION, seed=0).groupBy(*on).count()
    )
    num_salts = F.ceil(
        F.col("count") * num_partitions / key_counts.agg(F.sum("count")).scalar()
    )
    return checkpoint(
        key_counts.select(*on, num_salts.alias("_salts")).filter("_salts > 1")
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_id_col: str,
    how: Literal["inner", "left"] = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to ``lookup``. ``row_id_col`` distinguishes rows with the same join key.

    The lookup is checkpointed, then broadcast if it has at most ``broadcast_rows`` rows. Otherwise
    both sides are shuffled, and hot keys are salted by row id to spread them across tasks.
    """
    on, lookup = list(on), checkpoint(lookup)
    if lookup.count() <= broadcast_rows:
        return df.join(F.broadcast(lookup), on, how)

    hot_keys = F.broadcast(_find_hot_keys(df, on))
    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(row_id_col), num_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_rows = df.join(hot_keys, on, "left").withColumn("_salt", row_salt)
    salted_lookup = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", exploded_salts
    )
    return salted_rows.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt", "_salts"
    )
