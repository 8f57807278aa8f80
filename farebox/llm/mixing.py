"""Weighted mixing of possibly overlapping sources using minimum-cost flow.

Documents that belong to the same set of sources form a pool. The flow allocates tokens from pools
to sources while minimizing repetition. Each pool is then sampled cyclically in seeded hash order
until its sources have received their shares. Among several candidate start points, the one that
best aligns share boundaries with document boundaries is used. Share boundaries are computed from
sizes alone, so documents can be selected map-side.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farebox.llm.bounded import collect_bounded
from farebox.llm.quota_flow import Pool, Source, allocate_capped_targets, route_tokens
from farebox.operators.joins import join_lookup
from farebox.operators.ordering import with_preceding_total
from farebox.session import materialize

type Weights = Mapping[Source, float]

# Prefix sums over a pool's hash order use 2**20 blocks, rolled up into 2**10 larger blocks.
_BLOCK_SHIFTS = (44, 54)

# The hash ring is split into 2**5 arcs. The first document of each is a candidate start point.
_ARC_SHIFT = 59

# Sources consume a pool in ``turn`` order, each up to the cumulative token offset ``until``.
_SHARES_SCHEMA = "pool string, pool_size long, turn long, source string, until long"
_QUOTAS_SCHEMA = "source string, source_size long, target double, routed long"


@dataclass(frozen=True)
class Mix:
    """The result of :func:`mix_sources`.

    ``decisions`` holds each input row as the struct ``document``, with its ``size`` and, in
    ``drawn_for``, the source of every sampled copy. ``quotas`` holds each ``source`` with its
    ``source_size``, its ``target`` and the tokens ``routed`` to it.
    """

    decisions: DataFrame
    quotas: DataFrame

    def documents(self) -> DataFrame:
        """Return one input row per sampled copy, shuffled to spread out repeats."""
        copies = self.decisions.select("document", F.posexplode("drawn_for"))
        sort_key = F.xxhash64("document.doc_id", "pos")
        return (
            copies.repartition(sort_key)
            .sortWithinPartitions(sort_key)
            .select("document.*")
        )


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    max_pools: int = 100_000,
) -> Mix:
    """Sample whole documents so that sources split ``budget`` tokens according to ``weights``.

    ``sources`` is a document's array of sources and ``size`` is its token count. ``weights`` may be
    a callable that receives the observed sources, sorted by code point with null last. The budget
    defaults to the corpus size. No document is sampled more than ``max_epochs`` times: targets are
    capped accordingly and the excess is redistributed. Sources that compete for the same documents
    can still fall short proportionally, as reported in ``routed``. The tokens a source samples from
    a pool differ from its allocation by less than one document. Results are deterministic
    regardless of input partitioning.

    A null array element is treated as a regular source. Documents with no sources, only zero-weight
    sources, or a null or non-positive size are never sampled. Duplicate rows all count and are
    sampled together as one document. More than ``max_pools`` distinct source sets raises an error.
    """
    spark = docs.sparkSession
    pool_key = F.to_json(F.sort_array(F.array_distinct(sources.cast("array<string>"))))
    rows = docs.select(
        F.struct("*").alias("document"),
        F.coalesce(pool_key, F.lit("[]")).alias("pool"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    ).withColumn("draw", F.xxhash64(F.lit(seed), "document.doc_id", "size"))
    draws = materialize(rows.groupBy("pool", "draw").agg(F.sum("size").alias("size")))
    totals = sorted(
        collect_bounded(draws.groupBy("pool").sum("size"), max_pools, "source sets")
    )
    pool_keys = {tuple(json.loads(key)): key for key, _ in totals}
    pool_sizes = {pool: tokens for pool, (_, tokens) in zip(pool_keys, totals)}

    source_sizes = _compute_source_sizes(pool_sizes)
    targets = allocate_capped_targets(
        weights(list(source_sizes)) if callable(weights) else weights,
        {source: tokens * max_epochs for source, tokens in source_sizes.items()},
        sum(pool_sizes.values()) if budget is None else budget,
    )
    flows = route_tokens(
        pool_sizes,
        {source: round(targets[source]) for source in source_sizes},
        max_epochs,
    )

    shares = [
        (pool_keys[pool], pool_sizes[pool], turn, source, end_offset)
        for pool in pool_sizes
        for turn, source, end_offset in zip(
            count(), pool, accumulate(flows[name][pool] for name in pool)
        )
    ]
    boundaries = materialize(
        _find_share_boundaries(
            draws.where("size > 0"), _create_small_df(spark, shares, _SHARES_SCHEMA)
        )
    )
    joined = rows.join(F.broadcast(boundaries), "pool", "left")
    decisions = joined.select(
        "document", "size", _assign_epoch_sources(max_epochs).alias("drawn_for")
    )
    quotas = [
        (name, source_sizes[name], float(targets[name]), flows[name].total())
        for name in source_sizes
    ]
    return Mix(decisions, _create_small_df(spark, quotas, _QUOTAS_SCHEMA))


def _compute_source_sizes(pool_sizes: Mapping[Pool, int]) -> dict[Source, int]:
    sizes = Counter()
    for pool, tokens in pool_sizes.items():
        sizes.update(dict.fromkeys(pool, tokens))
    return {
        name: sizes[name]
        for name in sorted(sizes, key=lambda name: (name is None, name))
    }


def _create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
    )


def _find_entry_points(draws: DataFrame) -> DataFrame:
    """Return each pool's candidate start points (``first_draw``) and token offsets (``skipped``)."""
    arcs = draws.groupBy("pool", F.shiftright("draw", _ARC_SHIFT)).agg(
        F.min("draw").alias("first_draw"), F.sum("size").alias("size")
    )
    running_total = F.sum("size").over(Window.partitionBy("pool").orderBy("first_draw"))
    return arcs.select(
        "pool", "first_draw", (running_total - F.col("size")).alias("skipped")
    )


def _find_share_boundaries(draws: DataFrame, shares: DataFrame) -> DataFrame:
    """Return each pool's best ``first_draw`` and each share's final ``lap`` and ``last_draw``.

    A share includes the document at its boundary if it covers more than half of that document.
    """
    candidates = _find_entry_points(draws).join(shares, "pool")
    boundaries = candidates.selectExpr("*", "(skipped + until) DIV pool_size AS lap")
    blocks = [F.shiftright("draw", shift) for shift in _BLOCK_SHIFTS]
    draw_offsets = with_preceding_total(draws, ["pool"], "draw", F.col("size"), blocks)
    sorted_shares = F.sort_array(
        F.collect_list(F.struct("turn", "source", "lap", "last_draw"))
    )
    return (
        join_lookup(draw_offsets, boundaries, ["pool"], "draw")
        .withColumn("covered", F.expr("(skipped + until) % pool_size - preceding"))
        .where("covered >= 0 AND covered < size")
        .withColumn(
            "last_draw", F.expr("if(2 * covered > size, draw, try_subtract(draw, 1))")
        )
        .groupBy("pool", "first_draw")
        .agg(
            F.expr("sum(least(covered, size - covered)) AS missed"),
            sorted_shares.alias("shares"),
        )
        .groupBy("pool")
        .agg(F.min(F.struct("missed", "first_draw", "shares")).alias("best"))
        .select("pool", "best.first_draw", "best.shares")
    )


def _assign_epoch_sources(max_epochs: int) -> Column:
    """For each epoch, assign the document to the first source whose share ends at or after it."""

    def find_share(epoch: Column) -> Column:
        lap = epoch + (F.col("draw") < F.col("first_draw")).cast("int")

        def is_within_boundary(share: Column) -> Column:
            in_last_lap = (lap == share.lap) & (F.col("draw") <= share.last_draw)
            return (lap < share.lap) | in_last_lap

        return F.when(
            F.col("size") > 0, F.get(F.filter("shares", is_within_boundary), 0)
        )

    return F.array_compact(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), find_share)
    ).source
