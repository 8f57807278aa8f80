"""Verification of the Jaccard join's candidate neighbourhoods, in tiles of up to two bounded blocks.

``members`` has the columns ``hub``, ``node`` and ``n_shingles``, and ``texts`` has each node's
``shingles``. A node's ``label`` identifies a node known to be in the same connected component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.parity_sketch import JaccardRule
from farebox.session import materialize

# For block sizing, a text takes one slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 2048

# Sentinel label for texts known to be connected to their hub. Node IDs are never negative.
_HUB_LABEL = -1


def find_spanning_links(
    members: DataFrame, texts: DataFrame, rule: JaccardRule, block_size: int
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as the full link graph.

    Each block is first compared with its hub. Only nodes that are still unconnected to the hub
    are then compared with the other blocks.
    """
    labels = _merge_labels(
        _build_hub_tiles(_assign_initial_labels(members), block_size), texts, rule
    )
    multi_block_labels = labels.filter("divided").drop("divided").distinct()
    if not multi_block_labels.isEmpty():
        multi_block_members = materialize(
            multi_block_labels.join(members, ["hub", "node"])
        )
        candidates = materialize(_prune_candidates(multi_block_members, texts, rule))
        labels = labels.union(
            _merge_labels(_build_block_pair_tiles(candidates, block_size), texts, rule)
        )
    linked_node = F.when(F.col("label") == _HUB_LABEL, F.col("hub")).otherwise(
        F.col("label")
    )
    return labels.select("node", linked_node.alias("other"))


def find_all_links(
    members: DataFrame, texts: DataFrame, rule: JaccardRule, block_size: int
) -> DataFrame:
    """Return each distinct pair of linked nodes as ``one``, ``other`` and their ``similarity``."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        link_dtype = [("one", int), ("other", int), ("similarity", float)]
        links = np.fromiter(rule.links(_extract_shingle_sets(tile), nodes), link_dtype)
        endpoints = {column: nodes[links[column]] for column in ("one", "other")}
        return pa.table({**endpoints, "similarity": links["similarity"]})

    tiles = _build_block_pair_tiles(_assign_initial_labels(members), block_size).join(
        texts, "node"
    )
    schema = "one long, other long, similarity double"
    return tiles.groupBy("hub", "tile").applyInArrow(find_tile_links, schema).distinct()


def _assign_initial_labels(members: DataFrame) -> DataFrame:
    is_hub = F.col("node") == F.col("hub")
    return members.withColumn(
        "label", F.when(is_hub, _HUB_LABEL).otherwise(F.col("node"))
    )


def _block_count(condition: Column, block_size: int) -> Column:
    slots = F.greatest(F.col("n_shingles") / _SHINGLES_PER_SLOT, F.lit(1.0))
    return F.ceil(F.sum(F.when(condition, slots)) / block_size)


def _build_hub_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each neighbourhood into single-block tiles, replicating the hub to each."""
    block_counts = members.groupBy("hub").agg(
        _block_count(F.lit(True), block_size).alias("blocks")
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    tile_ids = F.when(F.col("node") == F.col("hub"), all_blocks).otherwise(
        assigned_block
    )
    is_multi_block = (F.col("blocks") > 1).alias("divided")
    return members.join(materialize(block_counts), "hub").select(
        "hub", "node", "label", is_multi_block, F.explode(tile_ids).alias("tile")
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, rule: JaccardRule
) -> DataFrame:
    """Drop non-hub members with too many unshared shingles to reach the Jaccard threshold.

    This eliminates pages that share a template with one count, avoiding pairwise comparisons.
    """
    unshared_counts = (
        members.join(texts, "node")
        .select("hub", "node", F.explode("shingles").alias("shingle"))
        .groupBy("hub", "shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("owners"))
        .filter("owners = 1")
        .groupBy("hub", "node")
        .agg(F.count("*").alias("private"))
    )
    min_sizes = materialize(
        members.groupBy("hub").agg(F.min("n_shingles").alias("smallest"))
    )
    numerator, denominator = rule.threshold.as_integer_ratio()
    size = F.col("n_shingles")
    max_overlap = F.col("n_shingles") - F.zeroifnull("private")
    is_candidate = (
        max_overlap * (denominator + numerator)
        >= (size + F.col("smallest")) * numerator
    )
    return (
        members.join(unshared_counts, ["hub", "node"], "left")
        .join(min_sizes, "hub")
        .filter(is_candidate | (F.col("node") == F.col("hub")))
        .select("hub", "node", "n_shingles", "label")
    )


def _build_block_pair_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that pair each node not yet connected to its hub with all its neighbours.

    Nodes already connected to the hub go into separate blocks, numbered last, which are never
    paired with each other. A large cluster of near-duplicates therefore costs only a linear pass.
    """
    is_unconnected = F.col("label") != _HUB_LABEL
    block_counts = members.groupBy("hub").agg(
        _block_count(is_unconnected, block_size).alias("outer"),
        _block_count(~is_unconnected, block_size).alias("inner"),
    )
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    node_hash = F.xxhash64("node")
    block = F.when(is_unconnected, F.pmod(node_hash, num_outer)).otherwise(
        num_outer + F.pmod(node_hash, num_inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_unconnected, num_outer + num_inner).otherwise(num_outer) - 1
    )
    tile_ids = F.transform(
        F.filter(paired_blocks, lambda other: other != block),
        lambda other: F.least(block, other) * (num_outer + num_inner)
        + F.greatest(block, other),
    )
    return members.join(materialize(block_counts.filter(num_outer > 0)), "hub").select(
        "hub",
        "node",
        "label",
        F.lit(True).alias("divided"),
        F.explode(tile_ids).alias("tile"),
    )


def _extract_shingle_sets(tile: pa.Table) -> list[np.ndarray]:
    return [shingles.view(np.uint64) for shingles in tile["shingles"].to_numpy()]


def _merge_labels(tiles: DataFrame, texts: DataFrame, rule: JaccardRule) -> DataFrame:
    """Merge the labels of linked nodes within each tile of each neighbourhood."""

    def merge_tile_labels(tile: pa.Table) -> pa.Table:
        labels = rule.merge_linked(
            _extract_shingle_sets(tile), tile["label"].to_numpy()
        )
        return tile.select(["hub", "node", "divided"]).append_column("label", [labels])

    grouped = tiles.join(texts, "node").groupBy("hub", "tile")
    schema = "hub long, node long, divided boolean, label long"
    return materialize(grouped.applyInArrow(merge_tile_labels, schema))
