"""Exact Jaccard self-join of word shingle sets using parity sketches, with connected components.

1. Each sketch is split into more parts than can differ between matching texts, so by the pigeonhole
   principle they share a part. Texts in the same size band that share a part form a bucket.
2. Prefix filtering assigns a text only to the buckets of its rarest parts, one more than can
   differ. This finds every match while skipping boilerplate, and most texts land in no bucket.
3. Each bucket is merged into the neighbourhood of a hub (a representative member), so a text is
   shuffled once rather than once per bucket.
4. Neighbourhoods are compared in bounded blocks, first by Hamming distance and then by shingles.
   When computing components, a task emits one link per text rather than all pairs.

Identical shingle sets are deduplicated before the join. Only bucketed texts are read twice.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from farebox.llm.batches import map_texts, build_struct_array
from farebox.llm.block_comparison import find_all_links, find_spanning_links
from farebox.llm.components import connected_components
from farebox.llm.parity_sketch import JaccardRule, build_shingle_set
from farebox.llm.sketch_buckets import find_neighbourhoods
from farebox.operators.joins import join_lookup
from farebox.session import materialize, scratch_folder
from farebox.sources.filesystem import working_folder


class Links(NamedTuple):
    """Class membership (``doc_id``, ``class_id``) and linked pairs (``class_id``, ``other_id``)."""

    members: DataFrame
    pairs: DataFrame


class _Candidates(NamedTuple):
    """All rows, their distinct shingle sets, each hub's members, and those members' shingles."""

    rows: DataFrame
    sets: DataFrame
    members: DataFrame
    texts: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``shingle_words``-word shingle sets meet a Jaccard ``threshold``.

    Words are ASCII-lowercased, and a text shorter than ``shingle_words`` is a single shingle. Null
    texts and texts with no words never match. Shingles are compared by 64-bit hash. Each task
    compares at most two blocks of about ``block_size`` texts; this setting does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_size: int = 1024

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.block_size < 1:
            raise ValueError(
                "threshold must be in (0, 1], and the sizes must be positive"
            )

    def components(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

        The component id is the smallest ``doc_id`` in the connected component, and is null only if
        all its ids are null. Repeated rows are treated like any other duplicate.
        """
        return self._with_leaders(docs_df).select(
            "address.doc_id",
            "n_shingles",
            F.col("leader.doc_id").alias("component_id"),
            "component_size",
        )

    def links(self, docs_df: DataFrame) -> Links:
        """Return each matching pair of distinct shingle sets once, with its ``similarity``.

        Rows with identical sets form a class, identified by its smallest ``doc_id``. The pair count
        is quadratic in the size of a near-duplicate group; :meth:`components` avoids that cost.
        """
        rows_df, sets_df, members_df, shingles_df = self._candidates(docs_df)
        pairs_df = find_all_links(members_df, shingles_df, self._rule, self.block_size)
        for side in ("one", "other"):
            pairs_df = pairs_df.join(
                sets_df.selectExpr(f"node AS {side}", f"address AS {side}_address"),
                side,
            )
        address_cols = "one_address", "other_address"
        classes_df = sets_df.filter("copies > 1").selectExpr(
            "digest", "address AS first"
        )
        return Links(
            join_lookup(rows_df, classes_df, ["digest"], "node", "left").select(
                "address.doc_id",
                F.coalesce("first", "address").doc_id.alias("class_id"),
            ),
            pairs_df.select(
                F.least(*address_cols).doc_id.alias("class_id"),
                F.greatest(*address_cols).doc_id.alias("other_id"),
                "similarity",
            ),
        )

    def drop_near_copies(self, docs_df: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each component, with all its columns.

        Exactly one row is kept in a tie, even if the rows have the same id and text.
        """
        duplicates_df = self._with_leaders(docs_df).filter("address <> leader")
        row_num = F.row_number().over(Window.partitionBy("address").orderBy("address"))
        # An outer join is planned above the window and reuses its shuffle, unlike an anti join.
        return (
            docs_df.select(F.struct("*").alias("document"), _address())
            .withColumn("repeat", row_num)
            .join(duplicates_df, "address", "left")
            .filter("repeat = 1 AND leader IS NULL")
            .select("document.*")
        )

    @property
    def _rule(self) -> JaccardRule:
        return JaccardRule(Fraction(self.threshold).limit_denominator())

    def _with_leaders(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``address`` with its component's smallest address as ``leader``."""
        rows_df, sets_df, members_df, shingles_df = self._candidates(docs_df)
        links_df = find_spanning_links(
            members_df, shingles_df, self._rule, self.block_size
        )
        joined_df = join_lookup(
            rows_df,
            _find_component_leaders(sets_df, links_df),
            ["digest"],
            "node",
            "left",
        )
        return joined_df.withColumn("leader", F.coalesce("leader", "address")).fillna(
            1, "component_size"
        )

    def _candidates(self, docs_df: DataFrame) -> _Candidates:
        spark = docs_df.sparkSession
        with working_folder(spark, scratch_folder(spark, "sketches")) as sketch_dir:
            self._sketch(docs_df).write.parquet(sketch_dir)
            sketches_df = spark.read.parquet(sketch_dir)
            rows_df = materialize(sketches_df.drop("keys"))
            sets_df = materialize(_deduplicate_sets(rows_df))
            neighbourhoods_df = find_neighbourhoods(sketches_df, sets_df).join(
                sets_df, "node"
            )
            members_df = materialize(
                neighbourhoods_df.select("hub", "node", "n_shingles", "address")
            )
        return _Candidates(
            rows_df,
            sets_df,
            members_df.drop("address"),
            self._read_again(docs_df, members_df),
        )

    def _sketch(self, docs_df: DataFrame) -> DataFrame:
        """Compute each row's set digest and sketches. ``node`` ids are stable only once written."""
        rule = self._rule
        shingle_words = self.shingle_words
        band_type = pa.struct({"reach": pa.int32(), "parts": pa.int32()})

        def sketch_batch(texts: pa.Array) -> pa.Array:
            shingle_sets = _build_shingle_sets(texts, shingle_words)
            band_keys = [rule.band_keys(shingles) for shingles in shingle_sets]
            bands = [[(reach, len(keys)) for reach, keys in row] for row in band_keys]
            keys = [[keys for _, keys in row] for row in band_keys]
            return build_struct_array(
                n_shingles=[len(shingles) for shingles in shingle_sets],
                digest=[xxh3_128_digest(shingles) for shingles in shingle_sets],
                bands=pa.array(bands, pa.list_(band_type)),
                keys=pa.array(keys, pa.list_(pa.list_(pa.int64()))),
            )

        sketches = map_texts(
            sketch_batch,
            "struct<n_shingles: long, digest: binary, "
            "bands: array<struct<reach: int, parts: int>>, keys: array<array<long>>>",
        )
        return docs_df.select(_address(), sketches.alias("sketch")).select(
            F.monotonically_increasing_id().alias("node"), "address", "sketch.*"
        )

    def _read_again(self, docs_df: DataFrame, members_df: DataFrame) -> DataFrame:
        """Reread the documents to compute ``shingles`` for each ``node`` that has neighbours."""
        shingle_words = self.shingle_words

        def shingle_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    shingles.view(np.int64)
                    for shingles in _build_shingle_sets(texts, shingle_words)
                ]
            )

        candidates_df = members_df.select("address", "node").distinct()
        return materialize(
            join_lookup(
                docs_df.select(_address(), "text"), candidates_df, ["address"], "text"
            )
            .select("node", "text")
            .distinct()
            .select("node", map_texts(shingle_batch, "array<long>").alias("shingles"))
        )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    return [
        build_shingle_set(text, shingle_words)
        for text in texts.cast(pa.large_binary()).tolist()
    ]


def _address() -> Column:
    """Build a row join key that tolerates null or duplicate ids and sorts by id, nulls last."""
    row_key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    return row_key.cast(
        "struct<unnamed: boolean, doc_id: long, text_hash: long>"
    ).alias("address")


def _deduplicate_sets(rows_df: DataFrame) -> DataFrame:
    """Return the first row of each distinct non-empty set, with its row count as ``copies``."""
    first_row = F.min(F.struct("address", "node", "n_shingles", "bands")).alias("first")
    sets_df = (
        rows_df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_row, F.count("*").alias("copies"))
    )
    return sets_df.select("digest", "copies", "first.*")


def _find_component_leaders(sets_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return ``leader`` and ``component_size`` for each set in a component with multiple rows."""
    assigned_df = sets_df.join(connected_components(links_df), "node", "left").select(
        "digest",
        "address",
        "copies",
        F.coalesce("component", "node").alias("component"),
    )
    components_df = assigned_df.groupBy("component").agg(
        F.min("address").alias("leader"), F.sum("copies").alias("component_size")
    )
    non_singleton_df = assigned_df.join(
        materialize(components_df.filter("component_size > 1")), "component"
    )
    return non_singleton_df.select("digest", "leader", "component_size")
