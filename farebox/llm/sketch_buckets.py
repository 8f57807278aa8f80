"""Candidate generation for the Jaccard join: bucket by sketch key, then build neighbourhoods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import materialize

# Sample one in _PROBE_STRIDE documents to detect skew. A key is hot if it accounts for more than
# 1 / _MAX_HOT_KEYS of the sampled keys, which also bounds the number of hot keys.
_PROBE_STRIDE = 64
_MAX_HOT_KEYS = 100_000


def find_neighbourhoods(sketches: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return (``hub``, ``node``) rows such that any two similar sets share a hub.

    ``sketches`` holds the ``keys`` of each row's node, and ``distinct_sets`` holds the ``bands``
    of the nodes that represent distinct sets. Each hub belongs to its own neighbourhood.
    """
    return _assign_buckets_to_hubs(
        materialize(_build_bucket_entries(_find_shared_keys(sketches), distinct_sets))
    )


def _find_shared_keys(sketches: DataFrame) -> DataFrame:
    """Return the sketch keys that occur in more than one row, with their ``frequency``.

    Hot keys use a frequency estimated from a sample to avoid shuffling them. This only affects
    key ordering, and any order that is consistent across documents finds all similar pairs.
    """
    by_band = sketches.select("node", F.posexplode("keys").alias("band", "keys"))
    sketch_keys = by_band.select(F.explode("keys").alias("key"), "node", "band")
    sample = sketch_keys.filter(F.xxhash64("node") % _PROBE_STRIDE == 0)
    is_hot = F.col("count") > max(1, sample.count() // _MAX_HOT_KEYS)
    hot_keys = materialize(sample.groupBy("key").count().filter(is_hot))
    hot_keys = F.broadcast(
        hot_keys.select("key", (F.col("count") * _PROBE_STRIDE).alias("frequency"))
    )
    counted_keys = sketch_keys.join(hot_keys, "key", "anti").withColumn(
        "frequency", F.count("*").over(Window.partitionBy("key"))
    )
    return counted_keys.filter("frequency > 1").unionByName(
        sketch_keys.join(hot_keys, "key")
    )


def _build_bucket_entries(
    shared_keys: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Apply prefix filtering: keep the shared keys among each set's ``reach`` + 1 rarest.

    Each entry's ``typicality`` is the total frequency of the set's shared keys in that band.
    """
    by_sketch = (
        shared_keys.repartition("node")
        .groupBy("node", "band")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "key"))).key.alias(
                "keys"
            ),
            F.sum("frequency").alias("typicality"),
        )
    )
    band = F.col("bands")[F.col("band")]
    num_unshared = band.parts - F.size("keys")
    prefix_keys = F.slice(
        "keys", 1, F.greatest(band.reach + 1 - num_unshared, F.lit(0))
    )
    return by_sketch.join(distinct_sets, "node").select(
        "node", "typicality", F.explode(prefix_keys).alias("key")
    )


def _assign_buckets_to_hubs(entries: DataFrame) -> DataFrame:
    """Assign the members of each bucket to a hub.

    A bucket's head is its member with the highest ``typicality``. Its hub is the node with the
    highest ``typicality`` that shares any bucket with that head.
    """
    buckets = entries.groupBy("key").agg(
        F.max(F.struct("typicality", "node")).alias("head"),
        F.count("*").alias("members"),
    )
    node_heads = materialize(
        entries.join(materialize(buckets.filter("members > 1")), "key")
        .select("node", "head")
        .distinct()
    )
    hubs = node_heads.groupBy(F.col("node").alias("via")).agg(
        F.max("head").node.alias("hub")
    )
    members = node_heads.select("node", F.col("head.node").alias("via")).join(
        materialize(hubs), "via"
    )
    return members.select(
        "hub", F.explode(F.array("node", "hub")).alias("node")
    ).distinct()
