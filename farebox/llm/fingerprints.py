"""Document fingerprints: the k smallest hashes of a text's word shingles (Broder, 1997).

The smallest hashes form a uniform sample that is consistent across texts. Fingerprints can
therefore be compared to estimate overlap, or merged to get the fingerprint of a union. Texts with
fewer than k shingles retain all their hashes, so their estimates are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.expressions import let, lower_words

_MAX_HASH = 2**63 - 1
_SHINGLES_PER_PART = 4096

# Number of salt buckets per group at each level of the tree aggregation.
_MERGE_LEVELS = (2**20, 2**10, 1)


@dataclass(frozen=True)
class BottomK:
    """Column expressions for building and comparing bottom-``k`` fingerprints.

    A fingerprint is an ascending array of longs. It depends only on the text's ASCII-lowercased
    words, so duplicate rows get the same fingerprint. A text with fewer than ``shingle_words``
    words is a single shingle. A null text or a text with no words has an empty fingerprint.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError("k must be at least 2 and shingle_words at least 1")

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of a text. Long texts are sketched in chunks and merged."""

        def build_sketch(word_hashes: Column) -> Column:
            num_shingles = F.greatest(
                F.size(word_hashes) - self.shingle_words + 1, F.lit(1)
            )

            def merge_chunk(acc: Column, chunk_start: Column) -> Column:
                starts = F.sequence(
                    chunk_start,
                    F.least(chunk_start + _SHINGLES_PER_PART - 1, num_shingles),
                )
                shingle_hashes = F.transform(
                    starts,
                    lambda start: F.xxhash64(
                        F.slice(word_hashes, start, self.shingle_words)
                    ),
                )
                return self.merge(acc, shingle_hashes)

            empty_sketch = F.array().cast("array<long>")
            chunk_starts = F.sequence(F.lit(1), num_shingles, F.lit(_SHINGLES_PER_PART))
            merged = F.aggregate(chunk_starts, empty_sketch, merge_chunk)
            return F.when(F.size(word_hashes) > 0, merged).otherwise(empty_sketch)

        return let(
            F.transform(lower_words(text), lambda word: F.xxhash64(word)), build_sketch
        )

    def merge(self, *fingerprints: Column | str) -> Column:
        """Return the fingerprint of the union of the underlying shingle sets."""
        return F.slice(
            F.sort_array(F.array_distinct(F.concat(*fingerprints))), 1, self.k
        )

    def merge_groups(
        self, df: DataFrame, group_cols: Sequence[str], column: str
    ) -> DataFrame:
        """Merge fingerprints by ``group_cols``, for example per source or per book.

        Uses a salted tree aggregation, so a group of a billion rows is merged about a thousand at
        a time. Null keys form their own group, and null fingerprints are treated as empty.
        """
        merged_df = df.select(
            F.struct(*group_cols).alias("key"), F.col(column).alias("hashes")
        )
        for num_salts in _MERGE_LEVELS:
            grouped = merged_df.groupBy(
                "key", F.pmod(F.xxhash64("hashes"), F.lit(num_salts))
            )
            merged_df = grouped.agg(
                self.merge(F.flatten(F.collect_set("hashes"))).alias("hashes")
            )
        return merged_df.select("key.*", F.col("hashes").alias(column))

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""
        sample_size = self._seen_by_both(F.array_union(left, right), left, right)
        intersection_size = F.size(F.array_intersect(left, right))
        return F.coalesce(F.try_divide(intersection_size, sample_size), F.lit(1.0))

    def containment(self, inner: Column | str, outer: Column | str) -> Column:
        """Estimate the fraction of ``inner``'s shingles in ``outer``; 1 if ``inner`` is empty.

        Returns null if ``outer`` is so much larger that its sampled range has no ``inner`` hashes.
        """
        intersection_size = F.size(F.array_intersect(inner, outer))
        ratio = F.try_divide(intersection_size, self._seen_by_both(inner, inner, outer))
        return F.when(F.size(inner) == 0, 1.0).otherwise(ratio)

    def distinct_shingles(self, fingerprint: Column | str) -> Column:
        """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
        sampling_rate = self._horizon(fingerprint) / 2.0**64 + 0.5
        size = F.size(fingerprint)
        return F.when(size < self.k, size).otherwise((self.k - 1) / sampling_rate)

    def _horizon(self, fingerprint: Column | str) -> Column:
        """Return the hash threshold up to which the fingerprint contains every shingle."""
        return F.coalesce(F.get(fingerprint, self.k - 1), F.lit(_MAX_HASH))

    def _seen_by_both(
        self, hashes: Column | str, left: Column | str, right: Column | str
    ) -> Column:
        threshold = F.least(self._horizon(left), self._horizon(right))
        return let(
            threshold,
            lambda bound: F.size(F.filter(hashes, lambda value: value <= bound)),
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a hexadecimal string with 16 digits per hash."""
    hex_hashes = F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))
