"""Shingle sets and parity sketches, computed within each task of the Jaccard join.

Each shingle flips one sketch bit, selected by its hash. Shingles common to two sets cancel out, so
the Hamming distance between two sketches is at most the size of the sets' symmetric difference.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
from xxhash import xxh3_64_intdigest

# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def _xor_into(num_buckets: int, shingles: np.ndarray, values: np.ndarray) -> np.ndarray:
    """XOR each value into the bucket selected by the upper 32 bits of its shingle's hash."""
    sketch = np.zeros(num_buckets, np.uint64)
    np.bitwise_xor.at(
        sketch, ((shingles >> 32) * num_buckets >> 32).astype(np.intp), values
    )
    return sketch


def build_shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes of the ASCII-lowercased text."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes
    for offset in range(1, min(shingle_words, len(words))):
        shingles = shingles[:-1] * _GOLDEN + hashes[offset:]
    shingles = np.sort(_mix_bits(shingles))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def build_parity_sketch(shingles: np.ndarray, num_words: int) -> np.ndarray:
    """Build the parity sketch of a shingle set as ``num_words`` 64-bit words."""
    return _xor_into(num_words, shingles, 1 << (shingles & 63))


@dataclass(frozen=True)
class JaccardRule:
    """Size and sketch filters implied by a minimum Jaccard similarity."""

    threshold: Fraction

    def band_keys(self, shingles: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Return the distance bound (``reach``) and sketch bucket keys for each size band of a set.

        Band b covers sizes up to 2**b. A pair is compared in the band of its smaller set, so a set
        is also added to the bands of its smallest possible matches. Matching sets differ in at most
        ``reach`` buckets, and there are 25% more buckets than that, so they always share a key.

        A bucket's key is the XOR of its full hashes. This emulates a bitmap so wide that distinct
        shingles never collide on a bit, so keys stay selective at any corpus size.
        """
        size = len(shingles)
        if not size:
            return []
        min_match_size = ceil(size * self.threshold)
        sketches = []
        for band in range(
            (min_match_size - 1).bit_length(), (size - 1).bit_length() + 1
        ):
            num_buckets = self._reach(2**band) * 5 // 4 + 2
            bucket_salts = _mix_bits(
                np.arange(num_buckets, dtype=np.uint64) << 6 | band
            )
            keys = _xor_into(num_buckets, shingles, shingles) ^ bucket_salts
            sketches.append((self._reach(min(size, 2**band)), keys.view(np.int64)))
        return sketches

    def links(
        self, sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the indices and similarity of matching sets whose ``labels`` currently differ.

        Only pairs that pass the sketch Hamming distance filter are verified exactly.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        numer, denom = self.threshold.as_integer_ratio()
        num_words = self._reach(int(sizes.max())) // 2 + 1
        sketches = np.stack(
            [build_parity_sketch(shingles, num_words) for shingles in sets]
        )
        for i in range(len(sets) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            max_distances = (
                (sizes[i] + sizes[candidates]) * (denom - numer) // (denom + numer)
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            for j in candidates[distances <= max_distances]:
                if labels[i] != labels[j]:
                    intersection_size = len(
                        np.intersect1d(sets[i], sets[j], assume_unique=True)
                    )
                    union_size = sizes[i] + sizes[j] - intersection_size
                    if intersection_size * denom >= numer * union_size:
                        yield i, j, intersection_size / union_size

    def merge_linked(
        self, sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Merge the components of matching sets, keeping the smallest of their ``labels``."""
        labels = labels.copy()
        for i, j, _ in self.links(sets, labels):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels[labels == max_label] = min_label
        return labels

    def _reach(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any match."""
        numer, denom = self.threshold.as_integer_ratio()
        return size * (denom - numer) // numer
