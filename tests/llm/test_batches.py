"""Tests that the per-task word cache avoids recomputation, is bounded, and preserves results."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from farebox.llm.batches import WordCache


@pytest.mark.parametrize(
    ("max_bytes", "expected"),
    [(0, "a bb ccc ccc d a bb"), (3, "a bb ccc ccc d"), (100, "a bb ccc d")],
)
def test_recomputes_only_words_beyond_cache_limit(max_bytes, expected):
    computed = []

    def uppercase_spy(words: pa.Array) -> pa.Array:
        computed.extend(words.tolist())
        return pc.ascii_upper(words)

    cache = WordCache(uppercase_spy, max_bytes)
    for text in ["a bb a ccc", "", "ccc d a bb d"]:
        assert (
            cache(pa.array(text.split(), pa.string())).tolist() == text.upper().split()
        )
    assert computed == expected.split()
