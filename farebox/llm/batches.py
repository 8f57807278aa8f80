"""Helpers for processing text with NumPy on executors, in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.expressions import null_to_empty

type TextFunction = Callable[[pa.Array], pa.Array]

# Per-character operations use small slices. Operations on distinct words benefit from full batches.
SLICE_BYTES = 2**18
WHOLE_BATCH_BYTES = 2**23

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

# Per-row overhead added to the text size, which also caps the number of rows in a slice.
_ROW_BYTES = 64

# A small cache is enough: the first words a task sees include nearly all the frequent ones.
_WORD_CACHE_BYTES = 2**22


class WordCache:
    """Memoizes an element-wise ``func``, evaluating it once per distinct word.

    The first words seen are cached across calls, up to a total word size of ``max_bytes``.
    """

    def __init__(self, func: TextFunction, max_bytes: int = _WORD_CACHE_BYTES):
        self._function, self._max_bytes = func, max_bytes
        self._words = pa.array([], pa.string())
        self._values = func(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        # Put cached words first so they keep their dictionary indices and new words are appended.
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        values = pa.concat_arrays(
            [self._values, self._function(encoded.dictionary[num_cached:])]
        )

        cumulative_bytes = np.cumsum(pc.binary_length(encoded.dictionary).to_numpy())
        num_to_cache = np.searchsorted(cumulative_bytes, self._max_bytes, "right")
        self._words, self._values = (
            encoded.dictionary[:num_to_cache],
            values[:num_to_cache],
        )
        return values.take(encoded.indices[num_cached:])


def _prepare_text_column(spark: SparkSession) -> Column:
    """Return ``text`` as non-null, valid UTF-8, and set the Arrow batch size to 4 MB if unset."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return F.make_valid_utf8(null_to_empty("text"))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``slice_bytes`` each, not counting a slice's first text.

    Workers are reused across tasks, so unused Arrow memory is released after the last slice.
    """
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, stop)
    pa.default_memory_pool().release_unused()


def with_slicing(func: TextFunction, slice_bytes: int = SLICE_BYTES) -> TextFunction:
    """Wrap ``func`` to process its input one slice at a time; see :func:`iter_slices`."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes)]
        )

    return apply_in_slices


def map_texts(
    func: TextFunction, return_type: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. It must return one value per text."""
    sliced_func = with_slicing(func, slice_bytes)
    return F.arrow_udf(sliced_func, return_type)(
        _prepare_text_column(SparkSession.active())
    )


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, passing it record batches sliced by ``text`` size."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], slice_bytes)
        )

    return df.withColumn("text", _prepare_text_column(df.sparkSession)).mapInArrow(
        process_partition, schema
    )


def build_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def flatten_characters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all characters, and the index of each character's source text."""
    characters = np.frombuffer("".join(texts).encode("utf-32-le"), "<U1")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return characters, np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
