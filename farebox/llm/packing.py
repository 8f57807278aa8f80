"""Harmonic bin packing of tokenized documents into training sequences.

A piece that fits into a sequence k times, but not k + 1 times, has size class k, and a sequence of
class k holds exactly k such pieces (Lee and Lee, 1985). This needs no search and no knowledge of
other pieces, so each task packs its own partition without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farebox.llm.batches import WHOLE_BATCH_BYTES, map_slices
from farebox.llm.tokenizing import ID_TYPE, TextEncoder, WordEncoder, load_tokenizer

_SEQUENCES_SCHEMA = (
    "sequence_id long, size_class int, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_TOKENS_PER_BATCH = 2**20
_SEQUENCES_PER_TASK = 2**32


class Piece(NamedTuple):
    """A slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class HarmonicPacker:
    """Packs a stream of pieces, keeping one open sequence per size class.

    Standard harmonic packing can leave half a sequence empty. Here, a piece whose class would waste
    more than 1/``classes`` of the capacity is split at the maximum length of a higher class, and
    the remainder is packed separately. The last class holds all smaller pieces and uses next-fit
    packing, as do the pieces of any sequences still open at the end of the stream.
    """

    def __init__(self, capacity: int, classes: int):
        self._capacity, self._classes = capacity, classes
        self._slack = capacity // classes
        self._open: dict[int, list[Piece]] = defaultdict(list)
        self._room = capacity

    def pack(self, documents: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield the size class and pieces of each completed sequence."""
        for document in documents:
            for piece in self._cut_to_classes(document):
                size_class = self._capacity // len(piece.ids)
                if size_class >= self._classes:
                    yield from self._fit_next(piece)
                    continue
                self._open[size_class].append(piece)
                if len(self._open[size_class]) == size_class:
                    yield size_class, self._open.pop(size_class)
        for size_class in range(1, self._classes):
            for piece in self._open.pop(size_class, []):
                yield from self._fit_next(piece)
        if last_sequence := self._open.pop(self._classes, None):
            yield self._classes, last_sequence

    def _cut_to_classes(self, remainder: Piece) -> Iterator[Piece]:
        while length := min(len(remainder.ids), self._capacity):
            while self._capacity % length > self._slack:
                length = self._capacity // (self._capacity // length + 1)
            head, remainder = remainder.cut(length)
            yield head

    def _fit_next(self, piece: Piece) -> Iterator[tuple[int, list[Piece]]]:
        if len(piece.ids) > self._room:
            if self._room > self._slack:
                head, piece = piece.cut(self._room)
                self._open[self._classes].append(head)
            yield self._classes, self._open.pop(self._classes)
            self._room = self._capacity
        self._open[self._classes].append(piece)
        self._room -= len(piece.ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    classes: int = 32,
    drops_white_space: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack the token ids into sequences.

    Returns one row per sequence: ``sequence_id``, ``size_class``, its unpadded ``ids`` as
    little-endian 32-bit integers, and its ``pieces``. Every sequence except a task's last leaves at
    most 1/``classes`` of ``capacity`` unused; fewer classes mean fewer splits and more padding. Set
    ``drops_white_space`` if the tokenizer discards whitespace, so that a task can encode each
    distinct word only once.

    Null or empty text yields only the EOS id, and duplicate rows are each packed. Sequence ids are
    unique but not consecutive. Packing depends on the partitioning and row order of ``docs``, so
    task retries are deterministic when the input is read from files.
    """
    if capacity < 1 or classes < 1:
        raise ValueError("capacity and classes must be positive")
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(_SEQUENCES_SCHEMA)))
    eos = np.array([eos_id], ID_TYPE)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = (WordEncoder if drops_white_space else TextEncoder)(tokenizer.value)
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].tolist(), encoder.encode(batch["text"])
            ):
                yield Piece(
                    doc_id, len(ids) + 1, 0, np.concatenate([ids, eos], dtype=ID_TYPE)
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        packed = HarmonicPacker(capacity, classes).pack(tokenize(batches))
        rows = (
            _build_sequence_row(seq_id, *seq)
            for seq_id, seq in enumerate(packed, first_id)
        )
        for chunk in batched(rows, 1 + _TOKENS_PER_BATCH // capacity):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return map_slices(
        docs.select("doc_id", "text"),
        pack_partition,
        _SEQUENCES_SCHEMA,
        WHOLE_BATCH_BYTES,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, each with its slice of ``ids``."""
    id_bytes = ID_TYPE.itemsize
    piece_ids = F.substring(
        "ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    pieces = sequences.select("sequence_id", "size_class", F.inline("pieces"), "ids")
    return pieces.withColumn("ids", piece_ids)


def _build_sequence_row(
    sequence_id: int, size_class: int, pieces: list[Piece]
) -> tuple:
    offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
    piece_metadata = [
        (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        for piece, offset in zip(pieces, offsets)
    ]
    return (
        sequence_id,
        size_class,
        b"".join(piece.ids for piece in pieces),
        piece_metadata,
    )
