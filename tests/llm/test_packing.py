"""Test harmonic size classes, the padding bound and lossless round trips of token IDs."""

from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from farebox.llm import recipe
from farebox.llm.packing import HarmonicPacker, Piece, explode_pieces, pack_documents
from farebox.llm.tokenizing import ID_TYPE, TextEncoder, WordEncoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)


def pack(lengths, capacity, classes):
    pieces = [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(lengths)
    ]
    return list(HarmonicPacker(capacity, classes).pack(pieces))


def test_packing_matches_hand_computed_example():
    # At most 3 of 12 tokens may be padding. The 7-token document would leave 5, so it splits 6 + 1.
    actual = [
        (size_class, [(piece.doc_id, piece.start, len(piece.ids)) for piece in pieces])
        for size_class, pieces in pack(
            [5, 4, 7, 10, 4, 2, 4, 4], capacity=12, classes=4
        )
    ]
    assert actual == [
        (2, [(0, 0, 5), (2, 0, 6)]),
        (1, [(3, 0, 10)]),
        (3, [(1, 0, 4), (4, 0, 4), (6, 0, 4)]),
        (4, [(2, 6, 1), (5, 0, 2), (7, 0, 4)]),
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 300), max_size=200), st.integers(1, 128), st.integers(1, 16)
)
@example([28, 270], 11, 12)
def test_every_token_is_packed_once_with_bounded_padding(lengths, capacity, classes):
    sequences = pack(lengths, capacity, classes)
    ids_by_doc = defaultdict(list)
    for size_class, pieces in sequences:
        if size_class < classes:
            assert [capacity // len(piece.ids) for piece in pieces] == [
                size_class
            ] * size_class
        for piece in pieces:
            assert piece.ids[0] == piece.start
            ids_by_doc[piece.doc_id] += piece.ids.tolist()
    assert [sorted(ids_by_doc[i]) for i in range(len(lengths))] == [
        list(range(n)) for n in lengths
    ]
    padding = [
        capacity - sum(len(piece.ids) for piece in pieces) for _, pieces in sequences
    ]
    assert (
        min(padding, default=0) >= 0
        and max(padding[:-1], default=0) <= capacity // classes
    )


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Tokenizer.from_file(tokenizer_file(recipe.TOKENIZER))
    return TextEncoder(tokenizer), WordEncoder(tokenizer)


@settings(deadline=None)
@given(
    st.lists(st.text() | st.sampled_from([*" \v\x7f\u0301Σ", "'s", "<|endoftext|>"]))
)
def test_word_encoder_matches_text_encoder(encoders, parts):
    texts = pa.array(["".join(parts), *parts], pa.string())
    text_encoder, word_encoder = encoders
    assert list(map(list, word_encoder.encode(texts))) == list(
        map(list, text_encoder.encode(texts))
    )


def test_encoders_match_across_unicode_characters_and_suffixes(encoders):
    chars = map(chr, [*range(0x21, 0x530), *range(0x4DF0, 0xA010, 7), 0x212A, 0xF900])
    suffixes = cycle(
        ["", ".", "'s", "'LL", "7x", "\u0301", "<|endoftext|>a", "=\u0338", "-\u00a0b"]
    )
    texts = pa.array([f"{char} A{char}e{next(suffixes)} {char}'t" for char in chars])
    text_encoder, word_encoder = encoders
    assert list(map(list, word_encoder.encode(texts))) == list(
        map(list, text_encoder.encode(texts))
    )


def test_word_encoder_preserves_case_for_cased_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_file(recipe.TOKENIZER))
    tokenizer.normalizer = normalizers.NFC()
    (actual,) = WordEncoder(tokenizer).encode(pa.array(["Word word"]))
    assert (
        actual.tolist() == tokenizer.encode("Word word", add_special_tokens=False).ids
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, name):
    path = tokenizer_file(name)
    extra_rows = [(100 + n, generate_text(n, 3 * n)) for n in range(80)]
    docs_df = create_edge_case_documents(spark).unionByName(
        documents(spark, extra_rows), allowMissingColumns=True
    )
    sequences_df = pack_documents(
        docs_df, path, 2, 512, 8, drops_white_space=name.startswith("word")
    )
    actual, end_offsets = Counter(), Counter()
    for piece in explode_pieces(sequences_df).collect():
        assert (
            piece.offset == end_offsets[piece.sequence_id]
            and len(piece.ids) == 4 * piece.length
        )
        end_offsets[piece.sequence_id] += piece.length
        ids = enumerate(np.frombuffer(piece.ids, ID_TYPE).tolist(), piece.start)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token) for indexed_token in ids
        )

    expected = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in EDGE_CASE_ROWS + extra_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected and max(end_offsets.values()) == 512


def test_empty_input_produces_no_sequences(spark):
    assert recipe.pack_for_training(documents(spark, [])).collect() == []
