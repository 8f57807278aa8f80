"""Encode texts as token ids using a pretrained tokenizer file."""

import os
from collections.abc import Sequence
from functools import partial
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from farebox.llm.batches import WordCache, with_slicing

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_BYTES_PER_CALL = 2**16
_WORD_SEPARATOR = " \x7f "

# Word-level BPE pre-tokenization: contractions, letter runs, digits, and other non-whitespace.
_WORD_LEVEL_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin, Cyrillic and Han letters that are already NFC-normalized and have a simple lowercase form.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿЀ-џ一-龥"
_LEADING_RUN_PATTERN = (
    rf"(?s)^(?P<run>[{_PLAIN_LETTERS}]+)(?P<rest>(?:[[:punct:]0-9].*)?)$"
)
_BYTE_LEVEL_SPACE = "Ġ"
_END_OF_WORD_SUFFIX = "</w>"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes whole texts."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark allocates one core per task, so the tokenizer must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        return _encode_each(self._tokenizer, texts.tolist())


class WordEncoder(TextEncoder):
    """Encodes each distinct word once. Only valid for tokenizers that discard whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._ids_of = WordCache(
            with_slicing(partial(_encode_words, tokenizer), _BYTES_PER_CALL)
        )
        if _is_word_level_bpe(tokenizer):
            self._ids_of = WordCache(_RunEncoder(tokenizer, self._ids_of).encode)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text by concatenating the token ids of its words."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids_by_word = self._ids_of(word_lists.flatten())
        text_offsets = ids_by_word.offsets.take(word_lists.offsets).to_numpy()
        return np.split(ids_by_word.values.to_numpy(), text_offsets[1:-1])


class _RunEncoder:
    """Fast path that applies word-level BPE merges directly to a word's leading letter run.

    Normalization and pre-tokenization cost more than merging, and "Word", "word" and "word,"
    share a cached run. Everything else, such as marks and composable letters, goes through the
    full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, suffix_cache: WordCache):
        bpe_tokenizer = Tokenizer(tokenizer.model)
        space_splitter = pre_tokenizers.CharDelimiterSplit(_BYTE_LEVEL_SPACE)
        bpe_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [_byte_level_pre_tokenizer(), space_splitter]
        )
        vocabulary = tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                vocabulary[token]
                for token in vocabulary
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        ] = True
        encode_runs = with_slicing(
            partial(_merge_runs, bpe_tokenizer, is_word_end), _BYTES_PER_CALL
        )
        self._ids_of_runs = WordCache(encode_runs)
        self._ids_of_rests = suffix_cache

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as the token ids of its leading run followed by those of its suffix."""
        runs, suffixes = pc.extract_regex(words, _LEADING_RUN_PATTERN).flatten()
        encoded_parts = [
            self._ids_of_runs(pc.utf8_lower(runs.fill_null(""))),
            self._ids_of_rests(pc.coalesce(suffixes, words)),
        ]
        interleaved = pa.concat_arrays(encoded_parts).take(
            np.arange(2 * len(words)).reshape(2, -1).ravel("F")
        )
        return pa.ListArray.from_arrays(
            interleaved.offsets.to_numpy()[::2], interleaved.values
        )


def _encode_each(tokenizer: Tokenizer, texts: Sequence[str]) -> list[np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words as one delimited text for speed, or individually if any contains the separator."""
    joined_ids, separator_ids = _encode_each(
        tokenizer, [_WORD_SEPARATOR.join([*words.tolist(), ""]), _WORD_SEPARATOR]
    )
    ends = np.flatnonzero(np.isin(joined_ids, separator_ids))
    if len(separator_ids) != 1 or len(ends) != len(words):
        return pa.array(_encode_each(tokenizer, words.tolist()), pa.list_(pa.uint32()))
    offsets = np.append(0, ends - np.arange(len(ends)))
    return pa.ListArray.from_arrays(offsets, np.delete(joined_ids, ends))


def _merge_runs(
    bpe_tokenizer: Tokenizer, is_word_end: np.ndarray, runs: pa.Array
) -> pa.ListArray:
    """Apply BPE merges to runs. ``is_word_end`` gives the boundaries, so no separator token is needed."""
    (ids,) = _encode_each(
        bpe_tokenizer, [" ".join(runs.to_numpy(zero_copy_only=False))]
    )
    ends = np.append(0, np.flatnonzero(is_word_end[ids]) + 1)
    cumulative_runs = np.append(0, np.cumsum(pc.binary_length(runs).to_numpy() > 0))
    return pa.ListArray.from_arrays(ends[cumulative_runs], ids)


def _byte_level_pre_tokenizer() -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


def _is_word_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for lowercasing, word-level splitting, full byte coverage and an end-of-word suffix."""
    expected_normalizers = [
        normalizers.NFC(),
        normalizers.Replace(Regex(r"\s+"), " "),
        normalizers.Lowercase(),
    ]
    expected_pre_tokenizers = [
        pre_tokenizers.Split(Regex(_WORD_LEVEL_SPLIT_PATTERN), "removed", invert=True),
        _byte_level_pre_tokenizer(),
    ]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    byte_tokens = [
        byte + suffix for byte in alphabet for suffix in ("", _END_OF_WORD_SUFFIX)
    ]
    return (
        getattr(tokenizer.model, "end_of_word_suffix", None) == _END_OF_WORD_SUFFIX
        and repr(tokenizer.normalizer)
        == repr(normalizers.Sequence(expected_normalizers))
        and repr(tokenizer.pre_tokenizer)
        == repr(pre_tokenizers.Sequence(expected_pre_tokenizers))
        and all(token.content[0] in punctuation for token in added_tokens)
        and None not in map(tokenizer.token_to_id, byte_tokens)
    )
