"""Mixing and packing settings shared by the named queries and the corpus pipeline."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.mixing import Mix, Weights, mix_sources
from farebox.llm.packing import pack_documents
from farebox.llm.quota_flow import Source
from farebox.llm.tokenizing import tokenizer_file

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096


def mix_by_source(docs: DataFrame, size: Column) -> Mix:
    """Mix sources with the corpus size as the budget, cycling weights 1, 2, 3 in name order."""

    def assign_weights(sources: Sequence[Source]) -> Weights:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(
        docs, F.array("source"), size, assign_weights, max_epochs=MAX_EPOCHS
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences using the word-level BPE tokenizer."""
    path = tokenizer_file(TOKENIZER, tokenizer_dir)
    return pack_documents(docs, path, END_ID, SEQUENCE_TOKENS, drops_white_space=True)
