"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": ["th", "er", "on", "ing", "sh", "wh", "ea", "st"],
    "south": ["ción", "ña", "que", "os", "ía", "ll", "ado", "ez"],
    "east": ["ка", "ло", "ми", "ну", "ре", "ст", "ый", "ть"],
}

# Column names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """
    address at_least band before bit block bits count digest doc_tokens document draw draw_rank
    drawn_for features found gain group_size hub ids keep_id kept key keys label lang_pred leader
    length n_shingles n_tokens nearest node offset pool pos quality rank rare rejected repeat row
    rule_0 score secrets shares size start stratum summary text_sha256 tokens trigram value window
    words
""".split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def generate_text(seed: int, num_words: int, lang: str = "north") -> str:
    """Generate ``num_words`` random words, ten per sentence and thirty per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def lowered(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = words(text)
    return {
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
    } - {()}


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of up to three partitions from ``(doc_id, text[, lang[, source]])``."""
    row_dicts = [dict(zip(_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, _SCHEMA)).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


# Nulls in every column, blank and very long texts, duplicate rows, and duplicate ids.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "north", "web"),
    (1, generate_text(1, 60), "north", "web"),
    (1, generate_text(2, 60), "north", "web"),
    (None, generate_text(1, 60), "north", "books"),
    (None, generate_text(3, 40, "south"), "south", None),
    (2, None, "north", "web"),
    (3, "", None, "web"),
    (4, " \t\r\n\v\f", "south", "books"),
    (5, generate_text(4, 60_000), "north", "books"),
    (6, "th" * 10_000, None, None),
    (7, "É\u00a0é 😀\x00\u2028İ\x1cK", None, "web"),
    (-(2**63), "12 + 34", "north", "books"),
    (2**63 - 1, generate_text(1, 60).upper(), "north", "web"),
    (None, None, None, None),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
