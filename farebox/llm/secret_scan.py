"""Secret scanning backed by a trigram inverted index.

Each rule's regex is converted to a Boolean query over trigrams. Evaluating that query against the
posting lists yields candidate documents, and the regex runs only on those. A rule with no required
trigrams runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.expressions import lower_ascii, null_to_empty, running_sums
from farebox.llm.trigram_query import Query, derive_query, evaluate, trigrams_of
from farebox.operators.joins import join_lookup

# Index text in windows that overlap by two characters to bound the size of the trigram arrays.
# Java's regex engine recurses where BMP characters and surrogate pairs alternate, so windows must
# stay short.
_WINDOW_PATTERN = r"(?s)(?=(.{1,2050})).{1,2048}"
_TRIGRAM_PATTERN = r"(?=(\p{ASCII}{3}))"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. Its Java regex must not match the empty string.

    The secret is the capture ``group``, which must end where the match ends. Matches whose secret
    is shorter than ``min_length`` characters are dropped. With ``whole_match``, the span also
    covers the matched text before the secret, such as the key name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus standard formats: PEM private keys, JWTs, bearer tokens and URL credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("bearer", r"(?i)\bbearer ([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_login", r"://[^\s/:@]+:([^\s/:@]{3,})(?=@)", group=1),
)


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Index each lowercased ASCII ``trigram`` with a 64-bit bitmap (``bits``) per id ``block``.

    Persist the index to rescan the same corpus with new rules. Rows with the same id share a bit,
    which can only add false-positive candidates.
    """
    windows = F.regexp_extract_all(lower_ascii("text"), F.lit(_WINDOW_PATTERN), 1)
    trigrams = F.array_distinct(
        F.regexp_extract_all("window", F.lit(_TRIGRAM_PATTERN), 1)
    )
    return (
        docs.select(*_posting_block_and_bit(), F.explode(windows).alias("window"))
        .select("block", "bit", F.explode(trigrams).alias("trigram"))
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("bits"))
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: an array of (``start``, ``kind``, ``end``), sorted by start, then by rule.

    A span covers only the secret, or the whole match if its rule sets ``whole_match``. Offsets are
    zero-based code points, end exclusive. Matches of one rule are leftmost and non-overlapping;
    matches of different rules may overlap. Each row is verified against its own text, and null or
    empty text has no secrets. Without a prebuilt ``index`` of ``docs``, postings are computed on
    the fly for only the trigrams that the rules need.
    """
    if not rules:
        raise ValueError("At least one rule is needed")
    rows = docs.select(F.struct("*").alias("document"), *_posting_block_and_bit())
    rule_queries = {
        f"rule_{rank}": derive_query(rule.pattern) for rank, rule in enumerate(rules)
    }
    if queries := {name: query for name, query in rule_queries.items() if query}:
        postings = build_trigram_index(docs) if index is None else index
        rows = join_lookup(
            rows, _candidates(postings, queries), ["block"], "bit", "left"
        )

    text = null_to_empty("document.text")
    rule_spans = []
    for rank, (rule, name) in enumerate(zip(rules, rule_queries)):
        is_candidate = (
            F.col(name).bitwiseAND(F.col("bit")) != 0
            if name in queries
            else F.lit(True)
        )
        rule_spans.append(
            F.when(
                is_candidate,
                F.when(text.rlike(rule.pattern), _find_secret_spans(text, rule, rank)),
            )
        )
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans))))
    secrets = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
    return rows.select(
        F.col("document").withField("secrets", secrets).alias("row")
    ).select("row.*")


def _posting_block_and_bit() -> tuple[Column, Column]:
    doc_key = F.coalesce("doc_id", F.xxhash64("text"))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), doc_key.bitwiseAND(63).cast("int")
    )
    return F.shiftright(doc_key, 6).alias("block"), bit.alias("bit")


@dataclass(frozen=True)
class _Bits:
    """Wraps a posting bitmap column so that ``&`` and ``|`` are bitwise operations."""

    column: Column

    def __and__(self, other: "_Bits") -> "_Bits":
        return _Bits(self.column.bitwiseAND(other.column))

    def __or__(self, other: "_Bits") -> "_Bits":
        return _Bits(self.column.bitwiseOR(other.column))


def _candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return the blocks that contain candidates, with one candidate bitmap column per query."""
    query_trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bits"))).alias(
        "postings"
    )
    blocks = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings)
    )

    def get_bitmap(trigram: str) -> _Bits:
        return _Bits(F.zeroifnull(F.col("postings")[trigram]))

    bitmaps = [
        evaluate(query, get_bitmap).column.alias(name)
        for name, query in queries.items()
    ]
    return blocks.select("block", *bitmaps).filter(
        " OR ".join(f"{name} <> 0" for name in queries)
    )


def _find_secret_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return a rule's secret spans. End offsets are running sums of gap and match lengths."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda s: F.length(s))

    def build_span(end: Column, length: Column) -> Column:
        span_length = length.match if rule.whole_match else length.secret
        sort_fields = (end - span_length).alias("start"), F.lit(rank).alias("rank")
        span = F.struct(*sort_fields, F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.when(length.secret >= rule.min_length, span)

    gap_lengths = get_lengths(F.split(text, rule.pattern))
    match_lengths, secret_lengths = (
        get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), group))
        for group in (0, rule.group)
    )
    ends = running_sums(
        F.zip_with(gap_lengths, match_lengths, lambda gap, match: gap + match)
    )
    lengths = F.arrays_zip(match_lengths.alias("match"), secret_lengths.alias("secret"))
    return F.array_compact(F.zip_with(ends, lengths, build_span))
