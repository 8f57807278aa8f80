"""Column expressions for texts and arrays. All of them run inside the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Null becomes an empty string."""
    text = null_to_empty(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    # Fast path: on ASCII-only text, ``lower`` is equivalent and many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def lower_words(text: Column | str) -> Column:
    """Tokenize the text into ASCII-lowercased words."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(_WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(_WORD_PATTERN)).cast("long")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def running_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an n-element array in log2(n) passes with a doubling stride."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    def compute_prefix_sums(values: Column) -> Column:
        last_step = F.floor(F.log2(F.size(values) + 1))
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(numbers, compute_prefix_sums)
