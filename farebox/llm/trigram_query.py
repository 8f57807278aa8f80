"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

Trigrams are lowercase ASCII. A query may yield false positives, but never false negatives.
Patterns are parsed with the standard library; no trigrams are required where Java might
interpret a pattern differently.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

_MAX_EXPANSIONS = 12

# Nested or combined character classes, vertical whitespace, octal escapes, and the u and x flags.
_INCOMPATIBLE_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\[|&&|\|\||~~|\\[v0]|\(\?[a-z-]*[ux]"
)
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class BooleanQuery:
    """Subqueries combined with an ``operator``, either ``and_`` or ``or_``."""

    operator: Callable
    terms: tuple["Query", ...]


type Query = str | BooleanQuery


def derive_query(pattern: str) -> Query | None:
    """Return a query that every match of ``pattern`` satisfies, or None if no trigram is required."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return None
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return None


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.terms))
    )


def evaluate[T](query: Query, postings: Callable[[str], T]) -> T:
    """Evaluate a query over trigram ``postings``, which may be sets, bitmaps or columns."""
    if isinstance(query, str):
        return postings(query)
    return reduce(query.operator, (evaluate(term, postings) for term in query.terms))


def _combine(operator: Callable, queries: Iterable[Query | None]) -> Query | None:
    terms = dict.fromkeys(queries)
    if operator is or_ and None in terms:
        return None
    terms.pop(None, None)
    return (
        BooleanQuery(operator, tuple(terms))
        if len(terms) > 1
        else next(iter(terms), None)
    )


def _contains_any_query(literals: set[str]) -> Query | None:
    def build_literal_query(text: str) -> Query | None:
        return _combine(and_, (text[i : i + 3] for i in range(len(text) - 2)))

    return _combine(or_, map(build_literal_query, sorted(literals)))


def _sequence_query(elements: Iterable[tuple]) -> Query | None:
    """Expand consecutive elements up to the expansion limit, and require one literal per segment."""
    clauses, literals = [], {""}
    for opcode, operand in elements:
        expansions = _expand_element(opcode, operand)
        if extended := _concatenate(literals, expansions):
            literals = extended
        else:
            clauses += [
                _contains_any_query(literals),
                None if expansions else _inner_query(opcode, operand),
            ]
            literals = expansions or {""}
    return _combine(and_, [*clauses, _contains_any_query(literals)])


def _inner_query(opcode, operand) -> Query | None:
    if opcode is syntax.SUBPATTERN or (opcode in _REPEATS and operand[0] > 0):
        return _sequence_query(operand[-1])
    if opcode is syntax.BRANCH:
        return _combine(or_, map(_sequence_query, operand[-1]))
    return None


def _concatenate(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes and suffixes and len(prefixes) * len(suffixes) <= _MAX_EXPANSIONS:
        return {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return None


def _union(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    merged = set()
    for expansions in alternatives:
        if not expansions or len(merged := merged | expansions) > _MAX_EXPANSIONS:
            return None
    return merged


def _expand_sequence(elements: Iterable[tuple]) -> set[str] | None:
    return reduce(
        _concatenate, (_expand_element(*element) for element in elements), {""}
    )


def _expand_element(opcode, operand) -> set[str] | None:
    """Return every string an element can match, lowercased, or None if too many or non-ASCII."""
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if chr(operand).isascii() else None
    if opcode is syntax.RANGE:
        return _union(
            _expand_element(syntax.LITERAL, code)
            for code in range(operand[0], operand[1] + 1)
        )
    if opcode is syntax.IN:
        return _union(_expand_element(*member) for member in operand)
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(operand[-1])
    if opcode is syntax.BRANCH:
        return _union(map(_expand_sequence, operand[-1]))
    if opcode in _REPEATS and operand[1] <= _MAX_EXPANSIONS:
        min_repeats, max_repeats, body = operand
        return _union(
            _expand_sequence(list(body) * n)
            for n in range(min_repeats, max_repeats + 1)
        )
    return None
