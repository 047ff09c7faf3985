"""Convert a regular expression to a Boolean trigram query that every match satisfies (Cox, 2012).

Trigrams are lowercase and ASCII only. Unsupported regex constructs add no constraints, so a query may produce false
positives but never false negatives.
"""

from __future__ import annotations

import operator
import re
import warnings
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expanding a subpattern into more alternatives than this would cost more in lookups than it saves.
MAX_EXPANSIONS = 12

# Syntax that differs between Java's regex engine, used by Spark, and Python's, whose parser is used here.
_DIALECT_DEPENDENT = re.compile(r"\\[v0]|&&|\(\?[a-z]*x|\[(?:\\.|[^]\\])*\[")
_REPEATS = (
    regex_syntax.MAX_REPEAT,
    regex_syntax.MIN_REPEAT,
    regex_syntax.POSSESSIVE_REPEAT,
)
_ZERO_WIDTH = (regex_syntax.AT, regex_syntax.ASSERT, regex_syntax.ASSERT_NOT)


@dataclass(frozen=True)
class Query:
    """Trigrams and subqueries, combined with AND if `needs_all` is true and with OR otherwise."""

    needs_all: bool
    terms: tuple[Query | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def condition(self, has_trigram: Callable[[str], Column]) -> Column:
        conditions = (
            has_trigram(term) if isinstance(term, str) else term.condition(has_trigram)
            for term in self.terms
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            F.lit(self.needs_all),
        )


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build the query a text must satisfy to match `pattern`. Return `MATCH_ALL` if no trigram is required."""
    if _DIALECT_DEPENDENT.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _query_for_sequence(regex_syntax.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _query_for_strings(texts: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(texts)
    )


def _query_for_sequence(sequence: Iterable) -> Query:
    """Expand each run of nodes into at most `MAX_EXPANSIONS` literal strings, and require one string per run."""
    queries, run_expansions = [], {""}
    for opcode, value in sequence:
        node_expansions = _expand_node(opcode, value)
        if combined := _concat_expansions(run_expansions, node_expansions):
            run_expansions = combined
            continue
        queries.append(_query_for_strings(run_expansions))
        run_expansions = node_expansions or {""}
        if node_expansions:
            continue
        if opcode is regex_syntax.BRANCH:
            queries.append(_any_of(map(_query_for_sequence, value[1])))
        elif opcode is regex_syntax.SUBPATTERN or (opcode in _REPEATS and value[0] > 0):
            queries.append(_query_for_sequence(value[-1]))
    return _all_of([*queries, _query_for_strings(run_expansions)])


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    return (
        _limit_expansions({head + tail for head in heads for tail in tails})
        if heads and tails
        else None
    )


def _limit_expansions(expansions: set[str]) -> set[str] | None:
    return expansions if len(expansions) <= MAX_EXPANSIONS else None


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    return _limit_expansions(set().union(*alternatives)) if all(alternatives) else None


def _expand_sequence(sequence: Iterable) -> set[str] | None:
    return reduce(_concat_expansions, (_expand_node(*node) for node in sequence), {""})


def _expand_node(opcode, value) -> set[str] | None:
    """Return all strings a node can match, lowercased, or None if there are too many or the node is unsupported."""
    if opcode is regex_syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is regex_syntax.RANGE and value[1] - value[0] < MAX_EXPANSIONS:
        return _union_expansions(
            _expand_node(regex_syntax.LITERAL, code)
            for code in range(value[0], value[1] + 1)
        )
    if opcode is regex_syntax.IN:
        return _union_expansions(_expand_node(*member) for member in value)
    if opcode is regex_syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, value[1]))
    if opcode is regex_syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode in _REPEATS and value[1] <= MAX_EXPANSIONS:
        return _union_expansions(
            _expand_sequence([*value[2]] * count)
            for count in range(value[0], value[1] + 1)
        )
    return {""} if opcode in _ZERO_WIDTH else None
