"""Derive labels and flags from lookup tables. The first match wins, and nulls get the `otherwise` label."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARISONS = {"<": operator.lt, "<=": operator.le}


def _build_case_when(cases: Iterable[tuple[Column, str]], otherwise: str) -> Column:
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first)).otherwise(
        otherwise
    )


def label_by_range(
    value: Column,
    upper_bounds: Mapping[str, tuple[str, int]],
    otherwise: str,
    null_label: str | None = None,
) -> Column:
    """Bucket a number by ascending upper bounds, such as `{"Low": ("<=", 100), "High": ("<", 500)}`."""
    cases = [
        (_COMPARISONS[op](value, bound), label)
        for label, (op, bound) in upper_bounds.items()
    ]
    if null_label is not None:
        cases.append((value.isNull(), null_label))
    return _build_case_when(cases, otherwise)


def label_by_membership(
    value: Column, values_by_label: Mapping[str, Iterable], otherwise: str
) -> Column:
    """Return the first label whose values include `value`."""
    return _build_case_when(
        ((value.isin(*values), label) for label, values in values_by_label.items()),
        otherwise,
    )


def label_by_keyword(
    text: Column, keywords_by_label: Mapping[str, Sequence[str]], otherwise: str
) -> Column:
    """Return the first label with a keyword that occurs in the text. Matching is case-sensitive."""
    cases = (
        (text.contains(keyword), label)
        for label, keywords in keywords_by_label.items()
        for keyword in keywords
    )
    return _build_case_when(cases, otherwise)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
