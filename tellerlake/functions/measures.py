"""Aggregates and ratios shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `where`. Return 0 when there are no values to sum."""
    value = F.col(value) if isinstance(value, str) else value
    return coalesce_zero(F.sum(value if where is None else F.when(where, value)))


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def to_money(value: Column, precision: int) -> Column:
    """Cast to a decimal with the given precision and scale 2, rounding half-up. Return null on overflow."""
    return value.try_cast(f"decimal({precision},2)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null when the denominator is 0."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_amount(total_amount: Column, count: Column) -> Column:
    """Compute the mean amount from a mergeable sum and count, rounded half-up to six places to match `avg`."""
    return F.round(F.try_divide(total_amount.cast("decimal(38,2)"), count), 6)
