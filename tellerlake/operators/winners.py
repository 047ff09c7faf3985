"""Deduplication and top-N selection per key.

Spark optimizes a filter on `row_number` into a window group limit, applied before the shuffle. Each task therefore
shuffles only a few rows per key, even for hot keys. `order` is a list of SQL sort expressions, such as `amount DESC`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`."""
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}) AS {rank_col}"
    return rows.selectExpr("*", row_number_expr).filter(f"{rank_col} <= {n}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ascending `order`, with nulls sorted first."""
    return top_n_per_key(rows, keys, order, 1, "_place").drop("_place")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key (SCD type 1) in ascending `order`, with nulls sorted first."""
    return first_per_key(rows, keys, [f"{name} DESC" for name in order])
