"""Merging partial aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_up(
    parts: DataFrame, keys: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by key, taking the maximum of the `greatest` columns and summing the rest. Types are preserved."""
    measures = [
        F.expr(
            f"CAST({'max' if name in greatest else 'sum'}({name}) AS {data_type}) AS {name}"
        )
        for name, data_type in parts.dtypes
        if name not in keys
    ]
    return parts.groupBy(*keys).agg(*measures)
