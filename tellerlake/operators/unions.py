"""DataFrame union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls and skipping None entries."""
    non_null_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        non_null_dfs,
    )


def union_labelled(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each one's label."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
