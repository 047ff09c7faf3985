"""Cross-batch deduplication against a stored table.

Streaming `dropDuplicates` would hold a second copy of all keys in the state store, keep an arbitrary row when a
batch contains duplicate keys, and miss rows added by a backfill.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.joins import bloom_prefilter
from tellerlake.sources.tables import AppendTable


def unseen(
    df: DataFrame, history_table: AppendTable, commit: int | str, batch_keys: DataFrame
) -> DataFrame:
    """Return the rows of `df` whose key is not in any other commit of `history_table`.

    `df` must have one row per key, and `batch_keys` is the key column of its batch.

    `history_table` is partitioned and may hold years of numeric keys. The scan is pruned to the key column, the
    partitions the batch touches, and the row groups within the batch's key range for each partition. Scattered
    redeliveries stretch those ranges over all history, so existing keys also pass through a Bloom filter of the
    batch's keys before the join.
    """
    if not history_table.version():
        return df
    (key,) = batch_keys.columns
    partition_bounds = (
        batch_keys.dropna()
        .groupBy(F.expr(history_table.blocks))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    existing_df = history_table.before(
        commit, [partition for partition, *_ in partition_bounds]
    )
    if existing_df is None:
        return df
    ranges = _merge_ranges(
        (min_key, max_key) for _, min_key, max_key in partition_bounds
    )
    existing_keys = bloom_prefilter(
        existing_df.select(key).filter(_build_range_predicate(key, ranges)),
        F.col(key),
        batch_keys,
    )
    return df.join(existing_keys, key, "left_anti")


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _build_range_predicate(key: str, ranges: list[tuple[int, int]]) -> str:
    """Build a SQL predicate that binary-searches the ranges and can be pushed down to Parquet statistics."""
    if len(ranges) == 1:
        return "{} BETWEEN {} AND {}".format(key, *ranges[0])
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    pivot = upper[0][0]
    return f"({key} < {pivot} AND {_build_range_predicate(key, lower)} OR {key} >= {pivot} AND {_build_range_predicate(key, upper)})"
