"""Running totals, lags and medians that scale to groups of any size.

A window processes each group in a single task. Here rows are first range-partitioned by group and sort order into
blocks of similar size, so a large group spans many blocks. Windows run within each block, and only summaries are
exchanged between blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.operators.joins import join_null_safe
from tellerlake.sources.scratch import materialize

_BLOCK_COLUMN = "_block"


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Assign ascending block IDs. The result is materialized because Spark resamples range boundaries on each run."""
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        _BLOCK_COLUMN, F.spark_partition_id()
    )
    return materialize(partitioned, "blocks")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive cumulative sum (`running_<name>`) and a group total (`group_<name>`) for each measure.

    `order` must be unique within a group, and measures must not be null. Null keys form their own group.
    """
    blocks = _range_partition(df, keys, order)
    subtotals = blocks.groupBy(*keys, _BLOCK_COLUMN).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a block's first and last groups can span other blocks, so at most two rows per block are broadcast.
    cross_block_totals = subtotals.select(
        *keys,
        _BLOCK_COLUMN,
        F.count("*").over(group_window).alias("_block_count"),
        *(
            F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"_all_{name}") for name in measures),
    ).filter("_block_count > 1")

    block_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = []
    for name, measure in measures.items():
        running_total = F.sum(measure).over(running_window) + F.coalesce(
            f"_earlier_{name}", F.lit(0)
        )
        group_total = F.coalesce(f"_all_{name}", F.sum(measure).over(unbounded_window))
        sum_type = subtotals.schema[name].dataType
        sum_cols += [
            running_total.cast(sum_type).alias(f"running_{name}"),
            group_total.cast(sum_type).alias(f"group_{name}"),
        ]
    return join_null_safe(
        blocks, F.broadcast(cross_block_totals), [*keys, _BLOCK_COLUMN], "left"
    ).select(*df.columns, *sum_cols)


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `order` values, or null for the first row of a group."""
    blocks = _range_partition(df, keys, order)
    sort_key = F.struct(*order)
    # Carry the last row of each block over to the next block.
    boundary_rows = (
        blocks.groupBy(_BLOCK_COLUMN)
        .agg(F.max(F.struct(*keys, sort_key.alias("_handed_on"))).alias("last"))
        .select(
            "last.*",
            F.lead(_BLOCK_COLUMN)
            .over(Window.orderBy(_BLOCK_COLUMN))
            .alias(_BLOCK_COLUMN),
        )
    )
    previous = F.coalesce(
        F.lag(sort_key).over(Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*order)),
        "_handed_on",
    )
    joined = join_null_safe(
        blocks, F.broadcast(boundary_rows), [*keys, _BLOCK_COLUMN], "left"
    )
    return joined.select(*df.columns, previous.alias("previous"))


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Return one row per group and distinct value, with `tie_count`, `rows_before` in value order and `group_size`."""
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("tie_count"))
    ranked = running_totals(
        value_counts,
        keys,
        [F.desc(value_col) if descending else value_col],
        {"rows": F.col("tie_count")},
    )
    return ranked.selectExpr(
        *keys,
        value_col,
        "tie_count",
        "running_rows - tie_count AS rows_before",
        "group_rows AS group_size",
    )


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `group_size` and exact lower `median`, the value at position ceil(n/2) in ascending order."""
    is_median = (
        "(group_size + 1) DIV 2 BETWEEN rows_before + 1 AND rows_before + tie_count"
    )
    return (
        value_ranks(df, keys, value_col)
        .filter(is_median)
        .selectExpr(*keys, "group_size", f"{value_col} AS median")
    )
