"""Exact column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.measures import coalesce_zero, total
from tellerlake.functions.text import is_blank


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null, blank and distinct counts, maximum length and most frequent value.

    Values are cast to strings. The table is scanned once, and value counts are pre-aggregated before the shuffle.
    """
    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    value_counts = (
        string_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Placeholder rows keep every column in the result when the table is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )

    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("negated_count"), value))
    )
    # Including collect_set makes Spark use hash aggregation for min(struct). Without it, Spark sorts all values.
    max_length = F.array_max(F.collect_set(F.length(value)))
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(count).alias("row_count"),
            total(count, where=value.isNull()).alias("null_count"),
            total(count, where=is_blank(value)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            max_length.alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce_zero(-most_frequent["negated_count"]).alias("top_count"),
        )
    )
