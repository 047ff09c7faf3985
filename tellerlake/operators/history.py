"""History tables (SCD type 2): versioned records with half-open validity intervals.

Rows are deduplicated per key and sequence value before windowing by key. With load time as the sequence, window size
is bounded by the number of loads, regardless of how many rows a key has in each load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.operators.winners import last_per_key

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


def with_validity(
    versions: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Add validity columns. Each version is valid from its sequence value until the key's next version."""
    next_sequence = f"lead({sequence_col}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {sequence_col})"
    validity_exprs = {
        "valid_from": sequence_col,
        "valid_to": next_sequence,
        "is_current": f"{next_sequence} IS NULL",
    }
    return versions.withColumns(
        {name: F.expr(expr) for name, expr in validity_exprs.items()}
    )


def version_history(
    changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Build one version per key and sequence value. `order` lists the sequence column, then its tiebreakers.

    Validity depends only on the sequence, so passing the union of an existing history and late-arriving changes
    merges them in the correct order.
    """
    sequence_col = order[0]
    return with_validity(
        last_per_key(changes.drop(*VALIDITY_COLUMNS), [*keys, sequence_col], order),
        keys,
        sequence_col,
    )


def collapse_runs(
    versions: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    sequence_col: str = "valid_from",
) -> DataFrame:
    """Merge consecutive versions with equal `tracked_cols` into one row with validity columns and `version_count`."""
    window = Window.partitionBy(*keys).orderBy(sequence_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = F.struct(*tracked_cols)
    run_starts = versions.select(
        *keys,
        *tracked_cols,
        sequence_col,
        F.row_number().over(window).alias("_place"),
        F.count("*").over(unbounded_window).alias("_last_place"),
        tracked_values.eqNullSafe(F.lag(tracked_values).over(window)).alias("_repeats"),
    ).filter("NOT _repeats")
    next_start = F.coalesce(F.lead("_place").over(window), F.col("_last_place") + 1)
    runs = with_validity(
        run_starts.withColumn("version_count", next_start - F.col("_place")),
        keys,
        sequence_col,
    )
    return runs.select(*keys, *tracked_cols, *VALIDITY_COLUMNS, "version_count")
