"""Point-in-time joins against versioned records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.operators.history import collapse_runs
from tellerlake.operators.joins import join_on
from tellerlake.operators.skew import SALT_COLUMN, HotKeys


def as_of_join(
    df: DataFrame,
    time_col: str,
    versions: DataFrame,
    valid_from_col: str,
    key: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add the value columns of the key's latest version whose `valid_from_col` is at or before the row's `time_col`.

    The added columns are null if no version matches or the row's time is null. Rows and versions are unioned into one
    sorted timeline and forward-filled, which avoids comparing every row with every version.
    """
    value_cols = [
        name for name in versions.columns if name not in (key, valid_from_col)
    ]
    replicated_versions = hot_keys.replicate(
        versions.select(
            key,
            F.col(valid_from_col).alias(time_col),
            F.struct(*value_cols).alias("_version"),
        ),
        key,
    )
    timeline = hot_keys.scatter(df, key).unionByName(
        replicated_versions, allowMissingColumns=True
    )
    versions_first_window = Window.partitionBy(key, SALT_COLUMN).orderBy(
        time_col, F.isnull("_version")
    )
    effective_version = F.last("_version", ignorenulls=True).over(
        versions_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("_in_force", effective_version)
        .filter("_version IS NULL")
        .select(*df.columns, "_in_force.*")
    )


def period_join(
    df: DataFrame, time_col: str, history: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Look up `value_col` in a history table as of each row's `time_col`, or null if no version matches.

    This range join compares each row with every change to its key's value. It suits small, slowly changing tables,
    which Spark broadcasts to avoid shuffling `df`.
    """
    validity_condition = (
        f"{time_col} >= valid_from AND (is_current OR {time_col} < valid_to)"
    )
    joined = join_on(
        df,
        collapse_runs(history, [key], [value_col]),
        [key],
        [],
        "left",
        validity_condition,
    )
    return joined.select(*df.columns, value_col)
