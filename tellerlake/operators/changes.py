"""Row-level and field-level change data capture (CDC)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions.text import quoted


def to_change_rows(transitions: DataFrame) -> DataFrame:
    """Convert rows with `before` and `after` structs into CDC rows, preserving the other columns.

    `change_type` is insert when `before` is null and delete when `after` is null. Otherwise two rows are emitted:
    update_preimage and update_postimage.
    """
    passthrough_cols = [
        name for name in transitions.columns if name not in ("before", "after")
    ]
    images_expr = """stack(2,
        if(after IS NULL, 'delete', 'update_preimage'), before,
        if(before IS NULL, 'insert', 'update_postimage'), after) AS (change_type, image)"""
    return (
        transitions.selectExpr(*passthrough_cols, images_expr)
        .filter("image IS NOT NULL")
        .select(*passthrough_cols, "change_type", "image.*")
    )


def snapshot_diff(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the CDC rows between two snapshots, using null-safe comparison. Keys must be unique and non-null."""
    values = F.struct(*(name for name in after.columns if name not in keys))
    old_df = before.select(*keys, values.alias("before"))
    new_df = after.select(*keys, values.alias("after"))
    return to_change_rows(
        old_df.join(new_df, [*keys], "full").filter("before IS DISTINCT FROM after")
    )


def upsert_changes(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the CDC rows produced by upserting `updates` into an SCD type 1 table one at a time, in `order`.

    `updates` must have one row per key and value of the first `order` column, which becomes `commit_time`. Updates
    that are not newer than the target row are ignored.
    """
    combined = target.withColumn("_is_stored", F.lit(True)).unionByName(
        updates.withColumn("_is_stored", F.lit(False))
    )
    window = Window.partitionBy(*keys).orderBy(*order, "_is_stored")
    image = F.struct(*(quoted(name) for name in updates.columns if name not in keys))
    target_row_seen, target_row_exists = (
        F.max("_is_stored").over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    transitions = combined.select(
        *keys,
        F.col(order[0]).alias("commit_time"),
        F.lag(image).over(window).alias("before"),
        image.alias("after"),
        (~F.col("_is_stored") & (target_row_seen == target_row_exists)).alias(
            "_takes_effect"
        ),
    )
    return to_change_rows(transitions.filter("_takes_effect").drop("_takes_effect"))


def history_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the CDC rows between two states of an SCD type 2 table, as if each version were committed separately.

    A new version is inserted open-ended, with its `valid_from` as `commit_time`. When a version's `valid_to` is set or
    moved earlier, an update is emitted at that time. This includes versions superseded within the same load.
    """
    value_cols = [
        name for name in after.columns if name not in (*keys, "valid_to", "is_current")
    ]
    image = F.struct(*map(quoted, value_cols), "valid_to")
    existing = before.select(*keys, "valid_from", image.alias("stored"))
    versions = after.select(*keys, "valid_from", image.alias("present")).join(
        existing, [*keys, "valid_from"], "left"
    )
    null_valid_to = F.lit(None).cast(after.schema["valid_to"].dataType)
    preimage = F.coalesce(
        "stored", F.col("present").withField("valid_to", null_valid_to)
    )
    transitions_expr = """inline(array(
        if(stored IS NULL, struct(valid_from AS commit_time, stored AS before, former AS after), NULL),
        if(former = present, NULL,
            struct(coalesce(present.valid_to, valid_from) AS commit_time, former AS before, present AS after))
    ))"""
    return to_change_rows(
        versions.withColumn("former", preimage).selectExpr(*keys, transitions_expr)
    )


def field_changes(
    versions: DataFrame, keys: Sequence[str], sequence_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per column changed between consecutive versions, adding column_name, old_value and new_value."""
    previous = F.lag(F.struct(*columns)).over(
        Window.partitionBy(*keys).orderBy(sequence_col)
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_previous")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in columns
    ]
    return (
        versions.withColumn("_previous", previous)
        .filter("_previous IS NOT NULL")
        .select("*", F.inline(F.array(*comparisons)))
        .filter("old_value IS DISTINCT FROM new_value")
        .drop("_previous")
    )
