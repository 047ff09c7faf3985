"""Change tracking for customer records, ignoring records resent without changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tellerlake.jobs import job
from tellerlake.operators.changes import field_changes
from tellerlake.operators.history import collapse_runs
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds import CUSTOMERS, Feed
from tellerlake.plans.feeds.customers import CUSTOMER_FIELDS
from tellerlake.plans.silver.flows import MergeFlow
from tellerlake.sources.location import Location
from tellerlake.sources.scratch import scratch
from tellerlake.sources.tables import KeyedTable


class TrackedHistoryFlow(MergeFlow):
    """Maintains a compact SCD Type 2 history that adds a version only when a tracked column changes.

    The keys in each batch are rebuilt from the full history. The compact history drops consecutive duplicates, so
    on its own it cannot handle a late-arriving value B that falls between two records with value A.
    """

    def __init__(self, feed: Feed, location: Location, tracked_cols: Sequence[str]):
        super().__init__(feed, location)
        self.tracked = tracked_cols
        self.compact = KeyedTable(location / "compact", [feed.key])

    def store(self, staged_df: DataFrame, commit: int) -> None:
        super().store(staged_df, commit)
        collapsed_df = collapse_runs(
            self.table.rows_of(staged_df), [self.feed.key], self.tracked
        )
        self.compact.upsert(
            commit,
            collapsed_df.withColumnRenamed("version_count", "delivery_count"),
            staged_df,
        )


@job
def customer_history_tracked(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Maintain a compact customer history, collapsing consecutive unchanged records into one version."""
    flow = TrackedHistoryFlow(
        CUSTOMERS, scratch(spark, "customer_history", table_path), CUSTOMER_FIELDS
    )
    return flow.run(open_bank(spark, data_dir).raw_stream(CUSTOMERS)).compact.read()


@job
def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level customer changes with the old value, new value, change time and source file."""
    versions_df = open_bank(spark, data_dir).customer_versions
    return field_changes(
        versions_df, ["customer_id"], "valid_from", CUSTOMER_FIELDS
    ).selectExpr(
        "customer_id",
        "valid_from AS changed_at",
        "column_name",
        "old_value",
        "new_value",
        "file_name",
    )
