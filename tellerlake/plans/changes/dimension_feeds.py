"""Change feeds for the silver dimensions. Each load counts as one commit, regardless of how loads are batched."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellerlake.jobs import job
from tellerlake.operators.changes import snapshot_diff
from tellerlake.operators.records import LINEAGE_COLUMNS
from tellerlake.plans.bank import Bank, StoredBank, open_bank
from tellerlake.plans.feeds import ACCOUNTS, BRANCHES, CUSTOMERS, Feed
from tellerlake.plans.feeds.accounts import IS_OPEN
from tellerlake.plans.layout import silver_folder
from tellerlake.plans.periods import YEAR_START
from tellerlake.plans.silver.flows import ChangeFeedFlow
from tellerlake.sources.scratch import scratch


def _changes(feed: Feed, bank: Bank, table_path: str | None) -> DataFrame:
    """Read a lake's stored change feed. With only bronze tables or a `table_path`, build it by streaming to silver."""
    if isinstance(bank, StoredBank) and not table_path:
        return ChangeFeedFlow(feed, silver_folder(bank.folder, feed)).changes.read()
    flow = ChangeFeedFlow(feed, scratch(bank.spark, f"{feed.name}_changes", table_path))
    return flow.run(bank.raw_loads(feed, flow.location)).changes.read()


@job
def account_change_feed(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Publish inserts and updates to the silver accounts table, with pre- and post-images."""
    changes_df = _changes(ACCOUNTS, open_bank(spark, data_dir), table_path)
    key_col, *value_cols = ACCOUNTS.schema
    return changes_df.select(
        key_col, "commit_time", "change_type", *value_cols, *LINEAGE_COLUMNS
    )


@job
def customer_change_feed(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Publish change events for versions opened or closed in the customer SCD Type 2 history."""
    changes_df = _changes(CUSTOMERS, open_bank(spark, data_dir), table_path)
    value_cols = [
        "full_name",
        "pan_number",
        "kyc_status",
        "branch_code",
        "email",
        "phone_number",
    ]
    return changes_df.select(
        "customer_id",
        "commit_time",
        "change_type",
        *value_cols,
        "valid_from",
        "valid_to",
    )


@job
def branch_change_feed(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Publish change events for versions opened or closed in the branch SCD Type 2 history."""
    return _changes(BRANCHES, open_bank(spark, data_dir), table_path).drop(
        *LINEAGE_COLUMNS, "process_datetime", "is_current"
    )


@job
def account_snapshot_diff(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Return the inserts, updates and deletes between the snapshot of open accounts at `cutoff` and the current one.

    Accounts closed since the cutoff appear as deletes. Accounts resent without changes produce no rows.
    """
    bank = open_bank(spark, data_dir)
    cutoff_df, current_df = (
        state.accounts.filter(IS_OPEN).select(*ACCOUNTS.schema)
        for state in (bank.known_before(cutoff), bank)
    )
    return snapshot_diff(cutoff_df, current_df, [ACCOUNTS.key])
