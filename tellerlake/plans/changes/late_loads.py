"""Merge late-arriving loads into existing silver tables and report the outcome for each row.

Both jobs simulate late arrival by withholding the loads from even months and merging them afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.jobs import job
from tellerlake.operators.history import VALIDITY_COLUMNS
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds import ACCOUNTS, CUSTOMERS, Feed
from tellerlake.plans.periods import REPORT_DATE
from tellerlake.sources.scratch import scratch
from tellerlake.sources.tables import KeyedTable


def _merge(
    table: KeyedTable, late: DataFrame, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Merge staged rows into the table and return its snapshots before and after the merge."""
    before_df = table.read()
    table.merge(table.version(), late, feed.reduce)
    return before_df, table.read()


def merge_late_accounts(table: KeyedTable, late: DataFrame) -> DataFrame:
    """Upsert late-arriving rows and return every stored account with its `outcome` and `previous_balance`."""
    before_df, after_df = _merge(table, late, ACCOUNTS)
    existing_df = before_df.selectExpr(
        "account_id", "ingest_datetime AS stored_at", "balance AS previous_balance"
    )
    late_counts_df = late.groupBy("account_id").agg(F.count("*").alias("late_rows"))
    outcome = (
        F.when(F.isnull("late_rows"), "untouched")
        .when(F.isnull("stored_at"), "inserted")
        .when(F.col("ingest_datetime") > F.col("stored_at"), "updated")
        .otherwise("ignored")
    )
    joined_df = after_df.join(existing_df, "account_id", "left").join(
        late_counts_df, "account_id", "left"
    )
    return joined_df.select(
        *ACCOUNTS.schema,
        "ingest_datetime",
        outcome.alias("outcome"),
        "previous_balance",
    )


def merge_late_customers(table: KeyedTable, late: DataFrame) -> DataFrame:
    """Merge late-arriving rows into the SCD Type 2 history and return every version with its `outcome`."""
    before_df, after_df = _merge(table, late, CUSTOMERS)
    existing_df = before_df.selectExpr(
        "customer_id", "valid_from", "true AS was_stored", "valid_to AS stored_end"
    )
    outcome = (
        F.when(F.isnull("was_stored"), "inserted")
        .when(F.expr("valid_to IS DISTINCT FROM stored_end"), "shortened")
        .otherwise("unchanged")
    )
    value_cols = ["full_name", "kyc_status", "branch_code", "email", "phone_number"]
    joined_df = after_df.join(existing_df, ["customer_id", "valid_from"], "left")
    return joined_df.select(
        "customer_id", *value_cols, *VALIDITY_COLUMNS, outcome.alias("outcome")
    )


def _load_odd_months(
    feed: Feed, spark: SparkSession, data_dir: str
) -> tuple[KeyedTable, DataFrame]:
    """Build a silver table from the odd-month loads and return it with the staged even-month rows."""
    staged_df = feed.stage(open_bank(spark, data_dir).raw(feed), REPORT_DATE)
    is_late = F.month("ingest_datetime").isin(2, 4, 6, 8, 10, 12)
    table = KeyedTable(scratch(spark, feed.silver_name), [feed.key])
    table.merge(0, staged_df.filter(~is_late), feed.reduce)
    return table, staged_df.filter(is_late)


@job
def accounts_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving account loads without letting older records overwrite newer ones.

    `outcome` is "untouched" if the account has no late rows, "inserted" for a new account, "updated" if a late row
    replaced the existing one, and "ignored" if no late row was newer.
    """
    return merge_late_accounts(*_load_odd_months(ACCOUNTS, spark, data_dir))


@job
def customers_late_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving customer loads into the SCD Type 2 history, adjusting `valid_to` on preceding versions.

    `outcome` is "inserted" for a late version, "shortened" for an existing version that now ends earlier, and
    "unchanged" otherwise.
    """
    return merge_late_customers(*_load_odd_months(CUSTOMERS, spark, data_dir))
