"""Gold data marts.

The base marts join every stored version of a branch or customer, so a record ingested twice is double-counted;
`mart_reconciliation` measures the overcount. The `_current` marts join only the current versions.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tellerlake.jobs import job
from tellerlake.plans.bank import Bank, open_bank
from tellerlake.plans.feeds import ACCOUNTS, BRANCHES, CUSTOMERS, TRANSACTIONS, Feed
from tellerlake.plans.gold.rollups import (
    HOLDING_COLUMNS,
    aggregate_owner_metrics,
    summarize_accounts,
    summarize_branches,
    summarize_customers,
    with_average_amount,
)
from tellerlake.plans.periods import REPORT_DATE, YEAR_START
from tellerlake.sources.scratch import store_result


def _build_branch_mart(bank: Bank, branches_df: DataFrame) -> DataFrame:
    return summarize_branches(branches_df, bank.accounts, bank.account_activity)


def _build_customer_mart(bank: Bank, customers_df: DataFrame) -> DataFrame:
    return summarize_customers(customers_df, bank.accounts, bank.account_activity)


MARTS: dict[str, Callable[[Bank], DataFrame]] = {
    "transaction_summary": lambda bank: with_average_amount(bank.transaction_totals),
    "account_summary": lambda bank: summarize_accounts(
        bank.accounts, bank.branch_versions
    ),
    "branch_summary": lambda bank: _build_branch_mart(bank, bank.branch_versions),
    "customer_360": lambda bank: _build_customer_mart(bank, bank.customer_versions),
}

CURRENT_MARTS: dict[str, Callable[[Bank], DataFrame]] = {
    "account_summary_current": lambda bank: summarize_accounts(
        bank.accounts, bank.branches
    ),
    "branch_summary_current": lambda bank: _build_branch_mart(bank, bank.branches),
    "customer_360_current": lambda bank: _build_customer_mart(bank, bank.customers),
}

_MART_FEEDS = {
    "transaction_summary": (TRANSACTIONS,),
    "account_summary": (ACCOUNTS, BRANCHES),
    "branch_summary": (BRANCHES, ACCOUNTS, TRANSACTIONS),
    "customer_360": (CUSTOMERS, ACCOUNTS, TRANSACTIONS),
}


def get_mart_feeds(name: str) -> tuple[Feed, ...]:
    """Return the feeds whose silver tables the mart depends on."""
    return _MART_FEEDS[name.removesuffix("_current")]


def build_mart(name: str, bank: Bank) -> DataFrame:
    return (MARTS | CURRENT_MARTS)[name](bank)


def _refresh_mart(name: str, bank: Bank, table_path: str | None) -> DataFrame:
    return store_result(build_mart(name, bank), name, table_path)


@job
def transaction_summary(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Refresh the mart of monthly transaction counts and amounts by type and channel category."""
    return _refresh_mart("transaction_summary", open_bank(spark, data_dir), table_path)


@job
def account_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    table_path: str | None = None,
) -> DataFrame:
    """Refresh the mart of accounts and balances by type, segment and region, across all branch versions."""
    return _refresh_mart(
        "account_summary", open_bank(spark, data_dir, as_of), table_path
    )


@job
def account_summary_current(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    table_path: str | None = None,
) -> DataFrame:
    """Refresh the account mart using each branch's current region, counting every account once."""
    return _refresh_mart(
        "account_summary_current", open_bank(spark, data_dir, as_of), table_path
    )


@job
def branch_summary(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Refresh the mart of accounts, customers, balances and volume per branch, across all branch versions."""
    return _refresh_mart(
        "branch_summary", open_bank(spark, data_dir), table_path
    ).orderBy("branch_code")


@job
def branch_summary_current(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Refresh the branch mart with one row per branch, using its current name and location."""
    return _refresh_mart(
        "branch_summary_current", open_bank(spark, data_dir), table_path
    ).orderBy("branch_code")


@job
def customer_360(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    table_path: str | None = None,
) -> DataFrame:
    """Refresh the mart of customer holdings and activity, with one row per customer version."""
    return _refresh_mart("customer_360", open_bank(spark, data_dir, as_of), table_path)


@job
def customer_360_current(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    table_path: str | None = None,
) -> DataFrame:
    """Refresh the customer mart with one row per customer, using the current version."""
    return _refresh_mart(
        "customer_360_current", open_bank(spark, data_dir, as_of), table_path
    )


@job
def customer_360_as_of(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Build a point-in-time customer mart from data ingested before `cutoff`, with ages as of the previous day."""
    snapshot = open_bank(spark, data_dir).known_before(
        cutoff, as_of=cutoff - timedelta(days=1)
    )
    return build_mart("customer_360_current", snapshot)


def _build_owner_metrics(bank: Bank) -> DataFrame:
    return aggregate_owner_metrics(bank.accounts, bank.account_activity)


@job
def customer_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate account counts and balances per owner, including owners missing from the customer mart."""
    return _build_owner_metrics(open_bank(spark, data_dir)).select(
        "customer_id", *HOLDING_COLUMNS
    )


@job
def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity for each owner with transactions, including owners missing from the customer mart."""
    return (
        _build_owner_metrics(open_bank(spark, data_dir))
        .filter("total_transactions > 0")
        .drop(*HOLDING_COLUMNS)
    )
