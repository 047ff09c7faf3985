"""Point-in-time joins of transactions to the account, customer and branch dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tellerlake.jobs import job
from tellerlake.operators.skew import HotKeys
from tellerlake.operators.timelines import as_of_join, period_join
from tellerlake.operators.unions import union_all
from tellerlake.plans.bank import Bank, open_bank
from tellerlake.plans.feeds import ACCOUNTS
from tellerlake.plans.feeds.accounts import with_numeric_id
from tellerlake.session import run_in_parallel
from tellerlake.sources.scratch import materialize


def _estimate_owner_transaction_counts(
    account_txn_counts: DataFrame, raw_accounts: DataFrame
) -> DataFrame:
    """Return an upper bound on transactions per `customer_id`, including null, as any transaction may lack an owner."""
    ownership_history = with_numeric_id(ACCOUNTS.standardize(raw_accounts)).select(
        "account_id", "customer_id"
    )
    owner_txn_counts = account_txn_counts.join(
        ownership_history.distinct(), "account_id"
    )
    return (
        union_all([owner_txn_counts, account_txn_counts])
        .groupBy("customer_id")
        .sum("count")
    )


def join_dimensions_as_of(bank: Bank) -> DataFrame:
    """Join each transaction to the account, customer and branch records effective at its timestamp."""
    account_txn_counts = materialize(bank.account_traffic, "traffic")
    key_sizes = (
        account_txn_counts,
        _estimate_owner_transaction_counts(account_txn_counts, bank.raw(ACCOUNTS)),
    )
    hot_accounts, hot_owners = run_in_parallel(
        bank.spark, (partial(HotKeys.from_sizes, sizes) for sizes in key_sizes)
    )
    accounts = with_numeric_id(bank.per_load(ACCOUNTS)).selectExpr(
        "account_id",
        "ingest_datetime",
        "customer_id",
        "status AS account_status",
        "branch_code",
    )
    kyc_history = bank.customer_versions.select(
        "customer_id", "valid_from", "kyc_status"
    )

    transactions = bank.transactions.select(
        "txn_id", "account_id", "txn_timestamp", "amount"
    )
    transactions = as_of_join(
        transactions,
        "txn_timestamp",
        accounts,
        "ingest_datetime",
        "account_id",
        hot_accounts,
    )
    transactions = as_of_join(
        transactions,
        "txn_timestamp",
        kyc_history,
        "valid_from",
        "customer_id",
        hot_owners,
    )
    return period_join(
        transactions, "txn_timestamp", bank.branch_versions, "branch_code", "region"
    )


@job
def transactions_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with the owner, account status, KYC status and region as of its timestamp.

    Records take effect at ingestion time. If none was effective yet, the columns are null; later ones are never used.
    """
    return join_dimensions_as_of(open_bank(spark, data_dir))
