"""Referential integrity checks between silver tables, and reconciliation of silver and gold totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.dates import month_start
from tellerlake.functions.measures import to_money, coalesce_zero, total
from tellerlake.jobs import job
from tellerlake.operators.unions import union_all, union_labelled
from tellerlake.plans.bank import Bank, open_bank
from tellerlake.plans.feeds.accounts import with_numeric_id
from tellerlake.plans.gold.rollups import (
    MART_INPUTS,
    aggregate_account_activity,
    aggregate_by_transaction_group,
    summarize_accounts,
    summarize_branches,
    summarize_customers,
    transaction_totals,
)
from tellerlake.sources.scratch import materialize, materialize_all

# An accounting month closes at the start of this day of the following month.
CLOSING_DAY = 3

_MART_COLUMNS = {"amount": "total_transaction_amount", "balance": "total_balance"}


def find_missing_keys(
    child: DataFrame, parent: DataFrame, key: str, value: Column
) -> DataFrame:
    """Return each `key` in `child` that is missing from `parent`, with its row count and summed `value`."""
    child_keys = (
        child.dropna(subset=key)
        .groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            to_money(F.sum(value), 28).alias("value_affected"),
        )
    )
    parent_keys = parent.select(
        F.col(key).try_cast(child_keys.schema[key].dataType).alias(key)
    )
    return child_keys.join(parent_keys, key, "left_anti").selectExpr(
        f"string({key}) AS missing_key", "row_count", "value_affected"
    )


def find_orphans(bank: Bank) -> DataFrame:
    """Return the orphaned foreign keys in transactions, accounts and customers."""
    amount = F.col("amount")
    balance = F.col("balance")
    null_amount = to_money(F.lit(None), 18)
    orphans_by_relation = {
        "transaction_account": find_missing_keys(
            bank.transactions, bank.accounts, "account_id", amount
        ),
        "account_customer": find_missing_keys(
            bank.accounts, bank.customers, "customer_id", balance
        ),
        "account_branch": find_missing_keys(
            bank.accounts, bank.branches, "branch_code", balance
        ),
        "customer_branch": find_missing_keys(
            bank.customers, bank.branches, "branch_code", null_amount
        ),
    }
    return union_labelled("relation", orphans_by_relation)


def _reconcile_totals(
    mart: DataFrame, silver: DataFrame, fanout: Mapping[str, Column]
) -> DataFrame:
    """Compare mart and silver totals per measure. `fanout` is how many times the mart counts each silver row."""
    mart_measures = mart.select(
        *(F.col(_MART_COLUMNS[name]).alias(f"mart_{name}") for name in fanout)
    )
    totals = [
        F.struct(
            F.lit(name).alias("measure_name"),
            to_money(total(name), 38).alias("silver_total"),
            to_money(total(name, where=count == 0), 38).alias("dropped_total"),
            to_money(total(F.col(name) * (count - 1), where=count > 1), 38).alias(
                "repeated_total"
            ),
            to_money(total(f"mart_{name}"), 38).alias("mart_total"),
        )
        for name, count in fanout.items()
    ]
    return (
        union_all([silver, mart_measures])
        .agg(F.array(*totals).alias("measures"))
        .select(F.inline("measures"))
    )


def reconcile_marts(bank: Bank) -> DataFrame:
    """Build and reconcile the four marts, deriving the expected dropped and duplicated amounts from silver alone."""
    transactions, accounts, customers, branches = materialize_all(
        transactions=bank.transactions.select(*MART_INPUTS),
        accounts=bank.accounts,
        customers=bank.customer_versions,
        branches=bank.branch_versions,
    )
    activity = materialize(aggregate_account_activity(transactions), "activity")
    amounts = activity.selectExpr("account_id", "transaction_amount AS amount")
    account_measures = with_numeric_id(accounts).join(amounts, "account_id", "full")

    def aggregate_by_key(versions: DataFrame, key: str) -> DataFrame:
        totals = account_measures.groupBy(key).agg(
            F.sum("amount").alias("amount"), F.sum("balance").alias("balance")
        )
        return totals.join(
            versions.groupBy(key).agg(F.count("*").alias("versions")), key, "left"
        )

    by_branch = aggregate_by_key(branches, "branch_code")
    by_customer = aggregate_by_key(customers, "customer_id")
    version_fanout = dict.fromkeys(_MART_COLUMNS, coalesce_zero("versions"))
    left_join_fanout = F.coalesce("versions", F.lit(1))
    marts = {
        "transaction_summary": (
            transaction_totals(transactions),
            amounts,
            {"amount": F.lit(1)},
        ),
        "account_summary": (
            summarize_accounts(accounts, branches),
            by_branch,
            {"balance": left_join_fanout},
        ),
        "branch_summary": (
            summarize_branches(branches, accounts, activity),
            by_branch,
            version_fanout,
        ),
        "customer_360": (
            summarize_customers(customers, accounts, activity),
            by_customer,
            version_fanout,
        ),
    }
    return union_labelled(
        "mart", {name: _reconcile_totals(*args) for name, args in marts.items()}
    )


def find_restated_months(transactions: DataFrame, closing_day: int) -> DataFrame:
    """Return the transaction mart groups that received late-arriving rows after their month closed."""
    close_date = F.date_add(
        F.add_months(month_start("txn_timestamp"), 1), closing_day - 1
    )
    flagged = transactions.dropna(subset="txn_timestamp").withColumn(
        "is_late", F.to_date("ingest_datetime") >= close_date
    )
    is_late = F.col("is_late")
    return aggregate_by_transaction_group(
        flagged,
        F.count_if(~is_late).alias("closed_count"),
        total("amount", where=~is_late).alias("closed_amount"),
        F.count_if(is_late).alias("late_count"),
        total("amount", where=is_late).alias("late_amount"),
        F.max("ingest_datetime").alias("last_restated_at"),
    ).filter("late_count > 0")


@job
def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the account, customer and branch foreign keys that have no parent row in silver.

    `relation` names the child table and then the parent. `value_affected` sums the orphaned rows' amount or balance.
    """
    return find_orphans(open_bank(spark, data_dir))


@job
def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gold totals with silver, accounting for dropped orphans and join fan-out from dimension versions.

    In every row, `mart_total` must equal `silver_total` minus `dropped_total` plus `repeated_total`.
    """
    return reconcile_marts(open_bank(spark, data_dir))


@job
def transaction_summary_restatements(
    spark: SparkSession, data_dir: str, closing_day: int = CLOSING_DAY
) -> DataFrame:
    """Report which closed months of the transaction mart were restated by late-arriving rows, and by how much.

    A month closes at the start of `closing_day` in the next month. Closed and late measures sum to the mart's totals.
    """
    return find_restated_months(open_bank(spark, data_dir).transactions, closing_day)
