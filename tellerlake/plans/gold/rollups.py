"""Aggregations used to build the gold marts.

Transactions are always pre-aggregated to one row per account before joining to a dimension. This avoids join skew
from high-volume accounts and keeps balances from being duplicated per transaction. Amounts are summed across all
statuses and both directions, and balances across all currencies. Any status other than SUCCESS counts as failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.measures import mean_amount, to_money, coalesce_zero, total
from tellerlake.plans.feeds.accounts import with_numeric_id

TRANSACTION_GROUP_KEYS = (
    "transaction_year",
    "transaction_month",
    "transaction_type",
    "channel_category",
)
CUSTOMER_COLUMNS = ("customer_id", "full_name", "customer_age", "kyc_status")
HOLDING_COLUMNS = ("account_count", "total_balance", "active_account_count")
# Silver input columns for `transaction_totals` and `aggregate_account_activity`, and their union.
TOTALS_INPUTS = (
    "transaction_year",
    "transaction_month",
    "txn_type",
    "channel_category",
    "is_successfull",
    "amount",
)
ACTIVITY_INPUTS = ("account_id", "is_successfull", "amount", "txn_timestamp")
MART_INPUTS = tuple(sorted({*TOTALS_INPUTS, *ACTIVITY_INPUTS}))


def aggregate_by_transaction_group(
    transactions_df: DataFrame, *measures: Column
) -> DataFrame:
    return (
        transactions_df.withColumnRenamed("txn_type", "transaction_type")
        .groupBy(*TRANSACTION_GROUP_KEYS)
        .agg(*measures)
    )


def with_average_amount(totals_df: DataFrame) -> DataFrame:
    """Add the average amount to the output of `transaction_totals` to produce the transaction mart."""
    average = mean_amount(F.col("total_transaction_amount"), F.col("transaction_count"))
    return totals_df.withColumn(
        "average_transaction_amount", average.cast("decimal(14,6)")
    )


def transaction_totals(
    transactions_df: DataFrame, *extra_measures: Column
) -> DataFrame:
    """Aggregate counts, outcomes and amounts by month, type and channel category. All are additive across batches."""
    return aggregate_by_transaction_group(
        transactions_df,
        F.count("*").alias("transaction_count"),
        F.sum("is_successfull").alias("successful_transaction_count"),
        F.sum(1 - F.col("is_successfull")).alias("failed_transactions_count"),
        F.sum("amount").alias("total_transaction_amount"),
        *extra_measures,
    )


def aggregate_account_activity(transactions_df: DataFrame) -> DataFrame:
    """Aggregate transactions by `account_id`, including IDs missing from the accounts table."""
    return transactions_df.groupBy("account_id").agg(
        F.count("*").alias("transaction_count"),
        F.sum("is_successfull").alias("success_count"),
        F.sum("amount").alias("transaction_amount"),
        F.max("txn_timestamp").alias("last_transaction_at"),
    )


def with_activity(accounts_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Left join accounts to their activity on the numeric `account_id`. Accounts without transactions get nulls."""
    return with_numeric_id(accounts_df).join(activity_df, "account_id", "left")


def _count_versions(branches_df: DataFrame, *columns: str) -> DataFrame:
    """Count versions by branch code and `columns`. Using the count as a weight avoids join fan-out on accounts."""
    return branches_df.groupBy("branch_code", *columns).agg(
        F.count("*").alias("versions")
    )


def summarize_accounts(accounts_df: DataFrame, branches_df: DataFrame) -> DataFrame:
    """Aggregate accounts and balances by account type, category, balance segment and region.

    Except in the distinct account and customer counts, each account is weighted by its number of matching rows in
    `branches_df`.
    """
    joined_df = accounts_df.join(
        _count_versions(branches_df, "region"), "branch_code", "left"
    )
    weight = F.coalesce("versions", F.lit(1))
    total_balance = F.sum(F.col("balance") * weight)
    age = F.col("account_age_years")
    mean_age = F.try_divide(
        F.sum(age * weight).cast("decimal(20,0)"), total(weight, where=age.isNotNull())
    )
    return joined_df.groupBy(
        "account_type", "account_category", "balance_segment", "region"
    ).agg(
        F.count("*").alias("account_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        to_money(total_balance, 18).alias("total_balance"),
        to_money(mean_amount(total_balance, F.sum(weight)), 18).alias(
            "average_balance"
        ),
        F.sum(F.col("is_active") * weight).alias("active_account_count"),
        mean_age.cast("decimal(18,2)").alias("average_account_age"),
    )


def summarize_branches(
    branches_df: DataFrame, accounts_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Aggregate accounts, customers, balances and transactions by branch code, name, city and region.

    Except for the distinct account and customer counts, metrics are multiplied by the group's row count in
    `branches_df`. A branch without accounts has a null balance and zero for all other metrics.
    """
    metrics_df = (
        with_activity(accounts_df, activity_df)
        .groupBy("branch_code")
        .agg(
            F.count("*").alias("accounts"),
            F.count_distinct("customer_id").alias("customers"),
            *(
                F.sum(name).alias(name)
                for name in (
                    "is_active",
                    "balance",
                    "transaction_amount",
                    "transaction_count",
                )
            ),
        )
    )
    version_counts_df = _count_versions(branches_df, "branch_name", "city", "region")
    version_count = F.col("versions")
    return version_counts_df.join(metrics_df, "branch_code", "left").select(
        *version_counts_df.drop("versions").columns,
        coalesce_zero("accounts").alias("account_count"),
        (coalesce_zero("is_active") * version_count).alias("active_account_count"),
        coalesce_zero("customers").alias("customer_count"),
        to_money(F.col("balance") * version_count, 28).alias("total_balance"),
        to_money(coalesce_zero("transaction_amount") * version_count, 30).alias(
            "total_transaction_amount"
        ),
        (coalesce_zero("transaction_count") * version_count).alias("transaction_count"),
    )


def aggregate_owner_metrics(
    accounts_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Aggregate account holdings and activity by `customer_id`, including IDs missing from the customers table."""
    return (
        with_activity(accounts_df, activity_df)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("account_count"),
            F.sum("balance").alias("total_balance"),
            F.sum("is_active").alias("active_account_count"),
            total("transaction_count").alias("total_transactions"),
            total("success_count").alias("successful_transactions"),
            total(F.expr("transaction_count - success_count")).alias(
                "failed_transactions"
            ),
            to_money(total("transaction_amount"), 20).alias("total_transaction_amount"),
            F.max("last_transaction_at").alias("last_transaction_date"),
        )
    )


def summarize_customers(
    customers_df: DataFrame, accounts_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Enrich each row of `customers_df` with the holdings and activity of the accounts the customer currently owns."""
    metrics_df = aggregate_owner_metrics(accounts_df, activity_df)
    additive_cols = metrics_df.drop("customer_id", "last_transaction_date").columns
    return customers_df.join(metrics_df, "customer_id", "left").selectExpr(
        *CUSTOMER_COLUMNS,
        *(f"coalesce({name}, 0) AS {name}" for name in additive_cols),
        "last_transaction_date",
    )
