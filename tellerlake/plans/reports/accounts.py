"""Account activity reports: statements, rolling outflow, dormancy and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.dates import date_or_today, month_start
from tellerlake.functions.measures import to_money, coalesce_zero, safe_divide
from tellerlake.jobs import job
from tellerlake.operators.ordered import running_totals
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds.accounts import with_numeric_id
from tellerlake.plans.feeds.transactions import HAS_DIRECTION, IS_OUTBOUND, IS_POSTED
from tellerlake.plans.periods import REPORT_DATE

DORMANT_AFTER_DAYS = 180


def build_statements(transactions_df: DataFrame) -> DataFrame:
    """Return each posting with its entry number and running net amount, computed per account in event-time order."""
    signed_amount = F.when(F.expr(IS_OUTBOUND), -F.col("amount")).otherwise(
        F.col("amount")
    )
    postings_df = transactions_df.filter(f"{IS_POSTED} AND {HAS_DIRECTION}").select(
        "txn_id", "account_id", "txn_timestamp", signed_amount.alias("signed_amount")
    )
    measures = {"entries": F.lit(1), "net": F.col("signed_amount")}
    return running_totals(
        postings_df, ["account_id"], ["txn_timestamp", "txn_id"], measures
    ).selectExpr(
        "txn_id",
        "account_id",
        "txn_timestamp",
        "running_entries AS entry_no",
        "signed_amount",
        "running_net",
    )


def compute_rolling_outflow(transactions_df: DataFrame, days: int) -> DataFrame:
    """Compute daily outflow and the sum, count and maximum of debits over a trailing window of `days` days.

    Returns one row per account and day with at least one debit.
    """
    daily_df = (
        transactions_df.filter(f"{IS_POSTED} AND {IS_OUTBOUND}")
        .groupBy("account_id", F.to_date("txn_timestamp").alias("txn_date"))
        .agg(
            F.sum("amount").alias("day_outflow"),
            F.count("*").alias("debits"),
            F.max("amount").alias("largest"),
        )
    )
    # Pre-aggregation limits the window to one row per calendar day, regardless of transaction volume.
    rolling_window = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_df.select(
        "account_id",
        "txn_date",
        "day_outflow",
        F.sum("day_outflow").over(rolling_window).alias(f"outflow_{days}d"),
        F.sum("debits").over(rolling_window).alias(f"debit_count_{days}d"),
        F.max("largest").over(rolling_window).alias(f"largest_debit_{days}d"),
    )


def compute_account_dormancy(
    accounts_df: DataFrame, transactions_df: DataFrame, as_of: date | None
) -> DataFrame:
    """Return each account's transaction totals and days since its last posting, or since opening if it has none."""
    as_of_date = date_or_today(as_of)
    is_posted_to_date = F.expr(IS_POSTED) & (F.to_date("txn_timestamp") <= as_of_date)
    usage_df = transactions_df.groupBy(F.col("account_id").alias("account_no")).agg(
        F.count("*").alias("transactions"),
        F.sum("amount").alias("amount"),
        F.max(F.when(is_posted_to_date, F.col("txn_timestamp"))).alias(
            "last_success_at"
        ),
    )
    idle_days = F.datediff(
        as_of_date, F.coalesce(F.to_date("last_success_at"), "opened_date")
    )
    is_dormancy_candidate = (F.col("status") == "ACTIVE") & (
        coalesce_zero(idle_days) > DORMANT_AFTER_DAYS
    )
    return accounts_df.join(
        usage_df, F.expr("try_cast(account_id AS BIGINT) = account_no"), "left"
    ).select(
        "account_id",
        "customer_id",
        "status",
        "balance",
        coalesce_zero("transactions").alias("transaction_count"),
        to_money(coalesce_zero("amount"), 20).alias("total_transaction_amount"),
        "last_success_at",
        idle_days.alias("idle_days"),
        is_dormancy_candidate.alias("is_dormancy_candidate"),
    )


def compute_cohort_retention(
    accounts_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Compute the monthly count and share of accounts with a posted transaction for each opening-month cohort."""
    cohorts_df = with_numeric_id(accounts_df).select(
        "account_id", month_start("opened_date").alias("cohort_month")
    )
    cohort_sizes_df = cohorts_df.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months_df = (
        transactions_df.filter(IS_POSTED)
        .select("account_id", month_start("txn_timestamp").alias("month"))
        .distinct()
    )
    active_counts_df = (
        active_months_df.join(cohorts_df, "account_id")
        .filter("month >= cohort_month")
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month")
            .cast("int")
            .alias("months_since_opening"),
        )
        .agg(F.count("*").alias("accounts_in_use"))
    )
    return active_counts_df.join(cohort_sizes_df, "cohort_month").select(
        "cohort_month",
        "months_since_opening",
        "cohort_size",
        "accounts_in_use",
        safe_divide("accounts_in_use", "cohort_size").alias("retention_rate"),
    )


@job
def account_running_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a statement for each account: its postings in order, with a running net amount."""
    return build_statements(open_bank(spark, data_dir).transactions)


@job
def account_rolling_outflow(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Track each account's spending over a rolling window, for limit checks and monitoring."""
    return compute_rolling_outflow(open_bank(spark, data_dir).transactions, days)


@job
def account_activity(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report transaction totals and idle days for each account, and flag dormancy candidates.

    A dormancy candidate has status ACTIVE but no posted transactions for more than 180 days.
    """
    bank = open_bank(spark, data_dir)
    return compute_account_dormancy(bank.accounts, bank.transactions, as_of)


@job
def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly account retention rates by opening-month cohort."""
    bank = open_bank(spark, data_dir)
    return compute_cohort_retention(bank.accounts, bank.transactions)
