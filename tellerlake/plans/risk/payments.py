"""Transaction-level anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.dates import MICROS_PER_SECOND, micros_between
from tellerlake.functions.measures import safe_divide
from tellerlake.jobs import job
from tellerlake.operators.history import collapse_runs
from tellerlake.operators.ordered import lower_medians, with_previous
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.plans.bank import Bank, open_bank
from tellerlake.plans.feeds import ACCOUNTS
from tellerlake.plans.feeds.accounts import with_numeric_id
from tellerlake.plans.feeds.transactions import IS_OUTBOUND, IS_POSTED
from tellerlake.sources.scratch import materialize

DUPLICATE_PAYMENT_WINDOW_SECONDS = 300
# An outlier exceeds this multiple of its group's median. Groups below the minimum size are skipped.
OUTLIER_MULTIPLIER = 10
OUTLIER_MIN_GROUP_SIZE = 10


def find_duplicate_payments(transactions: DataFrame, within_seconds: int) -> DataFrame:
    """Pair consecutive debits with the same account, amount and channel that are at most `within_seconds` apart."""
    match_keys = ["account_id", "amount", "channel"]
    debits = transactions.filter(f"{IS_POSTED} AND {IS_OUTBOUND}").select(
        "txn_id", *match_keys, "txn_timestamp"
    )
    return (
        with_previous(debits, match_keys, ["txn_timestamp", "txn_id"])
        .withColumn(
            "gap_seconds",
            micros_between("previous.txn_timestamp", "txn_timestamp")
            / MICROS_PER_SECOND,
        )
        .filter(F.col("gap_seconds") <= within_seconds)
        .selectExpr(
            "txn_id",
            "previous.txn_id AS previous_txn_id",
            *match_keys,
            "txn_timestamp",
            "gap_seconds",
        )
    )


def find_amount_outliers(
    transactions: DataFrame, times: int, least_group: int
) -> DataFrame:
    """Return transactions above `times` the exact median per account and channel, in groups of `least_group`+ rows."""
    payments = materialize(
        transactions.select("txn_id", "account_id", "channel", "amount"), "payments"
    )
    medians = lower_medians(payments, ["account_id", "channel"], "amount").filter(
        F.col("group_size") >= least_group
    )
    hot_accounts = HotKeys.count(payments, "account_id")
    return (
        salted_join(
            payments, medians, "account_id", hot_accounts, "inner", also_on=["channel"]
        )
        .filter(F.col("amount") > F.col("median") * times)
        .select(
            *payments.columns,
            F.col("median").alias("median_amount"),
            "group_size",
            safe_divide("amount", "median").alias("times_median"),
        )
    )


def get_account_lifespans(bank: Bank) -> DataFrame:
    """Return each account's owner, opening date and, if closed, the ingestion time of its latest change to CLOSED."""
    closures = (
        collapse_runs(
            bank.per_load(ACCOUNTS), ["account_id"], ["status"], "ingest_datetime"
        )
        .filter("is_current AND status = 'CLOSED'")
        .selectExpr("account_id", "valid_from AS closed_at")
    )
    return bank.accounts.select("account_id", "customer_id", "opened_date").join(
        closures, "account_id", "left"
    )


def find_postings_outside_lifespan(
    transactions: DataFrame, lifespans: DataFrame, hot_accounts: HotKeys
) -> DataFrame:
    """Return posted transactions dated before their account opened or after it closed, with the reason."""
    postings = transactions.filter(IS_POSTED).select(
        "txn_id", "account_id", "txn_timestamp", "amount"
    )
    before_opening = F.expr("to_date(txn_timestamp) < opened_date")
    after_closing = F.expr("txn_timestamp > closed_at")
    return (
        salted_join(
            postings, with_numeric_id(lifespans), "account_id", hot_accounts, "inner"
        )
        .select(
            "txn_id",
            "account_id",
            "customer_id",
            "txn_timestamp",
            "amount",
            "opened_date",
            "closed_at",
        )
        .filter(before_opening | after_closing)
        .withColumn(
            "reason",
            F.when(before_opening, "before_opening").otherwise("after_closing"),
        )
    )


@job
def suspected_double_payments(
    spark: SparkSession,
    data_dir: str,
    within_seconds: int = DUPLICATE_PAYMENT_WINDOW_SECONDS,
) -> DataFrame:
    """Find suspected duplicate payments with different transaction IDs, which ID-based deduplication misses.

    A successful debit is flagged if it follows one with the same account, amount and channel within `within_seconds`.
    """
    return find_duplicate_payments(
        open_bank(spark, data_dir).transactions, within_seconds
    )


@job
def amount_outliers(
    spark: SparkSession,
    data_dir: str,
    times: int = OUTLIER_MULTIPLIER,
    least_group: int = OUTLIER_MIN_GROUP_SIZE,
) -> DataFrame:
    """Flag transactions far above the median amount for their account and channel.

    The baseline is the exact median because, unlike the mean, it is robust to a few extreme amounts.
    """
    return find_amount_outliers(
        open_bank(spark, data_dir).transactions, times, least_group
    )


@job
def postings_outside_account_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful transactions dated before their account was opened or after it was reported closed."""
    bank = open_bank(spark, data_dir)
    return find_postings_outside_lifespan(
        bank.transactions,
        get_account_lifespans(bank),
        HotKeys.from_sizes(bank.account_traffic),
    )
