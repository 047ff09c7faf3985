"""Approximate reports built on sketches whose size is bounded regardless of data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.dates import month_start
from tellerlake.jobs import job
from tellerlake.plans.bank import Bank, open_bank
from tellerlake.plans.feeds import TRANSACTIONS
from tellerlake.plans.feeds.accounts import with_numeric_id
from tellerlake.plans.feeds.transactions import IS_POSTED
from tellerlake.sources.scratch import store_result

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


def customer_sketches(bank: Bank) -> DataFrame:
    """Compute the posted transaction count and a mergeable HLL sketch of customer IDs per month and region."""
    per_account = bank.transactions.filter(IS_POSTED).groupBy(
        "account_id", month_start("txn_timestamp").alias("month")
    )
    accounts = with_numeric_id(bank.accounts).join(
        bank.branches.select("branch_code", "region"), "branch_code", "left"
    )
    return (
        per_account.count()
        .join(accounts.fillna("UNKNOWN", subset="region"), "account_id")
        .groupBy("month", "region")
        .agg(
            F.sum("count").alias("transaction_count"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
        .select(
            F.date_format("month", "yyyy-MM").alias("period_name"),
            "region",
            "transaction_count",
            "customers",
        )
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by month and region, with subtotals and grand total labeled ALL."""
    return (
        sketches.cube("period_name", "region")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
        .fillna("ALL")
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate `QUANTILES` of amounts per month and channel category."""
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return transactions.groupBy(
        month_start("txn_timestamp").alias("month_start"), "channel_category"
    ).agg(
        F.count("*").alias("transaction_count"),
        F.min("amount").alias("min_amount"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("amount").alias("max_amount"),
    )


def find_heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return keys that make up at least `share` of the rows with a non-null key, with their counts and the total.

    A frequent-items sketch yields at most 2 / `share` candidates with no false negatives. A second pass counts the
    candidates and groups all other keys into one bucket, so neither pass shuffles the full key set.
    """
    keys_df = df.select(key).dropna()
    candidates = keys_df.freqItems([key], share / 2).first()[0]
    counts = keys_df.groupBy(
        F.when(F.col(key).isin(candidates), F.col(key)).alias(key)
    ).count()
    return (
        counts.select(key, F.col("count").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .filter(F.isnotnull(key) & F.expr(f"estimated_rows >= {share:f} * total_rows"))
    )


@job
def approx_active_customers(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Estimate distinct transacting customers by month and region, with totals, from stored sketches."""
    sketches = store_result(
        customer_sketches(open_bank(spark, data_dir)), "customer_sketches", table_path
    )
    return estimate_customers(sketches)


@job
def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per month and channel category to validate the fixed amount segments."""
    return amount_quantiles(open_bank(spark, data_dir).transactions)


@job
def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter accounts in the raw transaction feed.

    An account qualifies if it has at least the given `share` of all ingested rows, including invalid ones.
    """
    return find_heavy_hitters(
        open_bank(spark, data_dir).raw(TRANSACTIONS), "account_id", share
    )
