"""Branch and geography reports. All results use each branch's current name and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.dates import month_start
from tellerlake.functions.measures import to_money, safe_divide, total
from tellerlake.jobs import job
from tellerlake.operators.totals import add_up
from tellerlake.operators.unions import union_all
from tellerlake.operators.winners import top_n_per_key
from tellerlake.plans.bank import Bank, open_bank
from tellerlake.plans.feeds.accounts import with_numeric_id
from tellerlake.plans.feeds.transactions import IS_POSTED
from tellerlake.plans.gold.rollups import with_activity

_GEOGRAPHY_COLUMNS = ("region", "state", "city")


def rank_branches(bank: Bank) -> DataFrame:
    """Compute successful transaction volume per branch and month, with its rank and share within the region."""
    per_account = (
        bank.transactions.filter(IS_POSTED)
        .groupBy("account_id", month_start("txn_timestamp").alias("month_start"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
        )
    )
    branch_map = with_numeric_id(bank.accounts).select("account_id", "branch_code")
    per_branch = add_up(
        per_account.join(branch_map, "account_id").drop("account_id"),
        ["month_start", "branch_code"],
    )
    region_window = Window.partitionBy("month_start", "region")
    return per_branch.join(bank.branches, "branch_code").select(
        "month_start",
        "branch_code",
        "region",
        "branch_type",
        "transaction_count",
        "total_amount",
        F.rank()
        .over(region_window.orderBy(F.desc("total_amount")))
        .alias("region_rank"),
        safe_divide("total_amount", F.sum("total_amount").over(region_window)).alias(
            "region_share"
        ),
    )


def rollup_by_geography(bank: Bank) -> DataFrame:
    """Roll up branches, accounts, distinct customers, balances and transactions by city, state, region and bank."""
    locations = bank.branches.select("branch_code", *_GEOGRAPHY_COLUMNS)
    accounts = with_activity(bank.accounts, bank.account_activity).join(
        locations, "branch_code"
    )
    level = F.get(
        F.lit(["city", "state", "region", "bank"]), F.bit_count(F.grouping_id())
    )
    totals = (
        union_all([accounts, locations.withColumn("branches", F.lit(1))])
        .rollup(*_GEOGRAPHY_COLUMNS)
        .agg(
            level.alias("geo_level"),
            F.count("branches").alias("branch_count"),
            F.count("customer_id").alias("account_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            to_money(total("balance"), 28).alias("total_balance"),
            total("transaction_count").alias("transaction_count"),
            to_money(total("transaction_amount"), 30).alias("total_transaction_amount"),
        )
    )
    # A rollup over empty input has no grand total, so union in a row of zeros to guarantee one.
    zero_exprs = [
        f"0 AS {name}" for name in totals.drop("geo_level", *_GEOGRAPHY_COLUMNS).columns
    ]
    default_total = bank.spark.range(1).selectExpr("'bank' AS geo_level", *zero_exprs)
    return add_up(
        union_all([totals, default_total]), ["geo_level", *_GEOGRAPHY_COLUMNS]
    )


def get_top_customers(bank: Bank, count: int) -> DataFrame:
    """Return the top `count` customers by balance for each known branch, with their share of the branch total."""
    customer_totals = bank.accounts.groupBy("branch_code", "customer_id").agg(
        F.count("*").alias("account_count"), F.sum("balance").alias("total_balance")
    )
    branch_totals = (
        bank.accounts.groupBy("branch_code")
        .agg(F.sum("balance").alias("branch_balance"))
        .join(bank.branches.select("branch_code"), "branch_code")
    )
    return (
        top_n_per_key(
            customer_totals,
            ["branch_code"],
            ["total_balance DESC", "customer_id"],
            count,
            "branch_rank",
        )
        .join(branch_totals, "branch_code")
        .join(bank.customers.select("customer_id", "full_name"), "customer_id", "left")
        .select(
            "branch_code",
            "branch_rank",
            "customer_id",
            "full_name",
            "account_count",
            "total_balance",
            safe_divide("total_balance", "branch_balance").alias("branch_share"),
        )
    )


@job
def branch_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches within their region each month by successful transaction volume."""
    return rank_branches(open_bank(spark, data_dir))


@job
def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the bank's metrics by city, state and region, with a grand total.

    `geo_level` distinguishes subtotals from null locations. All metrics except `customer_count` are additive.
    """
    return rollup_by_geography(open_bank(spark, data_dir))


@job
def top_customers_per_branch(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List each branch's top customers by balance, with their share of the branch total."""
    return get_top_customers(open_bank(spark, data_dir), count)
