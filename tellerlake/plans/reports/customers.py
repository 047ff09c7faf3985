"""Reports on customer demographics, product holdings and transaction activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.dates import completed_years, date_or_today, month_start
from tellerlake.functions.measures import to_money, safe_divide, total
from tellerlake.jobs import job
from tellerlake.operators.ordered import value_ranks
from tellerlake.operators.totals import add_up
from tellerlake.plans.bank import Bank, open_bank
from tellerlake.plans.feeds.accounts import IS_OPEN, with_numeric_id
from tellerlake.plans.feeds.customers import age_group
from tellerlake.plans.feeds.transactions import HAS_DIRECTION, IS_OUTBOUND, IS_POSTED
from tellerlake.plans.gold.rollups import aggregate_owner_metrics
from tellerlake.plans.periods import REPORT_DATE
from tellerlake.sources.scratch import materialize

# Maps each score column to the expression it ranks. Higher values are better.
_RFM_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "frequency",
    "monetary_score": "monetary",
}


def compute_monthly_cash_flow(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate inflows and outflows by customer, currency and month."""
    is_outbound = F.expr(IS_OUTBOUND)
    per_account = (
        transactions.filter(f"{IS_POSTED} AND {HAS_DIRECTION}")
        .groupBy("account_id", month_start("txn_timestamp").alias("month_start"))
        .agg(
            total("amount", where=~is_outbound).alias("inflow"),
            total("amount", where=is_outbound).alias("outflow"),
            F.count("*").alias("transaction_count"),
        )
    )
    keys = ["customer_id", "currency", "month_start"]
    cash_flows = per_account.join(with_numeric_id(accounts), "account_id").selectExpr(
        *keys,
        "inflow",
        "outflow",
        "inflow - outflow AS net_flow",
        "transaction_count",
        "1L AS accounts_used",
    )
    return add_up(cash_flows, keys)


def summarize_demographics(bank: Bank) -> DataFrame:
    """Aggregate customer counts, verification, balances and activity by home region and age group."""
    owner_metrics = aggregate_owner_metrics(bank.accounts, bank.account_activity)
    per_branch = (
        bank.customers.join(owner_metrics, "customer_id", "left")
        .groupBy("branch_code", "age_group")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("is_kyc_verified").alias("kyc_verified_count"),
            F.sum("is_pan_valid").alias("pan_valid_count"),
            F.count("account_count").alias("account_holder_count"),
            to_money(total("total_balance"), 38).alias("total_balance"),
            total("total_transactions").alias("total_transactions"),
        )
    )
    with_region = per_branch.join(
        bank.branches.select("branch_code", "region"), "branch_code", "left"
    )
    return add_up(with_region.drop("branch_code"), ["region", "age_group"])


def compute_cross_holdings(accounts: DataFrame) -> DataFrame:
    """Compute the cross-holding count, rate and lift for each ordered pair of account types.

    Customers are pre-aggregated by their set of account types, so pairs are generated once per distinct set rather
    than per customer or account.
    """
    holdings = accounts.filter(f"{IS_OPEN} AND account_type IS NOT NULL")
    type_sets = holdings.groupBy("customer_id").agg(
        F.sort_array(F.collect_set("account_type")).alias("types")
    )
    portfolios = materialize(
        type_sets.groupBy("types").agg(F.count("*").alias("customers")), "portfolios"
    )
    total_holders = portfolios.agg(total("customers")).first()[0]

    per_type = portfolios.withColumn("account_type", F.explode("types"))
    holder_counts = per_type.groupBy("account_type").agg(
        F.sum("customers").alias("holder_count")
    )
    pair_counts = (
        per_type.withColumn(
            "other_type", F.explode(F.array_remove("types", F.col("account_type")))
        )
        .groupBy("account_type", "other_type")
        .agg(F.sum("customers").alias("both_count"))
    )
    cross_rate = safe_divide("both_count", "holder_count")
    lift = safe_divide(cross_rate, safe_divide("other_holders", F.lit(total_holders)))
    return (
        pair_counts.join(holder_counts, "account_type")
        .join(holder_counts.toDF("other_type", "other_holders"), "other_type")
        .withColumns({"cross_rate": cross_rate, "lift": lift})
        .select(
            "account_type",
            "other_type",
            "holder_count",
            "both_count",
            "cross_rate",
            "lift",
        )
    )


def compute_rfm(bank: Bank, as_of: date | None) -> DataFrame:
    """Compute recency, frequency and monetary value per known customer with posted transactions up to `as_of`."""
    as_of_date = date_or_today(as_of)
    txn_date = F.to_date("txn_timestamp")
    per_account = (
        bank.transactions.filter(F.expr(IS_POSTED) & (txn_date <= as_of_date))
        .groupBy("account_id")
        .agg(
            F.max(txn_date).alias("last_day"),
            F.count("*").alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
    )
    return (
        per_account.join(with_numeric_id(bank.accounts), "account_id")
        .groupBy("customer_id")
        .agg(
            F.datediff(as_of_date, F.max("last_day")).alias("recency_days"),
            F.sum("frequency").alias("frequency"),
            to_money(F.sum("monetary"), 20).alias("monetary"),
        )
        .join(bank.customers, "customer_id", "left_semi")
    )


def with_quintile_scores(rfm_df: DataFrame) -> DataFrame:
    """Add RFM quintile scores from 1 to 5, based on the exact number of lower-ranked customers.

    The ranking is reduced to the minimum value per score. These thresholds (at most 15) are applied without a join.
    """
    rfm_df = materialize(rfm_df, "customers")
    metrics = rfm_df.selectExpr(
        *(
            f"CAST({expr} AS DECIMAL(22,2)) AS {name}"
            for name, expr in _RFM_METRICS.items()
        )
    )
    thresholds = (
        value_ranks(
            metrics.unpivot([], list(_RFM_METRICS), "measure", "value"),
            ["measure"],
            "value",
        )
        .groupBy("measure", F.expr("int(5 * rows_before DIV group_size + 1) AS score"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        scores = [
            F.when(F.expr(_RFM_METRICS[name]) >= r.least, r.score)
            for r in thresholds
            if r.measure == name
        ]
        return F.array_max(F.array(F.lit(1), *scores))

    return rfm_df.withColumns({name: build_score_column(name) for name in _RFM_METRICS})


def find_stale_ages(customers: DataFrame, as_of: date | None) -> DataFrame:
    """Return customers whose age on `as_of` differs from their age at ingestion time."""
    stored_age = completed_years("date_of_birth", F.to_date("ingest_datetime"))
    refreshed_age = completed_years("date_of_birth", date_or_today(as_of))
    return customers.filter(stored_age != refreshed_age).select(
        "customer_id",
        stored_age.alias("stored_age"),
        refreshed_age.alias("refreshed_age"),
        age_group(stored_age).alias("stored_age_group"),
        age_group(refreshed_age).alias("refreshed_age_group"),
        F.expr("stored_age_group != refreshed_age_group AS group_changed"),
    )


@job
def customer_monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's inflow, outflow and net flow by month and currency."""
    bank = open_bank(spark, data_dir)
    return compute_monthly_cash_flow(bank.transactions, bank.accounts)


@job
def customer_demographics(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Profile the customer base by home region and age group."""
    return summarize_demographics(open_bank(spark, data_dir, as_of))


@job
def product_cross_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which account types customers hold together, to guide cross-selling.

    Only open accounts are included. A `lift` above 1 means the two types co-occur more often than expected by chance.
    """
    return compute_cross_holdings(open_bank(spark, data_dir).accounts)


@job
def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Assign recency, frequency and monetary (RFM) quintile scores to every transacting customer.

    Scores range from 1 (worst quintile) to 5 (best quintile). Tied values get the same score.
    """
    return with_quintile_scores(compute_rfm(open_bank(spark, data_dir), as_of))


@job
def customer_age_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Recompute ages and age groups for customers whose age has changed since their record was last ingested."""
    return find_stale_ages(open_bank(spark, data_dir).customers, as_of)
