"""Reports on deposit distribution and balance trends. All aggregations are per currency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.dates import date_or_today, month_start
from tellerlake.functions.measures import to_money, safe_divide, total
from tellerlake.jobs import job
from tellerlake.operators.ordered import value_ranks
from tellerlake.operators.totals import add_up
from tellerlake.operators.winners import last_per_key
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds import ACCOUNTS
from tellerlake.plans.periods import FEED_START, REPORT_DATE, YEAR_START


def compute_segment_migration(
    previous_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Aggregate accounts and balances by currency, previous segment ("New" for new accounts) and current segment."""
    baseline = previous_df.selectExpr(
        "account_id", "balance_segment AS from_segment", "balance AS earlier_balance"
    )
    transitions = (
        current_df.join(baseline, "account_id", "left")
        .fillna("New", subset="from_segment")
        .groupBy(
            "currency", "from_segment", F.col("balance_segment").alias("to_segment")
        )
        .agg(
            F.count("*").alias("account_count"),
            total("earlier_balance").alias("balance_before"),
            F.sum("balance").alias("balance_after"),
        )
    )
    from_segment_total = F.sum("account_count").over(
        Window.partitionBy("currency", "from_segment")
    )
    return transitions.withColumn(
        "share_of_origin", safe_divide("account_count", from_segment_total)
    )


def compute_wealth_deciles(accounts: DataFrame) -> DataFrame:
    """Aggregate balances by currency and customer wealth decile, where decile 1 is the wealthiest.

    Tie order does not affect the result, so only distinct balances are ranked. Tied customers are then allocated
    across the deciles that their row positions span.
    """
    wealth = accounts.groupBy("currency", "customer_id").agg(
        F.sum("balance").alias("wealth")
    )
    span_sql = "sequence(10 * rows_before DIV group_size + 1, 10 * (rows_before + tie_count - 1) DIV group_size + 1)"
    decile_start = "((decile - 1) * group_size + 9) DIV 10"
    decile_end = "(decile * group_size + 9) DIV 10"
    holder_count_sql = f"least(rows_before + tie_count, {decile_end}) - greatest(rows_before, {decile_start})"
    deciles = (
        value_ranks(wealth, ["currency"], "wealth", descending=True)
        .withColumn("decile", F.explode(F.expr(span_sql).cast("array<int>")))
        .withColumn("holders", F.expr(holder_count_sql))
        .filter("holders > 0")
        .groupBy("currency", "decile")
        .agg(
            F.sum("holders").alias("customer_count"),
            to_money(F.sum(F.col("wealth") * F.col("holders")), 38).alias(
                "total_balance"
            ),
            F.min("wealth").alias("least_balance"),
        )
    )
    currency_window = Window.partitionBy("currency")
    overall, cumulative = (
        F.sum("total_balance").over(w)
        for w in (currency_window, currency_window.orderBy("decile"))
    )
    return deciles.withColumns(
        {
            "balance_share": safe_divide("total_balance", overall),
            "cumulative_share": safe_divide(cumulative, overall),
        }
    )


def compute_month_end_balances(
    valid_df: DataFrame, first: date, last: date
) -> DataFrame:
    """Compute month-end account counts and balances from `first` to `last`, using all valid account records.

    An account snapshot applies until the month of its next snapshot. Snapshots are pre-aggregated by month range so
    that only the much smaller set of totals is exploded into monthly rows.
    """
    first_month, last_month = (month_start(date_or_today(day)) for day in (first, last))
    dated = valid_df.withColumn(
        "from_month", F.greatest(month_start("ingest_datetime"), first_month)
    )
    snapshots = last_per_key(
        dated.filter(F.col("from_month") <= last_month),
        ["account_id", "from_month"],
        ACCOUNTS.delivery_order(valid_df),
    )
    next_snapshot_month = F.lead("from_month").over(
        Window.partitionBy("account_id").orderBy("from_month")
    )
    ranges = (
        ACCOUNTS.classify(snapshots)
        .withColumn(
            "to_month", F.coalesce(F.add_months(next_snapshot_month, -1), last_month)
        )
        .groupBy("from_month", "to_month", "currency", "account_category")
        .agg(
            F.count("*").alias("account_count"),
            F.sum("is_active").alias("active_account_count"),
            F.sum("balance").alias("total_balance"),
        )
    )
    monthly = ranges.withColumn(
        "month_start",
        F.expr("explode(sequence(from_month, to_month, INTERVAL 1 MONTH))"),
    )
    return add_up(
        monthly.drop("from_month", "to_month"),
        ["month_start", "currency", "account_category"],
    )


@job
def balance_segment_migration(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Report how accounts and balances have migrated between balance segments since the cutoff."""
    bank = open_bank(spark, data_dir)
    return compute_segment_migration(bank.known_before(cutoff).accounts, bank.accounts)


@job
def balance_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer wealth decile's share of the total balance per currency."""
    return compute_wealth_deciles(open_bank(spark, data_dir).accounts)


@job
def month_end_balances(
    spark: SparkSession,
    data_dir: str,
    first: date = FEED_START,
    last: date = REPORT_DATE,
) -> DataFrame:
    """Reconstruct month-end account counts and balances, which the current-state table does not retain."""
    return compute_month_end_balances(
        ACCOUNTS.validate(open_bank(spark, data_dir).raw(ACCOUNTS)), first, last
    )
