"""Transaction volume reports by time period and channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.dates import month_start
from tellerlake.functions.measures import safe_divide, total
from tellerlake.jobs import job
from tellerlake.operators.joins import join_null_safe
from tellerlake.operators.ordered import lower_medians
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds.transactions import IS_POSTED
from tellerlake.sources.scratch import materialize


def profile_by_time(transactions: DataFrame) -> DataFrame:
    """Aggregate counts, accounts, amounts and success rates by day type, time of day, direction and amount segment."""
    dimensions = [
        "transaction_day_type",
        "transaction_time_period",
        "transaction_direction",
        "amount_segment",
    ]
    metrics = transactions.groupBy(*dimensions).agg(
        F.count("*").alias("transaction_count"),
        F.count_distinct("account_id").alias("account_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("is_successfull").alias("success_rate"),
    )
    # The unpartitioned window is safe because the dimensions have only 120 combinations.
    total_count = F.sum("transaction_count").over(Window.partitionBy())
    return metrics.withColumn(
        "share_of_transactions", safe_divide("transaction_count", total_count)
    )


def compare_channels(transactions: DataFrame) -> DataFrame:
    """Compute status counts, failure rate, and the sum and exact median of successful amounts per month and channel."""
    keys = ["month_start", "channel"]
    with_month = transactions.withColumn("month_start", month_start("txn_timestamp"))
    payments = materialize(with_month.select(*keys, "status", "amount"), "payments")
    is_success, is_failed, is_pending = (
        F.col("status") == status for status in ("SUCCESS", "FAILED", "PENDING")
    )
    status_metrics = payments.groupBy(*keys).agg(
        F.count_if(is_success).alias("success_count"),
        F.count_if(is_failed).alias("failed_count"),
        F.count_if(is_pending).alias("pending_count"),
        safe_divide(F.count_if(is_failed), F.count_if(~is_pending)).alias(
            "failure_rate"
        ),
        total("amount", where=is_success).alias("successful_amount"),
    )
    medians = lower_medians(payments.filter(is_success), keys, "amount").selectExpr(
        *keys, "median AS median_amount"
    )
    return join_null_safe(status_metrics, medians, keys, "left")


def compute_monthly_trend(transactions: DataFrame) -> DataFrame:
    """Compute successful volume per channel category and month, with growth rates and the year-to-date total."""
    monthly_totals = (
        transactions.filter(IS_POSTED)
        .groupBy("channel_category", month_start("txn_timestamp").alias("month_start"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
        )
    )
    month_window = Window.partitionBy("channel_category").orderBy(
        F.expr("year(month_start) * 12 + month(month_start)")
    )
    ytd_window = Window.partitionBy("channel_category", F.year("month_start")).orderBy(
        "month_start"
    )

    def compute_growth(months: int) -> Column:
        # A range frame matches the exact prior month or returns null, whereas `lag` would skip over missing months.
        return (
            safe_divide(
                "total_amount",
                F.sum("total_amount").over(month_window.rangeBetween(-months, -months)),
            )
            - 1
        )

    return monthly_totals.withColumns(
        {
            "month_growth": compute_growth(1),
            "year_growth": compute_growth(12),
            "year_to_date_amount": F.sum("total_amount").over(ytd_window),
        }
    )


@job
def transaction_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transactions by day type, time of day, direction and amount segment."""
    return profile_by_time(open_bank(spark, data_dir).transactions)


@job
def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payment channels by month, counting pending payments separately from failures."""
    return compare_channels(open_bank(spark, data_dir).transactions)


@job
def monthly_transaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track successful volume per channel category, with month-over-month and year-over-year growth."""
    return compute_monthly_trend(open_bank(spark, data_dir).transactions)
