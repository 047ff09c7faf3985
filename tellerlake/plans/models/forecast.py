"""A forecast of daily transaction counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.dates import date_or_today
from tellerlake.functions.measures import coalesce_zero, safe_divide
from tellerlake.jobs import job
from tellerlake.plans.bank import open_bank
from tellerlake.plans.periods import FEED_START

HISTORY_END = date(2025, 6, 1)


def count_daily_transactions(
    transactions_df: DataFrame, first: date, last: date
) -> DataFrame:
    """Count transactions per channel category and day from `first` through `last`, filling missing days with zero."""
    first_day = date_or_today(first)
    last_day = date_or_today(last)
    day = F.to_date("txn_timestamp")
    counts_df = (
        transactions_df.filter(day.between(first_day, last_day))
        .groupBy("channel_category", day.alias("day"))
        .count()
    )
    categories_df = counts_df.select("channel_category").distinct()
    date_spine_df = categories_df.withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    return date_spine_df.join(counts_df, ["channel_category", "day"], "left").fillna(
        0, subset="count"
    )


def forecast_counts(
    transactions_df: DataFrame, first: date, history_end: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily counts after `history_end` as a linear trend multiplied by weekday and time-of-month factors.

    The seasonal factors are pooled across categories to stabilize estimates for low-volume ones, while the trend is
    fitted per category. All steps after the initial count operate on one row per category and day.
    """
    is_history = F.col("day") <= date_or_today(history_end)
    weekday_window = Window.partitionBy(F.dayofweek("day"))
    time_of_month_window = Window.partitionBy(F.expr("least((day(day) - 1) DIV 5, 5)"))
    category_window = Window.partitionBy("channel_category")

    expected = F.sum(F.when(is_history, F.col("weekday_level"))).over(
        time_of_month_window
    )
    seasonality = F.col("weekday_level") * coalesce_zero(
        safe_divide(F.sum("observed").over(time_of_month_window), expected)
    )
    level = safe_divide("observed", "season")
    day_offset = F.datediff("day", date_or_today(history_end))
    trend = (
        F.regr_intercept(level, day_offset).over(category_window)
        + F.regr_slope(level, day_offset).over(category_window) * day_offset
    )
    forecast = F.greatest(
        F.coalesce(trend, F.avg(level).over(category_window)) * F.col("season"),
        F.lit(0.0),
    )
    return (
        count_daily_transactions(
            transactions_df, first, history_end + timedelta(days=horizon_days)
        )
        .withColumn("observed", F.when(is_history, F.col("count")))
        .withColumn("weekday_level", F.avg("observed").over(weekday_window))
        .withColumn("season", seasonality)
        .withColumns(
            {
                "forecast_count": forecast,
                "history_count": F.sum("observed").over(category_window),
            }
        )
        .filter(~is_history & (F.col("history_count") > 0))
        .selectExpr(
            "channel_category",
            "day AS forecast_date",
            "count AS actual_count",
            "forecast_count",
        )
    )


@job
def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = FEED_START,
    history_end: date = HISTORY_END,
) -> DataFrame:
    """Forecast daily transaction counts per channel category four weeks ahead, alongside the actual counts."""
    return forecast_counts(open_bank(spark, data_dir).transactions, first, history_end)
