"""Audits of source deliveries: row lineage, column profiles, load cadence, late arrivals and duplicates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.dates import MICROS_PER_HOUR, micros_between
from tellerlake.functions.measures import coalesce_zero, safe_divide
from tellerlake.jobs import job
from tellerlake.operators.profiling import profile_columns
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.operators.unions import union_labelled
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds import ACCOUNTS, FEEDS, TRANSACTIONS, Feed
from tellerlake.session import run_in_parallel
from tellerlake.sources.scratch import materialize

# Number of preceding loads in the rolling baseline that each load is compared with.
BASELINE_LOAD_COUNT = 7


def reconcile_file_counts(feed: Feed, raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the delivered, rejected, superseded and stored rows of each source file."""
    delivered_counts = (
        feed.standardize(raw)
        .groupBy("file_name")
        .agg(
            F.min("ingest_datetime").alias("first_ingested_at"),
            F.count("*").alias("delivered_rows"),
            F.count_if(F.expr(f"({feed.validity}) IS NOT TRUE")).alias("rejected_rows"),
        )
    )
    stored_count = coalesce_zero("count")
    return delivered_counts.join(
        silver.groupBy("file_name").count(), "file_name", "left"
    ).select(
        *delivered_counts.columns,
        (F.col("delivered_rows") - F.col("rejected_rows") - stored_count).alias(
            "superseded_rows"
        ),
        stored_count.alias("stored_rows"),
    )


def compute_load_cadence(raw: DataFrame) -> DataFrame:
    """Compare each load's row count and arrival interval with the means of the previous `BASELINE_LOAD_COUNT` loads.

    `is_short` flags a row count below half the baseline, and `is_delayed` an interval above 1.5 times the baseline.
    """
    loads = raw.groupBy("ingest_datetime").agg(
        F.count_distinct("file_name").alias("file_count"),
        F.count("*").alias("row_count"),
    )
    # Unpartitioned windows are safe here because there is only one row per load.
    load_window = Window.orderBy("ingest_datetime")
    trailing = load_window.rowsBetween(-BASELINE_LOAD_COUNT, -1)
    intervals = loads.withColumn(
        "wait",
        micros_between(F.lag("ingest_datetime").over(load_window), "ingest_datetime"),
    )
    baselines = {
        "usual_rows": F.avg("row_count").over(trailing),
        "usual_wait": F.avg("wait").over(trailing),
    }
    return intervals.withColumns(baselines).select(
        *loads.columns,
        "usual_rows",
        (F.col("wait") / MICROS_PER_HOUR).alias("wait_hours"),
        (F.col("usual_wait") / MICROS_PER_HOUR).alias("usual_wait_hours"),
        F.expr("(2 * row_count < usual_rows) IS TRUE AS is_short"),
        F.expr("(2 * wait > 3 * usual_wait) IS TRUE AS is_delayed"),
    )


def compute_delay_distribution(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by channel category and ingestion delay in calendar days, with the cumulative share."""
    delay = F.datediff("ingest_datetime", "txn_timestamp")
    delays = transactions.groupBy("channel_category", delay.alias("delay_days")).agg(
        F.count("*").alias("transaction_count"), F.sum("amount").alias("total_amount")
    )
    non_null_count = F.sum(
        F.when(F.isnotnull("delay_days"), F.col("transaction_count"))
    )
    category_window = Window.partitionBy("channel_category")
    cumulative_count = non_null_count.over(category_window.orderBy("delay_days"))
    return delays.withColumn(
        "cumulative_share",
        safe_divide(cumulative_count, non_null_count.over(category_window)),
    )


def find_redelivered_transactions(raw: DataFrame) -> DataFrame:
    """Return transactions with multiple valid rows, with their duplicate counts and first and last values."""
    # Duplicates are rare. Finding them from the id column alone avoids two distinct counts over all other rows.
    duplicate_ids = materialize(
        TRANSACTIONS.standardize(raw).groupBy("txn_id").count().filter("count > 1"),
        "repeats",
    )
    hot_keys = HotKeys.from_sizes(duplicate_ids)
    # Identical rows would get the same salt, so pre-aggregate them into one row before the join.
    valid = TRANSACTIONS.validate(raw)
    joined = salted_join(
        valid.groupBy(*valid.columns).count(),
        duplicate_ids.select("txn_id"),
        "txn_id",
        hot_keys,
        "inner",
    )
    sort_key = F.struct(*TRANSACTIONS.delivery_order(valid))
    earliest = F.min(sort_key)
    latest = F.max(sort_key)
    return (
        joined.groupBy("txn_id")
        .agg(
            F.sum("count").alias("copy_count"),
            F.count_distinct("ingest_datetime").alias("load_count"),
            F.count_distinct(F.struct(*TRANSACTIONS.schema)).alias("variant_count"),
            earliest["status"].alias("kept_status"),
            earliest["amount"].alias("kept_amount"),
            latest["status"].alias("last_status"),
            latest["amount"].alias("last_amount"),
        )
        .filter("copy_count > 1")
    )


def find_stale_accounts(accounts: DataFrame, raw: DataFrame) -> DataFrame:
    """Return stored accounts that have newer bronze rows, all of which must have failed validation."""
    loads = (
        ACCOUNTS.standardize(raw)
        .groupBy("account_id", "ingest_datetime")
        .agg(
            F.count("*").alias("rows"),
            F.expr("count_if(balance < 0) AS negative"),
            F.min("balance").alias("lowest"),
        )
    )
    stored = accounts.selectExpr(
        "account_id",
        "customer_id",
        "balance AS stored_balance",
        "ingest_datetime AS stored_at",
    )
    return (
        stored.join(loads, "account_id")
        .filter("ingest_datetime > stored_at")
        .groupBy(*stored.columns)
        .agg(
            F.sum("rows").alias("rejected_updates"),
            F.max("ingest_datetime").alias("last_rejected_at"),
            F.sum("negative").alias("negative_updates"),
            F.min("lowest").alias("lowest_balance"),
        )
    )


@job
def file_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bronze rows of each source file as rejected, superseded or stored in silver.

    Superseded rows were valid, but dropped when deduplicating by key. The three counts sum to `delivered_rows`.
    """
    bank = open_bank(spark, data_dir)
    file_counts = {
        feed.name: reconcile_file_counts(feed, bank.raw(feed), bank.silver(feed))
        for feed in FEEDS
    }
    return union_labelled("dataset", file_counts)


@job
def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column for nulls, blanks, distinct values, length and its most frequent value.

    Values are profiled as delivered, and all statistics are exact. Frequency ties resolve to the smallest value.
    """
    bank = open_bank(spark, data_dir)

    def profile_feed(feed: Feed) -> tuple[str, DataFrame]:
        column_stats = profile_columns(
            open_bank(bank.session_for(feed), data_dir).raw(feed), list(feed.schema)
        )
        return feed.name, spark.createDataFrame(
            column_stats.toArrow(), column_stats.schema
        )

    return union_labelled(
        "dataset",
        dict(run_in_parallel(spark, (partial(profile_feed, feed) for feed in FEEDS))),
    )


@job
def load_cadence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag late or unusually small loads in each feed, which row-level rules cannot detect."""
    bank = open_bank(spark, data_dir)
    return union_labelled(
        "dataset", {feed.name: compute_load_cadence(bank.raw(feed)) for feed in FEEDS}
    )


@job
def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late transactions reach silver, to decide how long reporting periods must stay open.

    `delay_days` is negative for future-dated rows, and null for rows without a timestamp.
    """
    return compute_delay_distribution(open_bank(spark, data_dir).transactions)


@job
def duplicate_transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplication discards: exact duplicates, and corrections to status or amount.

    A `variant_count` of 1 means that all duplicates are identical after cleaning. Silver holds the `kept_` values.
    """
    return find_redelivered_transactions(open_bank(spark, data_dir).raw(TRANSACTIONS))


@job
def stale_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts whose silver row is out of date because newer updates, such as overdrafts, were rejected."""
    bank = open_bank(spark, data_dir)
    return find_stale_accounts(bank.accounts, bank.raw(ACCOUNTS))
