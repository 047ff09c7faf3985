"""Data quality metrics, rule violations, quarantined rows and cast failures."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.measures import safe_divide
from tellerlake.functions.parsing import is_number
from tellerlake.jobs import job
from tellerlake.operators.expectations import (
    DROP,
    WARN,
    Rule,
    count_rule_results,
    failed_rule_names,
)
from tellerlake.operators.totals import add_up
from tellerlake.operators.unions import union_labelled
from tellerlake.plans.bank import Bank, open_bank
from tellerlake.plans.feeds import (
    ACCOUNTS,
    CUSTOMERS,
    FEEDS,
    TRANSACTIONS,
    Feed,
    accounts,
    transactions,
)
from tellerlake.session import run_in_parallel
from tellerlake.sources.location import Location
from tellerlake.sources.scratch import scratch, store_result
from tellerlake.streaming.flow import AppendFlow

# Rules a standardized row must pass to enter silver, each named after its rejection reason.
QUARANTINE_RULES = {
    TRANSACTIONS: (
        Rule("missing_txn_id", "txn_id IS NOT NULL", DROP),
        Rule("missing_account_id", "account_id IS NOT NULL", DROP),
        Rule("bad_amount", "amount IS NOT NULL", DROP),
        Rule("amount_not_positive", "amount IS NULL OR amount > 0", DROP),
        Rule("bad_status", transactions.HAS_VALID_STATUS, DROP),
    ),
    ACCOUNTS: (
        Rule("missing_account_id", "account_id IS NOT NULL", DROP),
        Rule("missing_customer_id", "customer_id IS NOT NULL", DROP),
        Rule("bad_balance", "balance IS NOT NULL", DROP),
        Rule("negative_balance", "balance IS NULL OR balance >= 0", DROP),
        Rule("bad_status", accounts.HAS_VALID_STATUS, DROP),
    ),
}


def count_silver_rule_results(feed: Feed, raw: DataFrame) -> DataFrame:
    """Compute the rule counts that the feed's silver flow records, in one batch over the full bronze table."""
    accepted = feed.accept(raw)
    return count_rule_results(
        feed.reduce(accepted) if feed.is_append_only else accepted, feed.rules
    )


class LoadQualityFlow(AppendFlow):
    """Counts rule results per load over all rows, before filtering and deduplication hide failures."""

    def __init__(self, feed: Feed, location: Location):
        super().__init__(location)
        self.feed = feed

    def apply(self, batch: DataFrame, commit: int) -> None:
        super().apply(
            count_rule_results(
                self.feed.standardize(batch), self.feed.rules, by=["ingest_datetime"]
            ),
            commit,
        )

    def read(self) -> DataFrame:
        counts = add_up(
            self.table.read().drop("rule_action"), ["ingest_datetime", "rule_name"]
        )
        return counts.withColumn(
            "failure_rate",
            safe_divide("failed_count", F.expr("passed_count + failed_count")),
        )


def find_open_violations(
    versions: DataFrame, key: str, rules: Sequence[Rule], extra_cols: Sequence[str]
) -> DataFrame:
    """Return the rules that each key's current version fails, with the start and count of consecutive failures."""
    latest_first_window = Window.partitionBy(key).orderBy(F.desc("valid_from"))
    open_violations = [
        F.when(F.bool_and(rule.fails()).over(latest_first_window), rule.name)
        for rule in rules
    ]
    return (
        versions.withColumn("failed", F.array(*open_violations))
        .withColumn("rule_name", F.explode("failed"))
        .filter("rule_name IS NOT NULL")
        .groupBy(key, "rule_name")
        .agg(
            *(F.max_by(name, "valid_from").alias(name) for name in extra_cols),
            F.min("valid_from").alias("failing_since"),
            F.count("*").alias("failing_versions"),
        )
    )


def rejected_rows(feed: Feed, raw: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the raw rows that fail a rule after standardization, with all failed rules listed in `reasons`."""
    standardized = feed.standardize(raw.withColumn("delivered", F.struct("*")))
    return standardized.select(
        "delivered.*", failed_rule_names(rules).alias("reasons")
    ).filter("reasons != ''")


def find_unparseable_values(feed: Feed, raw: DataFrame) -> DataFrame:
    """Return each distinct raw value that parses to null, with its reason, row count and first and last load time."""
    checks = []
    for name, parse in feed.readers.items():
        raw_value = F.col(name).cast("string")
        is_overflow = F.typeof(parse(raw_value)).startswith("decimal") & is_number(
            raw_value
        )
        reason = F.when(is_overflow, "overflow").otherwise("unreadable")
        failure = F.struct(
            F.lit(name).alias("column_name"),
            raw_value.alias("raw_value"),
            reason.alias("reason"),
        )
        checks.append(
            F.when(raw_value.isNotNull() & parse(raw_value).isNull(), failure)
        )
    return (
        raw.select("ingest_datetime", F.inline(F.array(*checks)))
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value", "reason")
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingest_datetime").alias("first_seen_at"),
            F.max("ingest_datetime").alias("last_seen_at"),
        )
    )


@job
def quality_report(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    table_path: str | None = None,
) -> DataFrame:
    """Write the pass and fail counts of every quality rule, as evaluated by the silver flows.

    Rules run only on rows that meet their feed's `required` condition, so some never fail here.
    See `source_quality_by_load` for results on the unfiltered source data.
    """
    bank = open_bank(spark, data_dir)
    counts = union_labelled(
        "dataset",
        {feed.name: count_silver_rule_results(feed, bank.raw(feed)) for feed in feeds},
    )
    return store_result(counts, "quality_report", table_path)


@job
def source_quality_by_load(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Evaluate each feed's quality rules per load, on unfiltered rows."""
    bank = open_bank(spark, data_dir)
    metrics_dir = scratch(spark, "load_quality", table_path)

    def monitor_feed(feed: Feed) -> tuple[str, DataFrame]:
        return (
            feed.name,
            LoadQualityFlow(feed, metrics_dir / feed.name)
            .run(bank.raw_stream(feed))
            .read(),
        )

    return union_labelled(
        "dataset",
        dict(run_in_parallel(spark, (partial(monitor_feed, feed) for feed in FEEDS))),
    )


@job
def customer_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored customers that violate a warning rule, and when each violation began."""
    warn_rules = [rule for rule in CUSTOMERS.rules if rule.action == WARN]
    return find_open_violations(
        open_bank(spark, data_dir).customer_versions,
        "customer_id",
        warn_rules,
        ["branch_code"],
    )


def _quarantine(feed: Feed, bank: Bank, table_path: str | None) -> DataFrame:
    rejected = rejected_rows(feed, bank.raw_stream(feed), QUARANTINE_RULES[feed])
    return (
        AppendFlow(scratch(bank.spark, "quarantine", table_path)).run(rejected).read()
    )


@job
def transaction_quarantine(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Quarantine the raw transaction rows that fail validation, with their rejection reasons."""
    return _quarantine(TRANSACTIONS, open_bank(spark, data_dir), table_path)


@job
def account_quarantine(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Quarantine the raw account rows that fail validation, such as overdrafts, with their rejection reasons."""
    return _quarantine(ACCOUNTS, open_bank(spark, data_dir), table_path)


@job
def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the amounts, balances, dates and timestamps that casting would silently convert to null.

    `reason` is overflow for a number too large for its column, and unreadable for anything else.
    """
    bank = open_bank(spark, data_dir)
    typed_feeds = [feed for feed in FEEDS if feed.readers]
    return union_labelled(
        "dataset",
        {
            feed.name: find_unparseable_values(feed, bank.raw(feed))
            for feed in typed_feeds
        },
    )
