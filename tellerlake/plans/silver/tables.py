"""Jobs that stream a bronze table into its silver table.

Given a `table_path`, a job is incremental: each run processes only the new bronze files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellerlake.jobs import job
from tellerlake.plans.bank import Bank, open_bank
from tellerlake.plans.feeds import ACCOUNTS, BRANCHES, CUSTOMERS, TRANSACTIONS, Feed
from tellerlake.plans.periods import REPORT_DATE
from tellerlake.plans.silver.flows import FirstSeenDedupFlow, MergeFlow, StagingFlow
from tellerlake.sources.scratch import scratch


def _stage(feed: Feed, bank: Bank, table_path: str | None) -> DataFrame:
    flow = StagingFlow(
        feed, scratch(bank.spark, f"staged_{feed.name}", table_path), bank.as_of
    )
    return flow.run(bank.raw_stream(feed)).read()


def _build_silver_table(feed: Feed, bank: Bank, table_path: str | None) -> DataFrame:
    flow = MergeFlow(
        feed, scratch(bank.spark, feed.silver_name, table_path), bank.as_of
    )
    return flow.run(bank.raw_stream(feed)).read()


@job
def stage_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    table_path: str | None = None,
) -> DataFrame:
    """Cast, validate and classify every ingested account record."""
    return _stage(ACCOUNTS, open_bank(spark, data_dir, as_of), table_path)


@job
def stage_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    table_path: str | None = None,
) -> DataFrame:
    """Clean, mask and classify every ingested customer record."""
    return _stage(CUSTOMERS, open_bank(spark, data_dir, as_of), table_path)


@job
def stage_branches(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Clean and classify every ingested branch record."""
    return _stage(BRANCHES, open_bank(spark, data_dir), table_path)


@job
def clean_transactions(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Cast and classify the first valid record of each transaction, and append it to silver."""
    flow = FirstSeenDedupFlow(
        TRANSACTIONS, scratch(spark, TRANSACTIONS.silver_name, table_path)
    )
    return flow.run(
        open_bank(spark, data_dir).raw_loads(TRANSACTIONS, flow.location)
    ).read()


@job
def clean_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    table_path: str | None = None,
) -> DataFrame:
    """Upsert the latest valid record of each account into silver (SCD type 1)."""
    return _build_silver_table(ACCOUNTS, open_bank(spark, data_dir, as_of), table_path)


@job
def clean_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    table_path: str | None = None,
) -> DataFrame:
    """Keep every masked version of each customer in silver, with its validity period (SCD type 2)."""
    return _build_silver_table(CUSTOMERS, open_bank(spark, data_dir, as_of), table_path)


@job
def clean_branches(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Keep every version of each branch in silver, with its validity period (SCD type 2)."""
    return _build_silver_table(BRANCHES, open_bank(spark, data_dir), table_path)
