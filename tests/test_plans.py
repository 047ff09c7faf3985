"""Test physical plan properties that only matter at scale, so other tests would not catch their regressions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tellerlake.operators.profiling import profile_columns
from tellerlake.operators.records import extract_file_headers
from tellerlake.plans.audits.deliveries import find_redelivered_transactions
from tellerlake.plans.bank import Bank, open_bank
from tellerlake.plans.feeds import FEEDS, TRANSACTIONS
from tellerlake.plans.gold.marts import (
    CURRENT_MARTS,
    MARTS,
    build_mart,
    customer_360_as_of,
)
from tellerlake.plans.medallion.repairs import customer_erasure
from tellerlake.plans.reports.estimates import approx_heavy_accounts
from tellerlake.sources.archive import ARCHIVE_FILE_KEY, read_archive
from tellerlake.sources.tables import AppendTable, id_partition_expr
from tellerlake.streaming.dedup import unseen


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def bank(spark, odd_bank, like_a_cluster) -> Bank:
    return open_bank(spark, odd_bank)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_partial_deduplication_precedes_first_shuffle(bank, plan_of, feed):
    before_shuffle = plan_of(bank.silver(feed)).rsplit("Exchange", 1)[1]
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize("name", [*MARTS, *CURRENT_MARTS])
def test_marts_avoid_forced_broadcasts_cartesian_joins_single_partitions_and_python_udfs(
    bank, plan_of, name
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python", plan_of(build_mart(name, bank))
    )


def test_cutoff_filter_is_pushed_down_to_every_scan(spark, odd_bank, plan_of):
    pushed_filters = re.findall(
        "PushedFilters: .*", plan_of(customer_360_as_of(spark, odd_bank), "formatted")
    )
    assert len(pushed_filters) == 3 and all(
        "LessThan(ingest_datetime" in filters for filters in pushed_filters
    )


def test_approx_heavy_accounts_reads_only_account_id(spark, odd_bank, plan_of):
    assert "ReadSchema: struct<account_id:bigint>" in plan_of(
        approx_heavy_accounts(spark, odd_bank)
    )


def test_deduplication_reads_only_stored_keys_in_batch_range(spark, folder, plan_of):
    history = AppendTable(folder, id_partition_expr("id"))
    history.append(0, spark.range(100).selectExpr("id", "'payload' AS other"))
    batch_df = spark.range(90, 120)
    plan = plan_of(unseen(batch_df, history, 1, batch_df), "formatted")
    assert (
        "ReadSchema: struct<id:bigint>" in plan and "GreaterThanOrEqual(id,90)" in plan
    )


def test_deduplication_filters_stored_keys_before_shuffle(
    spark, folder, plan_of, like_a_cluster
):
    history = AppendTable(folder, id_partition_expr("id"))
    history.append(0, spark.range(100))
    batch_df = spark.range(0, 200, 99)
    new_df = unseen(batch_df, history, 1, batch_df)
    assert "LeftSemi" in plan_of(new_df).split("FileScan")[0].rsplit("Exchange", 1)[1]
    assert [row.id for row in new_df.collect()] == [198]


def test_header_extraction_avoids_sort(spark, odd_bank, plan_of):
    assert "Sort" not in plan_of(
        extract_file_headers(read_archive(spark, odd_bank), ARCHIVE_FILE_KEY)
    )


def test_profiling_avoids_sort(bank, plan_of):
    assert "Sort" not in plan_of(
        profile_columns(bank.raw(TRANSACTIONS), list(TRANSACTIONS.schema))
    )


def test_customer_erasure_aggregates_counts_in_one_shuffle(spark, empty_bank, plan_of):
    assert plan_of(customer_erasure(spark, empty_bank)).count("Exchange") == 1


def test_duplicate_audit_aggregates_exact_duplicates_before_join(bank, plan_of):
    below_join = plan_of(find_redelivered_transactions(bank.raw(TRANSACTIONS))).split(
        "Join", 1
    )[1]
    assert "partial_count" in below_join
