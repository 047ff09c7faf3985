"""Tests for silver flow views and metadata: named views, rule counts and processing timestamps."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from tellerlake.plans.changes.late_loads import (
    merge_late_accounts,
    merge_late_customers,
)
from tellerlake.plans.feeds import ACCOUNTS, CUSTOMERS, FEEDS
from tellerlake.plans.periods import REPORT_DATE
from tellerlake.plans.silver.flows import StagingFlow, create_silver_flow
from tellerlake.sources.tables import AppendTable, KeyedTable
from tellerlake.streaming.flow import AppendFlow
from tests.support import assert_same_rows, make_bronze_df, to_tuples

# The tax IDs in this file are synthetic test data.
DELIVERIES = {
    ACCOUNTS: [{}, {"account_id": None}, {"status": "FROZEN"}],
    CUSTOMERS: [
        {"kyc_status": "verified", "pan_number": "ABCDE1234F"},
        {"customer_id": None, "kyc_status": "PENDING"},
    ],
}
EXPECTED_RULE_COUNTS = {
    ACCOUNTS: [("account_id is not null", 1, 1), ("status is valid", 2, 0)],
    CUSTOMERS: [
        ("customer_id is not null", 1, 1),
        ("branch_code is not null", 2, 0),
        ("kyc_status is valid", 2, 0),
        ("PAN format is valid", 1, 1),
    ],
}


@pytest.mark.parametrize("feed", DELIVERIES, ids=lambda feed: feed.name)
def test_staging_records_rule_counts_and_registers_streaming_view(spark, folder, feed):
    bronze_table = AppendTable(folder / "bronze")
    bronze_table.append(0, make_bronze_df(spark, feed, *DELIVERIES[feed]))
    flow = StagingFlow(feed, folder / "staged").run(bronze_table.stream())
    assert_same_rows(flow.rule_counts().drop("rule_action"), EXPECTED_RULE_COUNTS[feed])
    downstream_flow = AppendFlow(folder / "reader").run(
        spark.readStream.table(f"staged_{feed.name}")
    )
    assert to_tuples(downstream_flow.read().select(feed.key)) == [("1",)]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_stored_rows_have_processing_timestamp(spark, folder, feed):
    flow = create_silver_flow(feed, folder)
    started_at = datetime.now(UTC)
    flow.apply(flow.prepare(make_bronze_df(spark, feed, {})), 0)
    ((processed_at,),) = to_tuples(flow.table.read().select("process_datetime"))
    assert started_at <= processed_at.replace(tzinfo=UTC) <= datetime.now(UTC)


@pytest.mark.parametrize(
    ("feed", "merge", "outcomes"),
    [
        (ACCOUNTS, merge_late_accounts, ["ignored"]),
        (CUSTOMERS, merge_late_customers, ["unchanged"] * 2),
    ],
    ids=["accounts", "customers"],
)
def test_merging_late_rows_is_idempotent(spark, folder, feed, merge, outcomes):
    loads = (
        make_bronze_df(spark, feed, {"ingest_datetime": datetime(2025, month, 1)})
        for month in (1, 2)
    )
    existing_df, late_df = (feed.stage(df, REPORT_DATE) for df in loads)
    table = KeyedTable(folder, [feed.key])
    table.merge(0, existing_df, feed.reduce)
    merge(table, late_df)
    after_first_merge_df = table.read()
    assert_same_rows(merge(table, late_df).select("outcome"), zip(outcomes))
    assert_same_rows(table.read(), after_first_merge_df)


def test_standard_columns_take_precedence_over_promoted_column_as_tiebreakers(spark):
    bronze_df = make_bronze_df(
        spark, CUSTOMERS, {"pan_number": "ABCDE1234F"}, {"pan_number": "ABC001234F"}
    )
    evolved_df = bronze_df.selectExpr(
        "*", "if(pan_number = 'ABCDE1234F', 'a', 'z') AS address"
    )
    assert to_tuples(
        CUSTOMERS.reduce(CUSTOMERS.stage(evolved_df)).select("is_pan_valid", "address")
    ) == [(1, "a")]
