"""Test the state that live flows keep between batches, using small scenarios with hand-computed results."""

from __future__ import annotations

from datetime import datetime, timedelta

from tellerlake.plans.feeds import TRANSACTIONS
from tellerlake.plans.live.marts import CustomerMartFlow
from tellerlake.plans.live.monitors import ChannelHealthFlow, DebitBurstFlow
from tellerlake.plans.live.redeliveries import BoundedDedupFlow, SettlementFlow
from tellerlake.sources.tables import IDS_PER_PARTITION
from tellerlake.streaming.flow import Flow
from tests.support import assert_same_rows, make_bronze_df


def day(number: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=number)


def delivery(txn_id: int, ingest_day: int, status: str = "SUCCESS") -> dict:
    return {"txn_id": txn_id, "ingest_datetime": day(ingest_day), "status": status}


def apply_batches(flow: Flow, *batches: list[dict]) -> None:
    for commit, batch in enumerate(batches):
        flow.apply(make_bronze_df(flow.spark, TRANSACTIONS, *batch), commit)


def test_duplicates_refresh_dedup_state_and_inactive_ids_expire(folder):
    flow = BoundedDedupFlow(folder)
    apply_batches(
        flow,
        [delivery(1, 0), delivery(2, 0), delivery(3, 0)],
        [delivery(1, 7), delivery(2, 7, "VOID")],
        [delivery(1, 14), delivery(2, 14)],
    )
    expected = [(1, day(0)), (2, day(0)), (3, day(0)), (2, day(14))]
    assert_same_rows(flow.read().select("txn_id", "ingest_datetime"), expected)
    assert_same_rows(flow.memory.read().select("txn_id"), [(1,), (2,)])


def test_payment_settles_only_on_or_before_deadline(folder):
    flow = SettlementFlow(folder)
    apply_batches(
        flow,
        [delivery(1, 0, "PENDING"), delivery(2, 0, "PENDING"), delivery(3, 0)],
        [delivery(1, 7, "FAILED"), delivery(3, 7, "PENDING")],
        [delivery(1, 8), delivery(2, 8)],
    )
    expected = [(1, "FAILED", day(7)), (2, "OVERDUE", None), (3, "OPEN", None)]
    assert_same_rows(flow.read().select("txn_id", "outcome", "resolved_at"), expected)


def test_future_event_time_does_not_mark_other_rows_late(folder):
    flow = ChannelHealthFlow(folder)
    new_year = {"txn_timestamp": "2025-01-01 00:30:00"}
    apply_batches(
        flow,
        [delivery(1, 0) | {"txn_timestamp": "2035-01-01"}],
        [delivery(2, 2) | new_year, delivery(3, 3) | new_year],
    )
    expected = [(day(0), 1, 1), (datetime(2035, 1, 1), 1, 0)]
    assert_same_rows(
        flow.read().select("window_start", "transaction_count", "late_count"), expected
    )


def test_activity_is_attributed_to_current_owner_of_late_arriving_account(
    spark, folder
):
    flow = CustomerMartFlow(folder)
    next_partition_key = IDS_PER_PARTITION

    def apply_batch(commit: int, **rows_by_feed: list[dict]) -> None:
        feed_dfs = {
            feed: make_bronze_df(spark, feed, *rows_by_feed.get(feed.name, []))
            for feed in flow.FEEDS
        }
        flow.apply(flow.combine(feed_dfs), commit)

    def select_metrics(mart_df):
        return mart_df.select(
            "customer_id", "total_transactions", "last_transaction_date"
        )

    apply_batch(
        0,
        customers=[{"customer_id": key} for key in (1, 2, next_partition_key)],
        transactions=[{"txn_timestamp": "2025-01-01"}],
    )
    apply_batch(1, accounts=[{"customer_id": 1, "ingest_datetime": day(1)}])
    assert_same_rows(
        select_metrics(flow.read()),
        [("1", 1, day(0)), ("2", 0, None), (str(next_partition_key), 0, None)],
    )

    apply_batch(2, accounts=[{"customer_id": 2, "ingest_datetime": day(2)}])
    rewritten_df = spark.read.parquet((flow.table.location / "commit=2.0").uri)
    assert_same_rows(select_metrics(rewritten_df), [("1", 0, None), ("2", 1, day(0))])


def test_batch_prunes_unaffected_customer_and_account_partitions(
    spark, folder, tmp_path
):
    flow = CustomerMartFlow(folder)
    next_partition_key = IDS_PER_PARTITION

    def apply_batch(commit: int, **rows_by_feed: list[dict]) -> None:
        feed_dfs = {
            feed: make_bronze_df(spark, feed, *rows_by_feed.get(feed.name, []))
            for feed in flow.FEEDS
        }
        flow.apply(flow.combine(feed_dfs), commit)

    accounts = [
        {"account_id": key, "customer_id": key} for key in (1, 2, next_partition_key)
    ]
    apply_batch(
        0,
        customers=[{"customer_id": key} for key in (1, 2, next_partition_key)],
        accounts=accounts,
    )
    # Corrupt the unaffected partition's files so that any attempt to read them fails.
    unaffected_files = list(tmp_path.glob("*/commit=0.0/key_block=1/*.parquet"))
    assert {file.parents[2].name for file in unaffected_files} >= {
        "accounts",
        "accounts_by_owner",
        "customers",
        "data",
    }
    for file in unaffected_files:
        file.write_text("spoiled")

    reassigned_account = {"account_id": 1, "customer_id": 2, "ingest_datetime": day(1)}
    apply_batch(1, accounts=[reassigned_account], transactions=[{"account_id": 1}])
    rewritten_df = spark.read.parquet((flow.table.location / "commit=1.0").uri)
    metrics_df = rewritten_df.select(
        "customer_id", "account_count", "total_transactions"
    )
    assert_same_rows(metrics_df, [("1", 0, 0), ("2", 2, 1)])


def test_outlier_date_rewrites_only_affected_days_and_late_debit_merges_sessions_across_midnight(
    spark, folder
):
    def make_debits(first_id: int, *timestamps: datetime) -> list[dict]:
        numbered = enumerate(timestamps, first_id)
        return [
            {"txn_id": txn_id, "txn_type": "DEBIT", "txn_timestamp": str(ts)}
            for txn_id, ts in numbered
        ]

    flow = DebitBurstFlow(folder, least_debits=3)
    minute = timedelta(minutes=1)
    history = make_debits(
        10, *map(day, range(0, 200, 40)), day(300) - 6 * minute, day(300) + 4 * minute
    )
    apply_batches(
        flow, history, make_debits(1, datetime(1970, 1, 1), day(300) - minute)
    )
    assert_same_rows(
        flow.read().select("burst_start", "debit_count"), [(day(300) - 6 * minute, 3)]
    )
    assert spark.read.parquet((flow.table.location / "commit=1.0").uri).count() == 3
