"""Tests for lake catalog names, replication and repairs against hand-computed results. All PII is synthetic."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tellerlake.operators.joins import bloom_prefilter
from tellerlake.plans.feeds import ACCOUNTS, BRANCHES, CUSTOMERS, FEEDS, TRANSACTIONS
from tellerlake.plans.medallion import repairs
from tellerlake.plans.medallion.lake import CONTROL_COLUMNS, Lake
from tellerlake.plans.medallion.replication import Replica
from tellerlake.plans.periods import REPORT_DATE
from tellerlake.plans.silver.flows import create_silver_flow
from tellerlake.sources.location import Location
from tests.odd_bank import write_tables
from tests.support import assert_same_rows, make_bronze_df, make_df, run_spec, to_tuples

HEADERS = {
    BRANCHES: "branch_code,branch_name",
    CUSTOMERS: "customer_id,first_name,pan_number",
    ACCOUNTS: "account_id,customer_id,balance,branch_code,status,rate",
    TRANSACTIONS: "txn_id,account_id,amount,status,terminal,note",
}
# CSV lines delivered for each feed, keyed by day of July.
LINES_BY_DAY = {
    1: {
        BRANCHES: ["B1,Main"],
        CUSTOMERS: [
            "1,Forgotten,AAAAA1111A",
            "2,Early,",
            "C-1,Forgotten,",
            ",Forgotten, aaaaa1111a",
            "C-11,Stays,",
        ],
        ACCOUNTS: ["10,1,100,B1,ACTIVE,3.5", "10,1,100,B1,ACTIVE,4.5"],
        TRANSACTIONS: [
            "1,10,5,SUCCESS,9,a",
            "1,10,5,SUCCESS,007,",
            "4,10,1,SUCCESS,T9,",
        ],
    },
    2: {
        CUSTOMERS: ["2,Faulty,BBBBB2222B", "1,Forgotten,AAAAA1111A,surplus"],
        ACCOUNTS: ["10,1,999,B1,ACTIVE,", "20,2,999,B1,ACTIVE,"],
        TRANSACTIONS: ["2,10,999,SUCCESS,,", "3,20,999,SUCCESS,,"],
    },
    3: {CUSTOMERS: ["2,Late,BBBBB2222B"], TRANSACTIONS: ["2,10,7,SUCCESS,8,"]},
}


def july(day: int) -> datetime:
    return datetime(2025, 7, day)


def load_day(lake: Lake, day: int) -> Lake:
    landing_dir = Path(lake.root.uri).parent
    for feed, records in LINES_BY_DAY[day].items():
        file = landing_dir / feed.name / f"{day}.csv"
        file.parent.mkdir(exist_ok=True)
        file.write_text("\n".join([HEADERS[feed], *records]))
        os.utime(file, (0, july(day).replace(tzinfo=UTC).timestamp()))
    return lake.load(str(landing_dir))


def list_parquet_files(lake: Lake) -> set[Path]:
    return set(Path(lake.root.uri).rglob("*.parquet"))


def assert_replica_in_sync(replica: Replica, lake: Lake) -> None:
    for feed in FEEDS:
        assert_same_rows(
            replica.copies[feed.bronze_name].read(), lake.bronze[feed].read()
        )
        assert_same_rows(
            replica.copies[feed.silver_name].read(), lake.silver[feed].table.read()
        )


def test_lake_load_rollback_migration_and_erasure_end_to_end(spark, tmp_path):
    lake = Lake(
        spark,
        str(tmp_path / "lake"),
        REPORT_DATE,
        marts=["account_summary", "customer_360"],
        prefix="story_",
    )

    def run_query(query: str) -> list[tuple]:
        return to_tuples(spark.sql(f"{query} ORDER BY ALL"))

    def open_replica() -> Replica:
        return Replica(lake, str(tmp_path / "replica"))

    mart_query = "SELECT full_name, total_balance, total_transaction_amount FROM story_gold.customer_360"
    load_day(lake, 1)
    assert run_query(mart_query) == [("Early", 0, 0), ("Forgotten", 100, 6)]
    open_replica().poll()

    account_summary_commits = load_day(lake, 2).gold["account_summary"].commits()
    assert (
        load_day(lake, 3).gold["account_summary"].commits() == account_summary_commits
    )
    assert run_query(mart_query)[-2:] == [("Forgotten", 999, 1005), ("Late", 999, 999)]
    changes_df = (
        open_replica()
        .poll()["clean_accounts"]
        .select("account_id", "change_type", "balance")
    )
    expected_changes = [
        ("10", "update_preimage", 100),
        ("10", "update_postimage", 999),
        ("20", "insert", 999),
    ]
    assert_same_rows(
        changes_df,
        [(key, kind, Decimal(balance)) for key, kind, balance in expected_changes],
    )
    assert all(df.isEmpty() for df in open_replica().poll().values())
    assert_replica_in_sync(open_replica(), lake)

    process_time_query = "SELECT process_datetime FROM story_silver.clean_customers WHERE first_name = 'Late'"
    original_times = run_query(process_time_query)
    loaded_on_july_2 = repairs.loaded_between(date(2025, 7, 2), date(2025, 7, 2))
    repairs.roll_back_loads(lake, loaded_on_july_2)
    assert run_query(mart_query) == [
        ("Early", 0, 0),
        ("Forgotten", 100, 13),
        ("Late", 0, 0),
    ]
    versions = run_query(
        "SELECT first_name, valid_to FROM story_silver.clean_customers"
    )
    assert (
        versions == [("Early", july(3)), ("Forgotten", None), ("Late", None)]
        and run_query(process_time_query) == original_times
    )
    with pytest.raises(RuntimeError, match="made anew"):
        open_replica().poll()

    new_columns = {
        TRANSACTIONS: {"terminal": "bigint"},
        ACCOUNTS: {"rate": "string"},
        BRANCHES: {"never_sent": "int"},
    }
    repairs.promote_rescued_columns(lake, new_columns)
    assert run_query(
        "SELECT txn_id, terminal FROM story_silver.clean_transactions"
    ) == [(1, 7), (2, 8), (4, None)]
    assert run_query("SELECT rate FROM story_silver.clean_accounts") == [("4.5",)]
    assert run_query("SELECT never_sent FROM story_silver.clean_branches") == [(None,)]
    rescued_rows = run_query(
        "SELECT terminal, rescued_data FROM story_bronze.raw_transactions"
    )
    assert rescued_rows == [
        (None, '{"terminal":"T9"}'),
        (7, None),
        (8, None),
        (9, '{"note":"a"}'),
    ]

    erasure_requests_df = make_df(
        spark, "customer_id bigint", [(1,), (1,), (None,), (99,)]
    )
    assert repairs.erase_customers(lake, erasure_requests_df) == []
    assert run_query("SELECT first_name FROM story_bronze.raw_customers") == [
        ("Early",),
        ("Late",),
        ("Stays",),
    ]
    assert not [
        file
        for file in list_parquet_files(lake)
        if "Forgotten" in str(pq.ParquetFile(file).read().to_pylist())
    ]

    files_before = list_parquet_files(lake)
    repairs.roll_back_loads(lake, loaded_on_july_2)
    repairs.promote_rescued_columns(lake, new_columns)
    repairs.erase_customers(lake, erasure_requests_df)
    assert list_parquet_files(lake.load(str(tmp_path))) == files_before

    new_replica = Replica(lake, str(tmp_path / "fresh replica"))
    new_replica.poll()
    assert_replica_in_sync(new_replica, lake)
    for invalid_columns in (
        {"amount": "int"},
        {"Terminal": "bigint"},
        {"amount_segment": "string"},
        {"x": "binary"},
    ):
        with pytest.raises(ValueError):
            repairs.promote_rescued_columns(lake, {TRANSACTIONS: invalid_columns})


def test_remove_if_own_preserves_folder_from_previous_run(spark, tmp_path):
    (tmp_path / "earlier").mkdir()
    source = Location(spark, str(tmp_path)) / "earlier"
    target = Location(spark, str(tmp_path)) / "moved"
    source.move_to(target)
    assert not target.remove_if_own() and target.exists()


def test_month_rollback_preserves_transaction_files_of_other_months(
    spark, folder, like_a_cluster
):
    records = (
        {"txn_id": key, "ingest_datetime": datetime(2025, key % 6 + 1, 2)}
        for key in range(300)
    )
    bronze_df = make_bronze_df(spark, TRANSACTIONS, *records)
    flow = create_silver_flow(TRANSACTIONS, folder)
    flow.apply(bronze_df, 0)
    files_before = set(flow.read().inputFiles())
    loaded_in_march = repairs.loaded_between(date(2025, 3, 1), date(2025, 3, 31))
    flow.rebuild(
        bronze_df.filter(loaded_in_march).select("txn_id"),
        bronze_df.filter(~loaded_in_march),
        ~loaded_in_march,
    )
    assert_same_rows(
        flow.read().select("txn_id"), [(key,) for key in range(300) if key % 6 != 2]
    )
    assert len(files_before - set(flow.read().inputFiles())) == 1 < len(files_before)


@pytest.mark.parametrize(
    ("amounts", "failures"), [(["1", "2"], 1), (["n/a", "2"], 1), (["n/a"], 0), ([], 0)]
)
def test_null_key_counts_as_one_failure_regardless_of_first_accepted_load(
    spark, folder, amounts, failures
):
    null_key_records = (
        {"txn_id": None, "amount": amount, "ingest_datetime": july(day)}
        for day, amount in enumerate(amounts, 1)
    )
    flow = create_silver_flow(TRANSACTIONS, folder)
    flow.apply(make_bronze_df(spark, TRANSACTIONS, {}, *null_key_records), 0)
    counts_df = (
        flow.rule_counts()
        .filter("rule_action = 'drop'")
        .select("passed_count", "failed_count")
    )
    assert to_tuples(counts_df) == [(1, failures)]


def test_bloom_prefilter_is_selective_and_has_no_false_negatives_when_saturated(spark):
    df = spark.range(-5000, 5000)
    keys_df = spark.range(-5000, 5000, 10)
    string_keys_df = keys_df.selectExpr("string(id)")
    assert bloom_prefilter(df, F.col("id"), string_keys_df).count() < 1100
    for num_slots in (1, 64):
        assert keys_df.exceptAll(
            bloom_prefilter(df, F.col("id"), string_keys_df, num_slots)
        ).isEmpty()


def test_load_rollback_reports_diff_against_tables_without_rolled_back_loads(
    spark, odd_bank, tmp_path
):
    first_day = date(2024, 12, 25)
    last_day = date(2025, 1, 1)
    write_tables(tmp_path)
    ingest_date = pc.field("ingest_datetime").cast("date32")
    for feed in FEEDS:
        retained_rows = pq.read_table(f"{odd_bank}/{feed.bronze_name}.parquet").filter(
            (ingest_date < first_day) | (ingest_date > last_day)
        )
        pq.write_table(retained_rows, tmp_path / f"{feed.bronze_name}.parquet")

    expected = []
    for feed in FEEDS:
        key_columns, control_column = [feed.key, "valid_from"], CONTROL_COLUMNS.get(
            feed.silver_name
        )
        new_rows_by_key = {
            tuple(map(row.get, key_columns)): row
            for row in run_spec(feed.silver_name, tmp_path).to_pylist()
        }
        for row in run_spec(feed.silver_name, odd_bank).to_pylist():
            if (
                new_row := new_rows_by_key.get(tuple(map(row.get, key_columns)), {})
            ) != row:
                outcome = (
                    "removed"
                    if not new_row
                    else "extended" if feed.keeps_history else "replaced"
                )
                values = map(
                    new_row.get,
                    ["file_name", "ingest_datetime", control_column, "valid_to"],
                )
                expected.append(
                    (
                        feed.silver_name,
                        str(row[feed.key]),
                        row["ingest_datetime"],
                        outcome,
                        *values,
                    )
                )
    input_mtimes = {file: file.stat().st_mtime_ns for file in Path(odd_bank).iterdir()}
    assert_same_rows(
        repairs.load_rollback(spark, odd_bank, first_day, last_day), expected
    )
    assert {row[3] for row in expected} == {"removed", "extended", "replaced"}
    assert input_mtimes == {
        file: file.stat().st_mtime_ns for file in Path(odd_bank).iterdir()
    }
