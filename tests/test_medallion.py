"""Test the bronze, silver and gold layers end to end against SQL specifications run on the same CSV records."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tellerlake.jobs import all_jobs
from tellerlake.operators.records import RESCUE_COLUMNS
from tellerlake.plans.bronze.ingest import ingest_archive
from tellerlake.plans.changes.transaction_feed import (
    FeedConsumer,
    CommitVersionFlow,
    transaction_change_feed,
)
from tellerlake.plans.feeds import CUSTOMERS, FEEDS, TRANSACTIONS
from tellerlake.plans.gold.marts import MARTS, customer_360
from tellerlake.plans.medallion import loads
from tellerlake.plans.medallion.continuous import ContinuousLoad
from tellerlake.plans.medallion.lake import CONTROL_COLUMNS, Lake, load_lake
from tellerlake.plans.medallion.publishing import layer_table_catalog
from tellerlake.plans.periods import REPORT_DATE
from tellerlake.plans.silver.backfill import (
    backfill_renamed_column,
    rescued_amount_backfill,
)
from tellerlake.plans.silver.flows import FirstSeenDedupFlow
from tellerlake.sources.archive import land_deliveries, read_archive, restored_files
from tests.odd_bank import write_tables
from tests.support import assert_same_rows, make_bronze_df, run_spec, to_tuples

SILVER_TABLE_NAMES = [feed.silver_name for feed in FEEDS]


def write_expected_bronze(
    output_dir: Path, data_dir: str, with_existing_rows: bool
) -> Path:
    """Write the bank's CSV records as raw tables for use as input to the silver and gold specifications."""
    write_tables(output_dir)
    for feed in FEEDS:
        existing = pq.read_table(f"{data_dir}/{feed.bronze_name}.parquet")
        ingested = (
            run_spec(f"ingest_{feed.name}", data_dir)
            .drop_columns(list(RESCUE_COLUMNS))
            .cast(existing.schema)
        )
        table = (
            pa.concat_tables([existing, ingested]) if with_existing_rows else ingested
        )
        pq.write_table(table, output_dir / f"{feed.bronze_name}.parquet")
    return output_dir


def expected_control_totals(bronze_dir: str | Path) -> list[tuple]:
    tables = [
        (
            "bronze",
            feed.bronze_name,
            pq.read_table(f"{bronze_dir}/{feed.bronze_name}.parquet"),
        )
        for feed in FEEDS
    ]
    tables += [
        ("silver", name, run_spec(name, bronze_dir)) for name in SILVER_TABLE_NAMES
    ]
    tables += [("gold", name, run_spec(name, bronze_dir)) for name in MARTS]
    return [
        (
            layer,
            name,
            table.num_rows,
            (
                pc.sum(table[CONTROL_COLUMNS[name]]).as_py()
                if name in CONTROL_COLUMNS
                else None
            ),
        )
        for layer, name, table in tables
    ]


@pytest.fixture(scope="module")
def landed_bronze(tmp_path_factory, odd_bank) -> Path:
    return write_expected_bronze(
        tmp_path_factory.mktemp("landed"), odd_bank, with_existing_rows=False
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory, odd_bank) -> Iterator[tuple[Lake, str]]:
    """Load the `odd_bank` files in two runs, interrupting the second once, and yield the lake and its landing path."""
    lake_path = str(tmp_path_factory.mktemp("lake"))
    with restored_files(
        read_archive(spark, odd_bank), [feed.name for feed in FEEDS]
    ) as (base_path, deliveries):
        land_deliveries(deliveries[:7])
        load_lake(spark, base_path, lake_path, REPORT_DATE)
        land_deliveries(deliveries[7:])
        loads.interrupt_load(Lake(spark, lake_path, REPORT_DATE), base_path)
        yield load_lake(spark, base_path, lake_path, REPORT_DATE), base_path


@pytest.mark.parametrize("name", [*SILVER_TABLE_NAMES, *MARTS])
def test_lake_table_matches_spec(loaded, landed_bronze, name):
    layers = loaded[0].layers()
    assert_same_rows(
        (layers["silver"] | layers["gold"])[name], run_spec(name, landed_bronze)
    )


def test_lake_counts_each_rule_result_once(loaded, landed_bronze):
    assert_same_rows(loaded[0].rule_counts(), run_spec("quality_report", landed_bronze))


def test_run_without_new_files_writes_nothing(loaded):
    lake, base_path = loaded
    files_before = set(Path(lake.root.uri).rglob("*.parquet"))
    lake.load(base_path)
    assert set(Path(lake.root.uri).rglob("*.parquet")) == files_before


@pytest.mark.parametrize(
    "name",
    [
        "customer_360_current",
        "file_lineage_audit",
        "transactions_point_in_time",
        "account_change_feed",
        "customer_change_feed",
        "stage_branches",
        "stream_transaction_summary",
    ],
)
def test_job_on_lake_matches_spec_on_raw_tables(spark, loaded, landed_bronze, name):
    assert_same_rows(
        all_jobs()[name](spark, loaded[0].root.uri), run_spec(name, landed_bronze)
    )


@pytest.mark.parametrize(
    "name", ["rescued_values", "schema_drift_report", "infer_file_schemas"]
)
def test_file_report_on_lake_matches_spec_on_archive(spark, loaded, odd_bank, name):
    expected = run_spec(name, odd_bank).filter(pc.field("dataset") != "loans")
    assert_same_rows(all_jobs()[name](spark, loaded[0].root.uri), expected)


def test_lake_customer_ages_use_requested_date(spark, loaded, landed_bronze):
    actual_df, expected_df = (
        customer_360(spark, path, date(2040, 6, 30))
        for path in (loaded[0].root.uri, str(landed_bronze))
    )
    assert_same_rows(actual_df, expected_df)


def test_full_load_returns_customer_mart(spark, odd_bank, landed_bronze):
    assert_same_rows(
        loads.medallion_full_load(spark, odd_bank),
        run_spec("customer_360", landed_bronze),
    )


def test_incremental_refresh_matches_full_load_of_existing_and_new_rows(
    spark, tmp_path, odd_bank
):
    combined_dir = write_expected_bronze(tmp_path, odd_bank, with_existing_rows=True)
    mart = loads.medallion_incremental_refresh(spark, odd_bank).toArrow()
    assert_same_rows(mart, run_spec("branch_summary", combined_dir))
    assert mart["branch_code"].to_pylist() == sorted(mart["branch_code"].to_pylist())


def test_restart_matches_control_totals_of_uninterrupted_load(
    spark, odd_bank, landed_bronze
):
    assert_same_rows(
        loads.medallion_restart(spark, odd_bank), expected_control_totals(landed_bronze)
    )


def test_continuous_load_processes_each_record_and_key_exactly_once(
    spark, odd_bank, landed_bronze
):
    totals = {
        name: (count, amount)
        for _, name, count, amount in to_tuples(
            loads.medallion_continuous(spark, odd_bank)
        )
    }
    for layer, name, count, _ in expected_control_totals(landed_bronze):
        if layer == "bronze" or name in ("clean_transactions", "clean_accounts"):
            assert totals[name][0] == count
    assert totals["transaction_summary"][1] == totals["clean_transactions"][1]


def test_continuous_load_uses_wall_clock(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), wall_clock=True)
    started_at = datetime.now(UTC).replace(tzinfo=None)
    with ContinuousLoad(lake, str(tmp_path), every=timedelta(milliseconds=200)) as load:
        (tmp_path / "draft").write_text(
            f"customer_id,date_of_birth\n1,{started_at.date() - timedelta(days=7400)}\n"
        )
        (tmp_path / "draft").rename(tmp_path / "customers" / "a.csv")
        load.catch_up()
    ((ingested_at, processed_at),) = to_tuples(
        lake.silver[CUSTOMERS]
        .table.read()
        .select("ingest_datetime", "process_datetime")
    )
    assert started_at <= ingested_at <= processed_at
    assert to_tuples(
        lake.gold["customer_360"].read().select("customer_id", "customer_age")
    ) == [("1", 20)]
    assert not spark.streams.active


def test_backfill_preserves_existing_silver_rows_and_is_idempotent(
    spark, folder, odd_bank
):
    bronze = ingest_archive(spark, odd_bank, [TRANSACTIONS])[TRANSACTIONS.name].table
    silver = FirstSeenDedupFlow(TRANSACTIONS, folder).run(bronze.stream())
    before_df = silver.read()
    first_df, second_df = (
        backfill_renamed_column(silver, bronze.read(), "amount", "txn_amount")
        for _ in range(2)
    )
    assert not first_df.isEmpty() and second_df.isEmpty()
    assert_same_rows(silver.read(), before_df.union(first_df.drop("process_datetime")))


def test_lake_backfill_updates_marts_and_change_feed_consumer_resumes(spark, tmp_path):
    (tmp_path / "transactions").mkdir()
    lake = Lake(spark, str(tmp_path / "lake"), marts=["transaction_summary"])
    consumer_path = str(tmp_path / "position")
    (tmp_path / "transactions" / "a.csv").write_text(
        "txn_id,account_id,amount,status\n1,1,5,SUCCESS\n"
    )
    (tmp_path / "transactions" / "b.csv").write_text(
        "txn_id,account_id,txn_amount,status\n2,1,7,SUCCESS\n"
    )
    assert to_tuples(
        rescued_amount_backfill(spark, lake.load(str(tmp_path)).root.uri).select(
            "txn_id"
        )
    ) == [(2,)]
    assert to_tuples(
        lake.gold["transaction_summary"].read().select("total_transaction_amount")
    ) == [(12,)]
    for _ in range(2):
        changes_df = transaction_change_feed(
            spark, lake.root.uri, table_path=consumer_path
        )
        assert to_tuples(changes_df.select("txn_id", "read_no")) == [(1, 1)]


def test_consumer_receives_each_commit_once(spark, folder):
    source = CommitVersionFlow(folder / "source")
    received = []
    for commit, txn_id in enumerate([1, 1, 2]):
        row = {"txn_id": txn_id, "ingest_datetime": datetime(2025, 1, commit + 1)}
        source.apply(make_bronze_df(spark, TRANSACTIONS, row), commit)
        received.append(
            to_tuples(
                FeedConsumer(folder / "consumer")
                .poll(source)
                .select("txn_id", "commit_version")
            )
        )
    assert received == [[(1, 1)], [], [(2, 3)]]


@pytest.fixture
def free_names(spark):
    yield
    for layer in ("bronze", "silver", "gold"):
        for table in (
            spark.sql(f"SHOW TABLES IN {layer}").filter("NOT isTemporary").collect()
        ):
            spark.sql(f"DROP TABLE {layer}.{table.tableName}")


def test_republishing_replaces_rows_and_preserves_tags(
    spark, empty_bank, odd_bank, free_names
):
    layer_table_catalog(spark, empty_bank)
    catalog = layer_table_catalog(spark, odd_bank).toArrow()
    tags = {
        "bronze": ("bronze", "bronze", "csv"),
        "silver": ("silver", "silver", None),
        "gold": (None, None, None),
    }
    expected = [
        (layer, name, *tags[layer], count)
        for layer, name, count, _ in expected_control_totals(odd_bank)
    ]
    assert_same_rows(catalog.drop_columns("table_comment"), expected)
    assert all(catalog["table_comment"].to_pylist())
    assert_same_rows(
        spark.table("gold.customer_360"), run_spec("customer_360", odd_bank)
    )


def test_publishes_complete_lake_tables_without_copying_data(
    spark, loaded, landed_bronze, free_names
):
    lake_path = loaded[0].root.uri
    catalog_df = layer_table_catalog(spark, lake_path).select(
        "layer", "table_name", "row_count"
    )
    assert_same_rows(
        catalog_df, [row[:3] for row in expected_control_totals(landed_bronze)]
    )
    for layer, name, _ in to_tuples(catalog_df):
        assert all(
            lake_path in file for file in spark.table(f"{layer}.{name}").inputFiles()
        )
    assert set(RESCUE_COLUMNS) < set(spark.table("bronze.raw_accounts").columns)
    assert all(
        "process_datetime" in spark.table(f"silver.{name}").columns
        for name in SILVER_TABLE_NAMES
    )
