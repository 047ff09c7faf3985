"""Tests for the jobs that simulate lake operations, with hand-computed results. All people and tax IDs are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tellerlake.jobs import all_jobs
from tests.odd_bank import write_tables
from tests.support import assert_same_rows, precompute_in_parallel, to_tuples

EARLY = datetime(2025, 7, 1)
LATE = datetime(2025, 7, 5)
# Over 200 bytes in UTF-8, and several times longer when escaped.
LONG_NAME = "लेनदेन_मुंबई_शाखा_जुलाई 100%,+" * 4 + ".csv"
FILES = {
    ("customers", "a.csv", EARLY): [
        "customer_id,first_name,address",
        "1,Ann, 1 High St ",
        "C1,Ann,",
        "2,Bo,",
    ],
    ("customers", "b.csv", LATE): ["customer_id,first_name", "1,Anna"],
    ("transactions", LONG_NAME, EARLY): [
        "txn_id,account_id,amount,status,terminal_no",
        "1,5,2,SUCCESS,007",
    ],
    ("transactions", "b.csv", LATE): [
        "txn_id,account_id,amount,status,remarks",
        "1,5,9,SUCCESS,x",
        "2,5,3,FAILED,y",
    ],
}


@pytest.fixture(scope="module")
def result_of(request, spark, tmp_path_factory):
    lines = [
        (file_name, dataset, line_no, line, arrived_at)
        for (dataset, file_name, arrived_at), file_lines in FILES.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    erasure_requests = [(1, LATE), (1, EARLY), (9, LATE), (None, EARLY)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("drills"),
        landing_lines=lines,
        erasure_requests=erasure_requests,
    )
    yield from precompute_in_parallel(
        request, lambda name: all_jobs()[name](spark, data_dir)
    )


@pytest.mark.parametrize("name", ["lake_named_tables"])
def test_catalog_tables_are_isolated_per_lake(result_of, name):
    rows = {
        (row[0], row[1], row[3]): row[4:] for row in to_tuples(result_of(name=name))
    }
    assert len(rows) == 48
    assert [
        rows[key + ("raw_customers",)]
        for key in [(1, "main"), (1, "side"), (2, "main"), (2, "side")]
    ] == [
        (3, None, 2, 0, EARLY),
        (1, None, 0, 0, LATE),
        (4, None, 2, 0, LATE),
        (1, None, 0, 0, LATE),
    ]
    assert [rows[load_no, "main", "transaction_summary"][:2] for load_no in (1, 2)] == [
        (1, 2),
        (1, 5),
    ]
    assert rows[2, "side", "clean_transactions"] == (2, 12, None, None, LATE)
    assert rows[2, "main", "clean_accounts"] == (0, 0, None, None, None)


@pytest.mark.parametrize("name", ["lake_replication"])
def test_consumer_receives_changes_after_each_load(result_of, name):
    changes_df = result_of(name=name)
    assert (
        changes_df.filter("table_name LIKE 'raw%' AND change_type = 'insert'").count()
        == 7
    )
    assert_same_rows(
        changes_df.filter("table_name LIKE 'clean%'"),
        [
            (1, "clean_customers", EARLY, "insert", "1", "a.csv", EARLY, None, None),
            (1, "clean_customers", EARLY, "insert", "2", "a.csv", EARLY, None, None),
            (
                1,
                "clean_transactions",
                EARLY,
                "insert",
                "1",
                LONG_NAME,
                EARLY,
                Decimal(2),
                None,
            ),
            (2, "clean_customers", LATE, "insert", "1", "b.csv", LATE, None, None),
            (
                2,
                "clean_customers",
                LATE,
                "update_preimage",
                "1",
                "a.csv",
                EARLY,
                None,
                None,
            ),
            (
                2,
                "clean_customers",
                LATE,
                "update_postimage",
                "1",
                "a.csv",
                EARLY,
                None,
                LATE,
            ),
            (
                2,
                "clean_transactions",
                LATE,
                "insert",
                "2",
                "b.csv",
                LATE,
                Decimal(3),
                None,
            ),
        ],
    )


@pytest.mark.parametrize("name", ["schema_migration"])
def test_added_columns_are_populated_for_rows_loaded_before_and_after_migration(
    result_of, name
):
    assert_same_rows(
        result_of(name=name),
        [
            (
                "clean_transactions",
                "1",
                EARLY,
                LONG_NAME,
                7,
                None,
                None,
                None,
                None,
                None,
            ),
            (
                "clean_transactions",
                "2",
                LATE,
                "b.csv",
                None,
                "y",
                None,
                None,
                None,
                None,
            ),
            (
                "clean_customers",
                "1",
                EARLY,
                "a.csv",
                None,
                None,
                None,
                None,
                " 1 High St ",
                None,
            ),
            ("clean_customers", "1", LATE, "b.csv", None, None, None, None, None, None),
            (
                "clean_customers",
                "2",
                EARLY,
                "a.csv",
                None,
                None,
                None,
                None,
                None,
                None,
            ),
        ],
    )


@pytest.mark.parametrize("name", ["customer_erasure"])
def test_erasure_report_covers_every_customer(result_of, name):
    expected = [
        (1, EARLY, 2, 2, 0, 0, 0),
        (2, None, 0, 0, 1, 1, 1),
        (9, LATE, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(result_of(name=name), [*expected, (None, None, 1, 0, 0, 0, 0)])


@pytest.mark.parametrize("name", ["ingest_transactions"])
def test_ingest_preserves_long_non_ascii_file_name(result_of, name):
    assert_same_rows(
        result_of(name=name).select("file_name"), [(LONG_NAME,), ("b.csv",), ("b.csv",)]
    )


@pytest.mark.parametrize("name", ["medallion_full_load"])
def test_full_load_handles_long_file_name(result_of, name):
    assert_same_rows(
        result_of(name=name).select("full_name"), [("Ann",), ("Anna",), ("Bo",)]
    )
