"""Boundary tests for the business rules of the four feeds, with hand-computed expected values.

All names, tax IDs and phone numbers are synthetic.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.plans.feeds import ACCOUNTS, BRANCHES, CUSTOMERS, TRANSACTIONS, Feed
from tests.support import make_bronze_df, to_tuples

AS_OF = date(2025, 6, 30)


def staged(spark, feed: Feed, *overrides: dict) -> DataFrame:
    return feed.stage(make_bronze_df(spark, feed, *overrides), AS_OF)


LABEL_CASES = [
    (
        TRANSACTIONS,
        "txn_type",
        "transaction_direction",
        {" debit": "OUTBOUND", "Credit": "INBOUND", None: "UNKNOWN"},
    ),
    (
        TRANSACTIONS,
        "amount",
        "amount_segment",
        {"500": "Micro", "500.01": "Small", "2500": "Small"},
    ),
    (
        TRANSACTIONS,
        "amount",
        "amount_segment",
        {"10000": "Medium", "50000": "Large", "50000.01": "High"},
    ),
    (
        TRANSACTIONS,
        "txn_timestamp",
        "transaction_time_period",
        {
            "2024-01-08 05:59:59": "Night",
            "2024-01-08 06:00:00": "Morning",
            "2024-01-08 11:59:59": "Morning",
            "2024-01-08 12:00:00": "Afternoon",
            "2024-01-08 17:00:00": "Evening",
            "2024-01-08 20:59:59": "Evening",
            "2024-01-08 21:00:00": "Night",
            None: "Night",
        },
    ),
    (
        TRANSACTIONS,
        "txn_timestamp",
        "transaction_day_type",
        {
            "2024-01-06": "Weekend",
            "2024-01-07": "Weekend",
            "2024-01-08": "Weekday",
            None: "Weekday",
        },
    ),
    (
        TRANSACTIONS,
        "channel",
        "channel_category",
        {"net_banking": "Digital Payment", "net banking": "Other"},
    ),
    (
        TRANSACTIONS,
        "channel",
        "channel_category",
        {"rtgs": "Bank Transfer", "Atm": "Cash Withdrawal", None: "Other"},
    ),
    (
        TRANSACTIONS,
        "status",
        "is_successfull",
        {" success": 1, "PENDING": 0, "FAILED": 0},
    ),
    (
        ACCOUNTS,
        "balance",
        "balance_segment",
        {"0": "Low", "50000": "Low", "50000.01": "Medium"},
    ),
    (
        ACCOUNTS,
        "balance",
        "balance_segment",
        {"249999.99": "Medium", "250000": "High", "500000": "Premium"},
    ),
    (
        ACCOUNTS,
        "account_type",
        "account_category",
        {"SALARY": "Retail", "fixed DEPOSIT": "Investment", None: "Other"},
    ),
    (
        ACCOUNTS,
        "opened_date",
        "account_age_years",
        {"2024-06-30": 1, "2024-07-01": 0, "2025-07-01": -1, "?": None},
    ),
    (
        CUSTOMERS,
        "date_of_birth",
        "age_group",
        {"2007-07-01": "Minor", "2007-06-30": "Young Adult", None: "Senior"},
    ),
    (
        CUSTOMERS,
        "date_of_birth",
        "age_group",
        {"1994-06-30": "Adult", "1959-07-01": "Mature", "1959-06-30": "Senior"},
    ),
    (
        CUSTOMERS,
        "pan_number",
        "is_pan_valid",
        {" abcde1234f": 1, "ABC123456Z": 0, None: 0},
    ),
    (
        CUSTOMERS,
        "phone_number",
        "phone_number",
        {"55500-01234": "******1234", "+91 55500-01234": "915550001234"},
    ),
    (CUSTOMERS, "first_name", "full_name", {"mary-ANN": "Mary-ann", None: ""}),
    (
        BRANCHES,
        "branch_name",
        "branch_type",
        {"central main": "Main", "HITECH gate": "Technology", "domain": "Other"},
    ),
    (BRANCHES, "branch_code", "branch_code", {" br1 ": "br1", " ": ""}),
]


@pytest.mark.parametrize(
    ("feed", "source", "target", "cases"),
    LABEL_CASES,
    ids=[case[2] for case in LABEL_CASES],
)
def test_derived_columns_at_boundary_values(spark, feed, source, target, cases):
    staged_df = staged(spark, feed, *({source: value} for value in cases))
    assert [value for (value,) in to_tuples(staged_df.select(target))] == list(
        cases.values()
    )


def test_invalid_transactions_are_rejected(spark):
    invalid_rows = [
        {"txn_id": None},
        {"account_id": None},
        {"amount": "0.004"},
        {"amount": "n/a"},
        {"status": "SUCCESS\t"},
    ]
    assert to_tuples(
        staged(spark, TRANSACTIONS, *invalid_rows, {"amount": "0.005"}).select("amount")
    ) == [(Decimal("0.01"),)]


def test_transaction_deduplication_keeps_earliest_valid_record(spark):
    records = [
        {"amount": "-5", "ingest_datetime": datetime(2025, 1, 1)},
        {"status": "SUCCESS", "ingest_datetime": datetime(2025, 1, 3)},
        {"status": "PENDING", "ingest_datetime": datetime(2025, 1, 2)},
    ]
    assert to_tuples(
        TRANSACTIONS.reduce(staged(spark, TRANSACTIONS, *records)).select("status")
    ) == [("PENDING",)]


def test_account_deduplication_keeps_latest_valid_record_including_nulls(spark):
    records = [
        {"balance": "10", "currency": "INR", "ingest_datetime": datetime(2025, 1, 1)},
        {"balance": "20", "currency": None, "ingest_datetime": datetime(2025, 1, 2)},
        {"balance": "-1", "currency": "INR", "ingest_datetime": datetime(2025, 1, 3)},
    ]
    assert to_tuples(
        ACCOUNTS.reduce(staged(spark, ACCOUNTS, *records)).select("balance", "currency")
    ) == [(20, None)]


def test_silver_keeps_extra_bronze_columns_but_drops_rescued_data(spark):
    bronze_df = make_bronze_df(spark, CUSTOMERS, {}).withColumns(
        {"a.b c": F.lit(1), "rescued_data": F.lit("unmasked")}
    )
    columns = CUSTOMERS.reduce(CUSTOMERS.stage(bronze_df)).columns
    assert "a.b c" in columns and "rescued_data" not in columns


def test_strict_feed_fails_on_unparseable_value(spark):
    strict_feed = replace(TRANSACTIONS, strict=True)
    assert (
        strict_feed.stage(
            make_bronze_df(spark, TRANSACTIONS, {"txn_timestamp": None})
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="unreadable value in amount"):
        strict_feed.stage(
            make_bronze_df(spark, TRANSACTIONS, {"amount": "n/a"})
        ).collect()
