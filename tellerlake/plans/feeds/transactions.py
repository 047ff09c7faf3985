"""The transactions feed. Silver deduplicates by `txn_id`, keeping the first valid record."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerlake.functions.dates import month_name
from tellerlake.functions.labels import label_by_range, label_by_membership, flag
from tellerlake.functions.parsing import read_decimal, read_time
from tellerlake.functions.text import upper_code
from tellerlake.operators.expectations import DROP, Rule
from tellerlake.operators.winners import first_per_key
from tellerlake.plans.feeds.feed import Feed

# Business-defined categories for transaction type, amount, hour, day of the week (Sunday is 1) and channel.
DIRECTIONS = {"OUTBOUND": ["DEBIT"], "INBOUND": ["CREDIT"]}
AMOUNT_SEGMENTS = {
    "Micro": ("<=", 500),
    "Small": ("<=", 2500),
    "Medium": ("<=", 10000),
    "Large": ("<=", 50000),
}
TIME_PERIODS = {
    "Morning": range(6, 12),
    "Afternoon": range(12, 17),
    "Evening": range(17, 21),
}
DAY_TYPES = {"Weekend": [1, 7]}
CHANNEL_CATEGORIES = {
    "Digital Payment": ["UPI", "NET_BANKING"],
    "Bank Transfer": ["IMPS", "NEFT", "RTGS"],
    "Card Payment": ["POS"],
    "Cash Withdrawal": ["ATM"],
}

HAS_VALID_STATUS = "status IN ('SUCCESS', 'FAILED', 'PENDING')"
# Successful transactions with a known timestamp. Most reports use this filter.
IS_POSTED = "status = 'SUCCESS' AND txn_timestamp IS NOT NULL"
IS_OUTBOUND = "transaction_direction = 'OUTBOUND'"
HAS_DIRECTION = "transaction_direction != 'UNKNOWN'"


def _derive_columns(as_of: Column) -> dict[str, Column]:
    txn_timestamp = F.col("txn_timestamp")
    return {
        "transaction_direction": label_by_membership(
            F.col("txn_type"), DIRECTIONS, "UNKNOWN"
        ),
        "amount_segment": label_by_range(F.col("amount"), AMOUNT_SEGMENTS, "High"),
        "transaction_time_period": label_by_membership(
            F.hour(txn_timestamp), TIME_PERIODS, "Night"
        ),
        "transaction_day_type": label_by_membership(
            F.dayofweek(txn_timestamp), DAY_TYPES, "Weekday"
        ),
        "transaction_year": F.year(txn_timestamp),
        "transaction_month": F.month(txn_timestamp),
        "transaction_month_name": month_name(txn_timestamp),
        "channel_category": label_by_membership(
            F.col("channel"), CHANNEL_CATEGORIES, "Other"
        ),
        "is_successfull": flag(F.col("status") == "SUCCESS"),
    }


TRANSACTIONS = Feed(
    name="transactions",
    schema={
        "txn_id": "bigint",
        "account_id": "bigint",
        "amount": "string",
        "txn_timestamp": "string",
        "txn_type": "string",
        "channel": "string",
        "status": "string",
    },
    id_types={"txn_id": "bigint", "account_id": "bigint"},
    readers={
        "amount": partial(read_decimal, data_type="decimal(10,2)"),
        "txn_timestamp": read_time,
    },
    cleaners={"txn_type": upper_code, "channel": upper_code, "status": upper_code},
    required=f"account_id IS NOT NULL AND amount > 0 AND {HAS_VALID_STATUS}",
    derive=_derive_columns,
    rules=(
        Rule("txn_id is not null", "txn_id IS NOT NULL", DROP),
        Rule("amount is positive", "amount > 0"),
        Rule("account_id is not null", "account_id IS NOT NULL"),
        Rule("status is valid", HAS_VALID_STATUS),
    ),
    keep=first_per_key,
)
