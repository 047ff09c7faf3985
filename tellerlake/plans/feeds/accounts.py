"""The accounts feed. Silver keeps the latest valid record for each account (SCD Type 1)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.dates import completed_years
from tellerlake.functions.labels import label_by_range, label_by_membership, flag
from tellerlake.functions.parsing import read_date, read_decimal
from tellerlake.functions.text import title_case, upper_code
from tellerlake.operators.expectations import DROP, Rule
from tellerlake.operators.winners import last_per_key
from tellerlake.plans.feeds.feed import Feed

# Business-defined account categories and balance segments.
ACCOUNT_CATEGORIES = {
    "Retail": ["Savings", "Salary"],
    "Business": ["Current"],
    "Investment": ["Fixed Deposit"],
}
BALANCE_SEGMENTS = {
    "Low": ("<=", 50000),
    "Medium": ("<", 250000),
    "High": ("<", 500000),
}

HAS_VALID_STATUS = "status IN ('ACTIVE', 'DORMANT', 'CLOSED')"
IS_OPEN = "status != 'CLOSED'"


def _derive_columns(as_of: Column) -> dict[str, Column]:
    return {
        "account_category": label_by_membership(
            F.col("account_type"), ACCOUNT_CATEGORIES, "Other"
        ),
        "balance_segment": label_by_range(
            F.col("balance"), BALANCE_SEGMENTS, "Premium"
        ),
        "account_age_years": completed_years("opened_date", as_of),
        "is_active": flag(F.col("status") == "ACTIVE"),
    }


def with_numeric_id(accounts_df: DataFrame) -> DataFrame:
    """Cast `account_id` from string to bigint to match the join key type in silver transactions."""
    return accounts_df.withColumn(
        "account_id", F.expr("try_cast(account_id AS BIGINT)")
    )


ACCOUNTS = Feed(
    name="accounts",
    schema={
        "account_id": "bigint",
        "customer_id": "bigint",
        "balance": "string",
        "opened_date": "string",
        "account_type": "string",
        "currency": "string",
        "branch_code": "string",
        "status": "string",
    },
    id_types={"account_id": "string", "customer_id": "string"},
    readers={
        "balance": partial(read_decimal, data_type="decimal(18,2)"),
        "opened_date": read_date,
    },
    cleaners={
        "account_type": title_case,
        "currency": upper_code,
        "branch_code": upper_code,
        "status": upper_code,
    },
    required=f"customer_id IS NOT NULL AND balance >= 0 AND {HAS_VALID_STATUS}",
    derive=_derive_columns,
    rules=(
        Rule("account_id is not null", "account_id IS NOT NULL", DROP),
        Rule("status is valid", HAS_VALID_STATUS),
    ),
    keep=last_per_key,
)
