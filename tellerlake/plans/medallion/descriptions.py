"""Catalog comments and tags for the bronze, silver and gold tables."""

from __future__ import annotations

from tellerlake.plans.feeds import ACCOUNTS, BRANCHES, CUSTOMERS, FEEDS, TRANSACTIONS
from tellerlake.sources.catalog import TableDescription

LAYER_TAGS = {
    "bronze": {"quality": "bronze", "layer": "bronze", "source_format": "csv"},
    "silver": {"quality": "silver", "layer": "silver"},
    "gold": {},
}

COMMENTS = {
    **{
        feed.bronze_name: f"The {feed.name} feed as delivered, with file and load time"
        for feed in FEEDS
    },
    BRANCHES.silver_name: "Every version of each branch, with its period of validity",
    CUSTOMERS.silver_name: "Every version of each customer, masked, with its period of validity",
    ACCOUNTS.silver_name: "The latest valid record of each account",
    TRANSACTIONS.silver_name: "The first valid delivery of each transaction",
    "transaction_summary": "Transactions per month, type and channel category",
    "account_summary": "Accounts and balances per type, segment and region",
    "account_summary_current": "Accounts and balances per type, segment and present region",
    "branch_summary": "Accounts, balances and transaction volume per branch",
    "branch_summary_current": "Accounts, balances and transaction volume per branch, under its present name",
    "customer_360": "Holdings and activity per customer version",
    "customer_360_current": "Holdings and activity per customer",
}


def description(layer: str, table_name: str) -> TableDescription:
    return TableDescription(COMMENTS[table_name], LAYER_TAGS[layer])
