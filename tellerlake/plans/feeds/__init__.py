"""Schemas and bronze-to-silver business rules for the bank's four source feeds."""

from tellerlake.plans.feeds.accounts import ACCOUNTS
from tellerlake.plans.feeds.branches import BRANCHES
from tellerlake.plans.feeds.customers import CUSTOMERS
from tellerlake.plans.feeds.feed import Feed
from tellerlake.plans.feeds.transactions import TRANSACTIONS

FEEDS = (BRANCHES, CUSTOMERS, ACCOUNTS, TRANSACTIONS)

__all__ = ["ACCOUNTS", "BRANCHES", "CUSTOMERS", "FEEDS", "TRANSACTIONS", "Feed"]
