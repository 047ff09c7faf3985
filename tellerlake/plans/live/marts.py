"""Incrementally maintained gold tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.jobs import job
from tellerlake.operators.joins import semi_join
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.operators.totals import add_up
from tellerlake.operators.unions import union_all
from tellerlake.plans.bank import Bank, open_bank
from tellerlake.plans.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Feed
from tellerlake.plans.feeds.accounts import with_numeric_id
from tellerlake.plans.gold.rollups import (
    ACTIVITY_INPUTS,
    TOTALS_INPUTS,
    TRANSACTION_GROUP_KEYS,
    aggregate_account_activity,
    summarize_customers,
    transaction_totals,
    with_average_amount,
)
from tellerlake.plans.live.follower import (
    IncrementalTransactionFlow,
    append_unseen_transactions,
    run_transaction_flow,
    get_min_batches,
    get_seen_transactions_table,
)
from tellerlake.plans.periods import REPORT_DATE
from tellerlake.session import cached, run_in_parallel
from tellerlake.sources.location import Location
from tellerlake.sources.scratch import materialize, scratch, workspace
from tellerlake.sources.tables import AppendTable, KeyedTable
from tellerlake.streaming.backlog import CommitBacklog
from tellerlake.streaming.flow import Flow


class TransactionSummaryFlow(IncrementalTransactionFlow):
    """Merges each batch's counts and sums into the transaction mart and recomputes the average per group."""

    columns = (*TOTALS_INPUTS, "ingest_datetime")

    def __init__(self, location: Location):
        super().__init__(location)
        self.table = KeyedTable(location / "data", TRANSACTION_GROUP_KEYS)

    def update(self, transactions: DataFrame, commit: int) -> None:
        totals = transaction_totals(
            transactions, F.max("ingest_datetime").alias("last_changed_at")
        )
        self.table.merge(commit, totals, self._combine)

    @staticmethod
    def _combine(subtotals: DataFrame) -> DataFrame:
        totals = add_up(
            subtotals.drop("average_transaction_amount"),
            TRANSACTION_GROUP_KEYS,
            greatest=["last_changed_at"],
        )
        return with_average_amount(totals).selectExpr(
            "* EXCEPT (last_changed_at)", "last_changed_at"
        )


def build_account_attributes(bank: Bank) -> DataFrame:
    """Return one row per account, keyed by numeric id, with the account, owner and branch attributes used in reports."""
    accounts = with_numeric_id(bank.accounts).select(
        "account_id", "customer_id", "account_category", "currency", "branch_code"
    )
    owners = bank.customers.select("customer_id", "age_group", "kyc_status")
    hot_keys = HotKeys.count(ACCOUNTS.standardize(bank.raw(ACCOUNTS)), "customer_id")
    with_owner = salted_join(accounts, owners, "customer_id", hot_keys)
    with_branch = with_owner.join(
        bank.branches.select("branch_code", "branch_type", "region"),
        "branch_code",
        "left",
    )
    return with_branch.select(*with_owner.columns, "branch_type", "region")


class EnrichmentFlow(IncrementalTransactionFlow):
    """Appends new transactions enriched with `attributes`, using one join per batch for all three dimensions."""

    columns = ("account_id", "txn_timestamp", "amount", "status", "channel_category")

    def __init__(self, location: Location, attributes: DataFrame):
        super().__init__(location)
        self.table = AppendTable(location / "data")
        self._attributes = attributes

    def update(self, transactions: DataFrame, commit: int) -> None:
        hot_keys = HotKeys.count(transactions, "account_id")
        self.table.append(
            commit, salted_join(transactions, self._attributes, "account_id", hot_keys)
        )


class CustomerMartFlow(Flow):
    """Maintains one mart row per customer from the customer, account and transaction streams.

    Activity is keyed by account id rather than owner, so it is retained for late-arriving accounts and follows an
    account when its owner changes. Each batch recomputes only the affected customers' rows. A second copy of the
    accounts is partitioned by owner to avoid full table scans.
    """

    FEEDS = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)

    def __init__(self, location: Location, as_of: date | None = None):
        super().__init__(location)
        self.as_of = as_of
        self.table = KeyedTable(location / "data", ["customer_id"])
        self._latest = {
            feed: KeyedTable(location / feed.name, [feed.key])
            for feed in (CUSTOMERS, ACCOUNTS)
        }
        self._by_owner = KeyedTable(
            location / "accounts_by_owner", ["customer_id", "account_id"]
        )
        self._seen = get_seen_transactions_table(location / "seen")
        self._activity = KeyedTable(location / "activity", ["account_id"])

    @classmethod
    def combine(cls, streams: Mapping[Feed, DataFrame]) -> DataFrame:
        """Union the three bronze streams, with one struct column per feed, so that the mart has a single writer."""
        return union_all(
            streams[feed].select(F.struct("*").alias(feed.name), "ingest_datetime")
            for feed in cls.FEEDS
        )

    def apply(self, batch: DataFrame, commit: int) -> None:
        def extract_feed(feed: Feed) -> DataFrame:
            return batch.filter(f"{feed.name} IS NOT NULL").select(f"{feed.name}.*")

        valid_dfs = {feed: feed.validate(extract_feed(feed)) for feed in self._latest}

        def merge_activity() -> None:
            new_transactions = append_unseen_transactions(
                self._seen, extract_feed(TRANSACTIONS), ACTIVITY_INPUTS, commit
            )
            merge_fn = partial(
                add_up, keys=["account_id"], greatest=["last_transaction_at"]
            )
            self._activity.merge(
                commit, aggregate_account_activity(new_transactions), merge_fn
            )

        customers = self._latest[CUSTOMERS]
        accounts = self._latest[ACCOUNTS]
        activity = self._activity
        merge_customers = partial(
            customers.merge, commit, valid_dfs[CUSTOMERS], CUSTOMERS.latest
        )
        run_in_parallel(
            self.spark,
            [
                merge_customers,
                partial(self._store_accounts, valid_dfs[ACCOUNTS], commit),
                merge_activity,
            ],
        )
        if self.table.before(commit) is None:
            self.table.upsert(
                commit,
                self._mart_rows(customers.read(), accounts.read(), activity.read()),
            )
            return

        updates = with_numeric_id(valid_dfs[ACCOUNTS]), self._seen.read_commit(commit)
        account_ids = union_all(df.select("account_id") for df in updates)
        previous_owners = semi_join(
            with_numeric_id(accounts.near(account_ids, before=commit)),
            account_ids,
            ["account_id"],
        )
        with workspace(self.spark, "affected") as stage:
            customer_ids = stage(
                union_all(
                    df.select("customer_id")
                    for df in (previous_owners, *valid_dfs.values())
                ).distinct()
            )
            customer_accounts = stage(
                self._by_owner.near(customer_ids).join(
                    customer_ids, "customer_id", "left_semi"
                )
            )
            mart_df = self._mart_rows(
                customers.rows_of(customer_ids),
                customer_accounts,
                activity.near(customer_accounts),
            )
            self.table.upsert(commit, mart_df, customer_ids)

    def _store_accounts(self, updates: DataFrame, commit: int) -> None:
        """Merge account updates and move each account from its previous owner's partition to its current owner's."""
        accounts = self._latest[ACCOUNTS]
        accounts.merge(commit, updates, ACCOUNTS.latest)
        if self._by_owner.before(commit, blocks=[0]) is None:
            self._by_owner.upsert(commit, accounts.read())
            return
        with cached(updates.select("account_id").distinct()) as account_ids:
            previous_df = accounts.rows_of(account_ids, before=commit)
            current_df = accounts.rows_of(account_ids)
            self._by_owner.upsert(
                commit, current_df, union_all([previous_df, current_df])
            )

    def _mart_rows(
        self, customers: DataFrame, accounts: DataFrame, activity: DataFrame
    ) -> DataFrame:
        return summarize_customers(
            CUSTOMERS.classify(customers, self.as_of),
            ACCOUNTS.classify(accounts),
            activity,
        )


@job
def stream_transaction_summary(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Incrementally update the monthly transaction mart from the bronze stream."""
    return run_transaction_flow(
        TransactionSummaryFlow, open_bank(spark, data_dir), table_path
    )


@job
def stream_enriched_transactions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    table_path: str | None = None,
) -> DataFrame:
    """Enrich new transactions with account, customer and branch attributes and append them to a wide table."""
    bank = open_bank(spark, data_dir, as_of)
    attributes = materialize(build_account_attributes(bank), "attributes")
    return run_transaction_flow(
        partial(EnrichmentFlow, attributes=attributes), bank, table_path
    )


@job
def stream_customer_360(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    table_path: str | None = None,
) -> DataFrame:
    """Incrementally update the customer mart from three streams, handling owner changes and out-of-order records."""
    bank = open_bank(spark, data_dir)
    flow = CustomerMartFlow(scratch(spark, "backfill", table_path), as_of)
    files = {feed: bank.raw_files(feed) for feed in flow.FEEDS}

    def read_batch(batch_files: Collection[str]) -> DataFrame:
        return flow.combine(
            {
                feed: bank.raw_from(feed, paths.intersection(batch_files))
                for feed, paths in files.items()
            }
        )

    backlog = CommitBacklog(flow.location / "backlog", read_batch).announce_new(
        set().union(*files.values()), get_min_batches(flow)
    )
    return flow.run(backlog).read()
