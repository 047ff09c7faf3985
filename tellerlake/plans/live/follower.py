"""Shared execution and deduplication logic for flows that consume bronze transactions."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tellerlake.plans.bank import Bank
from tellerlake.plans.feeds import TRANSACTIONS
from tellerlake.sources.location import Location
from tellerlake.sources.scratch import scratch
from tellerlake.sources.tables import AppendTable, id_partition_expr
from tellerlake.streaming.dedup import unseen
from tellerlake.streaming.flow import Flow

# Split a backfill into at least this many batches (more for large inputs), so an interruption loses only one batch.
MIN_BACKFILL_BATCHES = 3


def get_min_batches(flow: Flow) -> int:
    return 1 if flow.table.exists() else MIN_BACKFILL_BATCHES


def run_transaction_flow(
    flow_factory: Callable[[Location], Flow], bank: Bank, table_path: str | None
) -> DataFrame:
    """Update the flow at `table_path` from bronze, or backfill a new one if no path is given, and return its result."""
    flow = flow_factory(scratch(bank.spark, "backfill", table_path))
    return flow.run(
        bank.raw_loads(TRANSACTIONS, flow.location, get_min_batches(flow))
    ).read()


def get_seen_transactions_table(location: Location) -> AppendTable:
    return AppendTable(location, id_partition_expr(TRANSACTIONS.key))


def append_unseen_transactions(
    seen_table: AppendTable, raw_df: DataFrame, columns: Sequence[str], commit: int
) -> DataFrame:
    """Append and return the valid transactions not yet in `seen_table`. Replaying a commit returns the same rows.

    Only `txn_id` and the given silver columns are kept.
    """
    deduplicated_df = TRANSACTIONS.reduce(TRANSACTIONS.validate(raw_df))
    new_transactions = unseen(
        deduplicated_df, seen_table, commit, TRANSACTIONS.keys_of(raw_df)
    )
    seen_table.append(
        commit,
        TRANSACTIONS.classify(new_transactions).selectExpr(TRANSACTIONS.key, *columns),
    )
    return seen_table.read_commit(commit)


class IncrementalTransactionFlow(Flow):
    """Reads bronze transactions in load order and calls `update` with the rows that silver would append.

    No watermark is used: rows can arrive months late, and a single row dated 2035 would permanently close every window.
    """

    columns: Sequence[str]
    """The silver columns that `update` requires in addition to `txn_id`."""

    def __init__(self, location: Location):
        super().__init__(location)
        self._seen = get_seen_transactions_table(location / "seen")

    def apply(self, batch: DataFrame, commit: int) -> None:
        self.update(
            append_unseen_transactions(self._seen, batch, self.columns, commit), commit
        )

    @abstractmethod
    def update(self, transactions: DataFrame, commit: int) -> None:
        """Update the table with a batch of new transactions."""
