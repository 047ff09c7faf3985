"""Stored pre-aggregates of silver transactions, so that a gold refresh reads only new transactions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tellerlake.operators.totals import add_up
from tellerlake.plans.gold.rollups import (
    MART_INPUTS,
    TRANSACTION_GROUP_KEYS,
    aggregate_account_activity,
    transaction_totals,
)
from tellerlake.session import run_in_parallel
from tellerlake.sources.location import Location
from tellerlake.sources.tables import KeyedTable
from tellerlake.streaming.backlog import StreamSourceTable
from tellerlake.streaming.flow import Flow


class SubtotalsFlow(Flow):
    """Aggregates the silver transaction stream by mart group into `table` and by account id into `per_account`.

    The marts need no other transaction data. Loads never update a stored transaction, so the sums stay exact.
    Neither grouping depends on a dimension, so owner and branch changes do not affect them.
    """

    def __init__(self, location: Location):
        super().__init__(location)
        self.table = KeyedTable(location / "per_group", TRANSACTION_GROUP_KEYS)
        self.per_account = KeyedTable(location / "per_account", ["account_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*MART_INPUTS)

    def apply(self, batch: DataFrame, commit: int) -> None:
        def merge_group_totals() -> None:
            self.table.merge(
                commit,
                transaction_totals(batch),
                partial(add_up, keys=TRANSACTION_GROUP_KEYS),
            )

        def merge_account_activity() -> None:
            merge_fn = partial(
                add_up, keys=["account_id"], greatest=["last_transaction_at"]
            )
            self.per_account.merge(commit, aggregate_account_activity(batch), merge_fn)

        run_in_parallel(self.spark, [merge_group_totals, merge_account_activity])

    def recount(self, silver: StreamSourceTable) -> None:
        """Recompute all subtotals after a repair has deleted transactions from silver."""
        self.run(silver.backlog())
        totals = {
            self.table: transaction_totals(silver.read()),
            self.per_account: aggregate_account_activity(silver.read()),
        }
        run_in_parallel(
            self.spark, (partial(table.repair_all, df) for table, df in totals.items())
        )
