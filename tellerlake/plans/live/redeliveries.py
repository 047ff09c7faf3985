"""Flows that match redeliveries of a transaction within an ingest-time interval. They require complete loads, in order."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.jobs import job
from tellerlake.operators.unions import union_all
from tellerlake.operators.winners import first_per_key
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds import TRANSACTIONS
from tellerlake.plans.live.follower import (
    run_transaction_flow,
    get_seen_transactions_table,
)
from tellerlake.session import cached, run_in_parallel
from tellerlake.sources.location import Location
from tellerlake.sources.tables import AppendTable, SnapshotTable
from tellerlake.streaming.dedup import unseen
from tellerlake.streaming.flow import Flow


def _max_ingest_time(batch: DataFrame) -> Column:
    """Return the latest ingest time in the batch, including invalid rows."""
    return F.timestamp_micros(
        F.lit(batch.agg(F.unix_micros(F.max("ingest_datetime"))).first()[0])
    )


class BoundedDedupFlow(Flow):
    """Emits a transaction unless it was seen within the preceding `ttl`. Each occurrence resets the TTL.

    The state table `memory` holds the last-seen time of unexpired ids only, so it does not grow with history.
    """

    def __init__(self, location: Location, ttl: timedelta = timedelta(days=7)):
        super().__init__(location)
        self.table = AppendTable(location / "data")
        self.memory = SnapshotTable(location / "memory")
        self.span = ttl

    def apply(self, batch: DataFrame, commit: int) -> None:
        valid_df = TRANSACTIONS.validate(batch)
        deduplicated_df = first_per_key(
            valid_df,
            ["txn_id", "ingest_datetime"],
            TRANSACTIONS.delivery_order(valid_df),
        )
        ingest_time = F.col("ingest_datetime")
        ttl = F.lit(self.span)
        window = Window.partitionBy("txn_id").orderBy(ingest_time, "is_new")
        timeline = union_all(
            [
                deduplicated_df.withColumn("is_new", F.lit(True)),
                self.memory.before(commit),
            ]
        ).withColumns(
            {
                "seen_before": F.lag(ingest_time).over(window),
                "seen_after": F.lead(ingest_time).over(window),
            }
        )

        should_emit = F.col("is_new") & (
            F.isnull("seen_before") | (ingest_time > F.col("seen_before") + ttl)
        )
        should_retain = F.isnull("seen_after") & (
            ingest_time + ttl >= F.coalesce(_max_ingest_time(batch), ingest_time)
        )
        with cached(timeline):
            output_df = timeline.filter(should_emit)
            state_df = timeline.filter(should_retain)
            write_output = partial(
                self.table.append, commit, output_df.select(*valid_df.columns)
            )
            write_state = partial(
                self.memory.replace, commit, state_df.select("txn_id", ingest_time)
            )
            run_in_parallel(self.spark, [write_output, write_state])


class SettlementFlow(Flow):
    """Tracks each pending payment until it receives a final status within `timeout` or becomes overdue.

    Both outcomes are terminal and are appended to `closed`. Only the few open payments in `table` are rewritten.
    """

    def __init__(self, location: Location, timeout: timedelta = timedelta(days=7)):
        super().__init__(location)
        self.table = SnapshotTable(location / "open")
        self.closed = get_seen_transactions_table(location / "closed")
        self.patience = timeout

    def apply(self, batch: DataFrame, commit: int) -> None:
        valid_df = TRANSACTIONS.validate(batch)
        pending_df = TRANSACTIONS.reduce(
            valid_df.filter("status = 'PENDING'")
        ).selectExpr(
            "txn_id", "account_id", "amount", "channel", "ingest_datetime AS pending_at"
        )
        unresolved_df = unseen(
            pending_df, self.closed, commit, TRANSACTIONS.keys_of(batch)
        )
        if (open_df := self.table.before(commit)) is not None:
            unresolved_df = unresolved_df.join(open_df, "txn_id", "left_anti").union(
                open_df.select(*pending_df.columns)
            )
        with cached(
            self._settle(
                unresolved_df,
                valid_df.filter("status != 'PENDING'"),
                _max_ingest_time(batch),
            )
        ) as payments:
            self.closed.append(commit, payments.filter("outcome != 'OPEN'"))
            self.table.replace(commit, payments.filter("outcome = 'OPEN'"))

    def read(self) -> DataFrame:
        return self.closed.read().union(self.table.read())

    def _settle(
        self, unresolved_df: DataFrame, finalized_df: DataFrame, max_ingest_time: Column
    ) -> DataFrame:
        deduplicated_df = first_per_key(
            finalized_df,
            ["txn_id", "ingest_datetime"],
            TRANSACTIONS.delivery_order(finalized_df),
        )
        settlements = deduplicated_df.selectExpr(
            "txn_id AS answered_id", "ingest_datetime AS answered_at", "status"
        )
        deadline = F.col("pending_at") + F.lit(self.patience)
        join_condition = F.expr("txn_id = answered_id") & F.col("answered_at").between(
            F.col("pending_at"), deadline
        )
        default_outcome = F.when(max_ingest_time > deadline, "OVERDUE").otherwise(
            "OPEN"
        )
        return (
            unresolved_df.join(settlements, join_condition, "left")
            .groupBy(*unresolved_df.columns)
            .agg(
                F.coalesce(F.min_by("status", "answered_at"), default_outcome).alias(
                    "outcome"
                ),
                F.min("answered_at").alias("resolved_at"),
            )
        )


@job
def stream_bounded_dedup(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Deduplicate the transaction stream with a seven-day TTL to keep its state bounded."""
    return run_transaction_flow(
        BoundedDedupFlow, open_bank(spark, data_dir), table_path
    )


@job
def stream_pending_settlement(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Match pending payments with their final status, and report those that stay unresolved for a week.

    `outcome` is SUCCESS or FAILED if settled within the week. Otherwise it is OPEN until the deadline, then OVERDUE.
    """
    return run_transaction_flow(SettlementFlow, open_bank(spark, data_dir), table_path)
