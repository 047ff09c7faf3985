"""Event-time transaction monitors."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.measures import safe_divide
from tellerlake.jobs import job
from tellerlake.operators.sessions import (
    merge_sessions_across_days,
    merge_sessions,
    aggregate_partial_sessions,
)
from tellerlake.operators.totals import add_up
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds.transactions import IS_OUTBOUND
from tellerlake.plans.live.follower import (
    IncrementalTransactionFlow,
    run_transaction_flow,
)
from tellerlake.sources.location import Location
from tellerlake.sources.tables import KeyedTable, date_partition_expr


class ChannelHealthFlow(IncrementalTransactionFlow):
    """Aggregates transaction outcomes by hourly tumbling window and channel category.

    A row ingested more than `grace` after its window ends counts only toward `late_count`. Lateness is based on the
    row's own ingest time, so the result is deterministic and no other row can make it late.
    """

    columns = (
        "txn_timestamp",
        "channel_category",
        "status",
        "amount",
        "ingest_datetime",
    )

    def __init__(self, location: Location, grace: timedelta = timedelta(hours=48)):
        super().__init__(location)
        self.table = KeyedTable(
            location / "data",
            ["window_start", "channel_category"],
            date_partition_expr("window_start"),
        )
        self.grace = grace

    def update(self, transactions: DataFrame, commit: int) -> None:
        is_on_time = F.col("ingest_datetime") <= F.col("window_start") + F.lit(
            timedelta(hours=1) + self.grace
        )
        hourly_totals = (
            transactions.filter("txn_timestamp IS NOT NULL")
            .withColumn("window_start", F.date_trunc("hour", "txn_timestamp"))
            .withColumn("in_time", is_on_time)
            .groupBy(*self.table.keys)
            .agg(
                F.expr("count_if(in_time) AS transaction_count"),
                F.expr("count_if(in_time AND status = 'FAILED') AS failed_count"),
                F.expr("count_if(in_time AND status = 'PENDING') AS pending_count"),
                F.expr("sum(if(in_time, amount, 0.00)) AS total_amount"),
                F.expr("count_if(NOT in_time) AS late_count"),
            )
        )
        self.table.merge(commit, hourly_totals, partial(add_up, keys=self.table.keys))

    def read(self) -> DataFrame:
        metrics = self.table.read().withColumn(
            "failure_rate", safe_divide("failed_count", "transaction_count")
        )
        return metrics.selectExpr("* EXCEPT (late_count)", "late_count")


class DebitBurstFlow(IncrementalTransactionFlow):
    """Sessionizes each account's debits with a maximum `gap`. A burst is a session with at least `least_debits` debits.

    Shorter sessions are stored too, since a late row can merge two of them into a burst. Sessions are stored by day,
    so a batch rewrites only the days around its own rows, and no task processes more than a day of the busiest account.
    """

    columns = (
        "account_id",
        "txn_timestamp",
        "transaction_direction",
        "status",
        "amount",
    )

    def __init__(
        self,
        location: Location,
        gap: timedelta = timedelta(minutes=5),
        least_debits: int = 5,
    ):
        super().__init__(location)
        self.table = KeyedTable(
            location / "data", ["account_id", "day"], date_partition_expr("day")
        )
        self.gap = gap
        self.least_debits = least_debits

    def update(self, transactions: DataFrame, commit: int) -> None:
        debits = transactions.filter(f"{IS_OUTBOUND} AND txn_timestamp IS NOT NULL")
        measures = [
            F.count("*").alias("debit_count"),
            F.count_if(F.col("status") == "FAILED").alias("failed_count"),
            F.sum("amount").alias("total_amount"),
        ]
        partial_sessions = aggregate_partial_sessions(
            debits, "account_id", "txn_timestamp", self.gap, measures
        )
        merge_fn = partial(
            merge_sessions, key="account_id", gap=self.gap, within=["day"]
        )
        self.table.merge(
            commit,
            partial_sessions.withColumn("day", F.to_date("session_start")),
            merge_fn,
        )

    def read(self) -> DataFrame:
        sessions = merge_sessions_across_days(self.table.read(), "account_id", self.gap)
        bursts = sessions.filter(F.col("debit_count") >= self.least_debits)
        return bursts.withColumnsRenamed(
            {"session_start": "burst_start", "session_end": "burst_end"}
        )


@job
def stream_channel_health(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Monitor payment failures per channel category in hourly windows, and count late-arriving rows.

    A row is late if it was ingested more than 48 hours after the end of its window.
    """
    return run_transaction_flow(
        ChannelHealthFlow, open_bank(spark, data_dir), table_path
    )


@job
def stream_debit_bursts(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Detect five or more debits on one account in quick succession, regardless of how late they arrive."""
    return run_transaction_flow(DebitBurstFlow, open_bank(spark, data_dir), table_path)
