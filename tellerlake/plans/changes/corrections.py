"""Transactions with the status and amount corrections that silver omits because it keeps only the first record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.jobs import job
from tellerlake.operators.records import LINEAGE_COLUMNS
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds import TRANSACTIONS
from tellerlake.sources.location import Location
from tellerlake.sources.scratch import scratch
from tellerlake.sources.tables import KeyedTable
from tellerlake.streaming.flow import Flow


def _select_latest_and_first(rows: DataFrame) -> DataFrame:
    """Return the latest record per transaction, preferring a final status over PENDING.

    `first_delivery` holds the earliest record, or null if it is the same as the selected one.
    """
    order_cols = TRANSACTIONS.delivery_order(rows.drop("first_delivery"))
    latest = F.max(
        F.struct(F.expr("status != 'PENDING'"), F.struct(*order_cols).alias("delivery"))
    )["delivery"]
    return (
        rows.groupBy("txn_id")
        .agg(
            latest.alias("latest"),
            F.min(F.coalesce("first_delivery", F.struct(*order_cols))).alias("first"),
        )
        .selectExpr("txn_id", "latest.*", "nullif(first, latest) AS first_delivery")
    )


class LatestStatusFlow(Flow):
    """Upserts corrected transactions. The merge uses only min and max, so it is order-independent and idempotent."""

    def __init__(self, location: Location):
        super().__init__(location)
        self.table = KeyedTable(location / "data", ["txn_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = TRANSACTIONS.validate(stream_df)
        # As in the table, null marks a row as its own first delivery. This avoids sorting a second copy of the row.
        return valid_df.withColumn(
            "first_delivery",
            F.when(F.lit(False), F.struct(*TRANSACTIONS.delivery_order(valid_df))),
        )

    def apply(self, batch_df: DataFrame, commit: int) -> None:
        self.table.merge(commit, batch_df, _select_latest_and_first)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *TRANSACTIONS.schema,
            *LINEAGE_COLUMNS,
            "coalesce(first_delivery.status, status) AS first_status",
            "coalesce(first_delivery.amount, amount) AS first_amount",
            "(status != first_delivery.status OR amount != first_delivery.amount) IS TRUE AS was_corrected",
        )


@job
def transactions_latest_status(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Upsert the latest status and amount of each transaction. A final status never reverts to PENDING."""
    location = scratch(spark, "latest_transactions", table_path)
    feed_session = open_bank(spark, data_dir).session_for(TRANSACTIONS)
    LatestStatusFlow(Location(feed_session, location.uri)).run(
        open_bank(feed_session, data_dir).raw_stream(TRANSACTIONS)
    )
    return LatestStatusFlow(location).read()
