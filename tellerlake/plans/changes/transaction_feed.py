"""Change feed for the append-only transactions table, and a consumer that tracks its own offset."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.dates import start_of_day
from tellerlake.jobs import job
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds import TRANSACTIONS
from tellerlake.plans.periods import YEAR_START
from tellerlake.plans.silver.flows import FirstSeenDedupFlow
from tellerlake.sources.location import Location
from tellerlake.sources.scratch import scratch
from tellerlake.sources.tables import AppendTable, SnapshotTable
from tellerlake.streaming.backlog import CommitBacklog


class CommitVersionFlow(FirstSeenDedupFlow):
    """Writes silver transactions with their load's sequence number as `commit_version`.

    A load is assigned a version even if it adds no new rows.
    """

    def __init__(self, location: Location):
        super().__init__(TRANSACTIONS, location)
        self.loads = AppendTable(location / "loads")

    def apply(self, batch_df: DataFrame, commit: int) -> None:
        prior_loads_df = self.loads.before(commit)
        prior_load_count = 0 if prior_loads_df is None else prior_loads_df.count()
        load_times_df = batch_df.select("ingest_datetime").distinct()
        # The unpartitioned window is safe because it has only one row per load in the batch.
        version = (
            F.row_number().over(Window.orderBy("ingest_datetime")).cast("bigint")
            + prior_load_count
        )
        self.loads.append(commit, load_times_df.withColumn("commit_version", version))
        super().apply(batch_df, commit)

    def store(self, staged_df: DataFrame, commit: int) -> None:
        super().store(
            staged_df.join(self.loads.read_commit(commit), "ingest_datetime"), commit
        )

    def changes_after(self, commit_version: int) -> DataFrame:
        """Return rows committed after `commit_version`. Parquet statistics let Spark skip earlier batches' files."""
        changes_df = self.table.read().filter(F.col("commit_version") > commit_version)
        return changes_df.selectExpr(
            *self.feed.schema,
            "'insert' AS change_type",
            "commit_version",
            "ingest_datetime AS commit_time",
        )


class FeedConsumer:
    """Consumes each change feed commit exactly once into the `received` table, numbering reads from 1."""

    def __init__(self, location: Location):
        self.received = AppendTable(location / "received")
        self._positions = SnapshotTable(location / "position")

    def position(self) -> int:
        """Return the last consumed commit version, or 0 if there is none."""
        return self._positions.read().first()[0] if self._positions.exists() else 0

    def poll(self, source: CommitVersionFlow) -> DataFrame:
        """Consume and return the commits after the stored offset.

        The new offset is derived from the written rows, so it is correct even if a previous attempt failed partway.
        """
        read_no = max(self._positions.version(), 1)
        offset = self.position()
        self.received.append(
            read_no, source.changes_after(offset).withColumn("read_no", F.lit(read_no))
        )
        consumed_df = self.received.read_commit(read_no)
        self._positions.replace(
            read_no,
            consumed_df.agg(
                F.coalesce(F.max("commit_version"), F.lit(offset)).alias("at")
            ),
        )
        return consumed_df


@job
def transaction_change_feed(
    spark: SparkSession,
    data_dir: str,
    first_read: date = YEAR_START,
    table_path: str | None = None,
) -> DataFrame:
    """Consume the silver transactions change feed, polling once at `first_read` and once after all loads.

    With a `table_path`, the silver table and consumer offset persist, and each call polls once for new commits.
    """
    bank = open_bank(spark, data_dir)
    location = scratch(spark, "transaction_feed", table_path)
    source = CommitVersionFlow(location / TRANSACTIONS.silver_name)
    consumer = FeedConsumer(location / "consumer")
    if table_path:
        consumer.poll(source.run(bank.raw_loads(TRANSACTIONS, source.location)))
    else:
        backlog = CommitBacklog(
            source.location / "backlog", partial(bank.raw_from, TRANSACTIONS)
        )
        is_before_first_read = F.col("ingest_datetime") < start_of_day(first_read)
        for load_filter in (is_before_first_read, ~is_before_first_read):
            consumer.poll(
                source.run(backlog.announce(bank.raw_files(TRANSACTIONS), load_filter))
            )
    return consumer.received.read()
