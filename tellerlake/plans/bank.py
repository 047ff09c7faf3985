"""Read access to the bronze and silver tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.functions.dates import start_of_day
from tellerlake.operators.records import LINEAGE_COLUMNS
from tellerlake.plans.feeds import ACCOUNTS, BRANCHES, CUSTOMERS, TRANSACTIONS, Feed
from tellerlake.plans.feeds.accounts import with_numeric_id
from tellerlake.plans.gold.rollups import aggregate_account_activity, transaction_totals
from tellerlake.plans.layout import bronze_folder, silver_folder
from tellerlake.plans.periods import REPORT_DATE
from tellerlake.plans.silver.flows import create_silver_flow
from tellerlake.session import configure, create_sized_session
from tellerlake.sources.location import Location, literally, reported_path
from tellerlake.sources.tables import scan_parquet
from tellerlake.streaming.backlog import CommitBacklog
from tellerlake.streaming.ingest import IngestFlow

# Micro-batch size limit for order-independent flows, which do not need complete loads in a batch.
BYTES_PER_BATCH = 16 * 2**30


class Bank:
    """A directory of `raw_<feed>.parquet` tables. Silver is derived from them at query time and is not persisted."""

    def __init__(self, folder: Location, as_of: date | None = REPORT_DATE):
        self.folder = folder
        self.spark = configure(folder.spark)
        self.as_of = as_of

    def raw(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(feed.bronze_ddl).parquet(
            (self.folder / f"{feed.bronze_name}.parquet").uri
        )

    def raw_files(self, feed: Feed) -> set[str]:
        return set(map(reported_path, self.raw(feed).inputFiles()))

    def raw_from(self, feed: Feed, files: Collection[str]) -> DataFrame:
        """Read the bronze rows from a subset of `raw_files`."""
        return scan_parquet(
            self.spark,
            StructType.fromDDL(feed.bronze_ddl),
            [literally(file) for file in files],
        )

    def raw_stream(self, feed: Feed) -> DataFrame:
        """Read the bronze rows as a file stream, with no ordering guarantee."""
        # A file stream needs a directory or a glob. The braces make a glob, so single-file tables work too.
        pattern = self.folder / f"{{{feed.bronze_name}.parquet}}"
        reader = self.spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        return reader.schema(feed.bronze_ddl).parquet(pattern.uri)

    def session_for(self, feed: Feed) -> SparkSession:
        """Return a session sized so that the data per task stays bounded as the feed's bronze table grows."""
        stored_bytes = sum(
            Location(self.spark, file).file_size() for file in self.raw_files(feed)
        )
        return create_sized_session(self.spark, self.raw(feed).count(), stored_bytes)

    def raw_loads(
        self, feed: Feed, consumer_dir: Location, min_batches: int = 1
    ) -> CommitBacklog:
        """Return a backlog of complete bronze loads, in load order, for the flow stored in `consumer_dir`."""
        backlog = CommitBacklog(consumer_dir / "backlog", partial(self.raw_from, feed))
        return backlog.announce_new(self.raw_files(feed), min_batches)

    def silver(self, feed: Feed) -> DataFrame:
        return self._derived(feed, feed.reduce)

    def current(self, feed: Feed) -> DataFrame:
        """Return the current record for each key of a dimension."""
        return self._derived(feed, feed.latest)

    def per_load(self, feed: Feed) -> DataFrame:
        """Return the latest record for each key as of each load that contains a valid row for it."""
        return self._derived(feed, feed.latest_per_load)

    def _derived(
        self, feed: Feed, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Validate, deduplicate, then classify, so derived columns skip the shuffle and unused ones are pruned."""
        return feed.classify(deduplicate(feed.validate(self.raw(feed))), self.as_of)

    def known_before(self, cutoff: date, as_of: date | None = None) -> Bank:
        """Return a point-in-time view of the data ingested before the start of the day `cutoff`."""
        return _PointInTimeBank(self, cutoff, as_of or self.as_of)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.silver(TRANSACTIONS)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.silver(ACCOUNTS)

    @cached_property
    def customers(self) -> DataFrame:
        return self.current(CUSTOMERS)

    @cached_property
    def branches(self) -> DataFrame:
        return self.current(BRANCHES)

    @cached_property
    def customer_versions(self) -> DataFrame:
        return self.silver(CUSTOMERS)

    @cached_property
    def branch_versions(self) -> DataFrame:
        return self.silver(BRANCHES)

    @cached_property
    def account_activity(self) -> DataFrame:
        """Silver transactions aggregated to one row per account id."""
        return aggregate_account_activity(self.transactions)

    @cached_property
    def transaction_totals(self) -> DataFrame:
        """Silver transactions aggregated to the grain of the transaction mart."""
        return transaction_totals(self.transactions)

    @cached_property
    def account_traffic(self) -> DataFrame:
        """The `count` of bronze transaction rows per `account_id`, to size account joins from a single-column scan."""
        return (
            with_numeric_id(self.raw(TRANSACTIONS))
            .filter("account_id IS NOT NULL")
            .groupBy("account_id")
            .count()
        )


class StoredBank(Bank):
    """A lake written by the medallion load. Ages in silver are read as stored, or recomputed if `as_of` is set."""

    def __init__(self, folder: Location, as_of: date | None = None):
        super().__init__(folder, as_of)

    def ingested(self, feed: Feed) -> IngestFlow:
        """Return the feed's ingest flow: the bronze table with its rescued data, stored schema and file log."""
        return IngestFlow(bronze_folder(self.folder, feed.name))

    def raw(self, feed: Feed) -> DataFrame:
        return self.ingested(feed).read().select(*feed.schema, *LINEAGE_COLUMNS)

    def raw_from(self, feed: Feed, files: Collection[str]) -> DataFrame:
        df = scan_parquet(
            self.spark,
            self.ingested(feed).table.schema,
            [literally(file) for file in files],
        )
        return df.select(*feed.schema, *LINEAGE_COLUMNS)

    def raw_stream(self, feed: Feed) -> DataFrame:
        return (
            self.ingested(feed)
            .table.stream(maxBytesPerTrigger=BYTES_PER_BATCH)
            .select(*feed.schema, *LINEAGE_COLUMNS)
        )

    def silver(self, feed: Feed) -> DataFrame:
        stored = create_silver_flow(feed, silver_folder(self.folder, feed)).read()
        return (
            stored
            if self.as_of is None or feed.is_append_only
            else feed.classify(stored, self.as_of)
        )

    def current(self, feed: Feed) -> DataFrame:
        stored = self.silver(feed)
        return stored.filter("is_current") if "is_current" in stored.columns else stored


class _PointInTimeBank(Bank):
    def __init__(self, source: Bank, cutoff: date, as_of: date | None):
        super().__init__(source.folder, as_of)
        self._present = source
        self._was_known = F.col("ingest_datetime") < start_of_day(cutoff)

    def raw(self, feed: Feed) -> DataFrame:
        return self._present.raw(feed).filter(self._was_known)

    def raw_from(self, feed: Feed, files: Collection[str]) -> DataFrame:
        return self._present.raw_from(feed, files).filter(self._was_known)

    def raw_stream(self, feed: Feed) -> DataFrame:
        return self._present.raw_stream(feed).filter(self._was_known)


def open_bank(spark: SparkSession, data_dir: str, as_of: date | None = None) -> Bank:
    """Open a lake, or a directory of `raw_<feed>.parquet` tables.

    Ages are computed at `as_of`. By default, a lake uses its stored ages and a raw directory uses the report date.
    """
    folder = Location(spark, data_dir)
    return (
        StoredBank(folder, as_of)
        if (folder / "silver").exists()
        else Bank(folder, as_of or REPORT_DATE)
    )
