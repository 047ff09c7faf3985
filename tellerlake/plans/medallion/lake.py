"""The bronze, silver and gold tables under one root directory, and the operations that load and refresh them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.measures import to_money, total
from tellerlake.operators.records import LINEAGE_COLUMNS
from tellerlake.operators.unions import union_labelled
from tellerlake.plans.bank import Bank, StoredBank
from tellerlake.plans.bronze.ingest import TYPE_HINTS
from tellerlake.plans.feeds import FEEDS, TRANSACTIONS, Feed
from tellerlake.plans.gold.marts import CURRENT_MARTS, MARTS, build_mart, get_mart_feeds
from tellerlake.plans.gold.subtotals import SubtotalsFlow
from tellerlake.plans.layout import (
    bronze_folder,
    gold_folder,
    silver_folder,
    subtotals_folder,
)
from tellerlake.plans.medallion.descriptions import description
from tellerlake.plans.silver.flows import create_silver_flow
from tellerlake.session import run_in_parallel
from tellerlake.sources.catalog import create_namespace, declare_table, qualified
from tellerlake.sources.location import Location
from tellerlake.sources.tables import AppendTable, SnapshotTable, Table
from tellerlake.streaming.flow import BatchHook
from tellerlake.streaming.ingest import IngestFlow

# The monetary column summed as each table's control total, used with the row count for reconciliation.
CONTROL_COLUMNS = {
    "clean_transactions": "amount",
    "clean_accounts": "balance",
    "transaction_summary": "total_transaction_amount",
    "account_summary": "total_balance",
    "branch_summary": "total_transaction_amount",
    "customer_360": "total_transaction_amount",
}


def control_aggregates(table_name: str) -> list[Column]:
    """Return the `row_count` and `control_total` aggregates. The total is null if the table has no control column."""
    control_total = (
        total(CONTROL_COLUMNS[table_name])
        if table_name in CONTROL_COLUMNS
        else F.lit(None)
    )
    return [
        F.count("*").alias("row_count"),
        to_money(control_total, 38).alias("control_total"),
    ]


def record_id_columns(feed: Feed, table_name: str, df: DataFrame) -> list[Column]:
    """Return the columns that identify a row in any bronze or silver table, for cross-table reports."""
    return [
        F.col(feed.key).cast("string").alias("record_key"),
        *map(F.col, LINEAGE_COLUMNS),
        F.expr(CONTROL_COLUMNS.get(table_name, "NULL"))
        .cast("decimal(18,2)")
        .alias("money_value"),
        F.expr("valid_to" if "valid_to" in df.columns else "NULL")
        .cast("timestamp")
        .alias("valid_to"),
    ]


class _PreaggregatedBank(StoredBank):
    """Stored silver tables, with transaction aggregates read from the subtotals to avoid a full scan."""

    def __init__(self, lake_root: Location, subtotals: SubtotalsFlow):
        super().__init__(lake_root)
        self._subtotals = subtotals

    @cached_property
    def account_activity(self) -> DataFrame:
        return self._subtotals.per_account.read()

    @cached_property
    def transaction_totals(self) -> DataFrame:
        return self._subtotals.read()


class Lake:
    """Manages the tables under `path`. Each run resumes where the previous one stopped, even after a failure.

    Args:
        as_of: the reference date for age calculations; defaults to the date a row is processed.
        wall_clock: timestamp bronze rows with the load time instead of the file's arrival time.
        infer_schemas: infer bronze schemas from each feed's first files, which must exist on the first run.
        marts: the names of the gold marts to maintain.
        variants: feeds with custom rules that override the standard feeds of the same name in silver.
        prefix: keep the tables registered in the catalog namespaces `<prefix>bronze`, `<prefix>silver` and
            `<prefix>gold`. The first prefix given is persisted as the default for later runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        as_of: date | None = None,
        wall_clock: bool = False,
        infer_schemas: bool = False,
        marts: Iterable[str] = tuple(MARTS),
        variants: Iterable[Feed] = (),
        prefix: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.bronze = {
            feed: IngestFlow(
                bronze_folder(self.root, feed.name),
                None if infer_schemas else feed.schema,
                TYPE_HINTS,
                wall_clock,
            )
            for feed in FEEDS
        }
        feeds_by_name = {feed.name: feed for feed in (*FEEDS, *variants)}
        self.silver = {
            feed: create_silver_flow(
                feeds_by_name[feed.name], silver_folder(self.root, feed), as_of
            )
            for feed in FEEDS
        }
        self.subtotals = SubtotalsFlow(subtotals_folder(self.root))
        self.gold = {
            name: SnapshotTable(gold_folder(self.root, name) / "data") for name in marts
        }
        self._prefix_file = self.root / "namespace_prefix"
        self.prefix = (
            self._prefix_file.read_text()
            if prefix is None and self._prefix_file.exists()
            else prefix
        )
        self._declared: dict[str, tuple] = {}

    @classmethod
    def existing(
        cls,
        spark: SparkSession,
        path: str,
        as_of: date | None = None,
        variants: Iterable[Feed] = (),
    ) -> Lake:
        """Open an existing lake, discovering its marts from storage."""
        marts = [
            name
            for name in MARTS | CURRENT_MARTS
            if gold_folder(Location(spark, path), name).exists()
        ]
        return cls(spark, path, as_of, marts=marts, variants=variants)

    def load(self, base_path: str, after_silver_batch: BatchHook | None = None) -> Lake:
        """Load new files from the `<base_path>/<feed>` folders into bronze and silver, then refresh gold."""

        def load_feed(feed: Feed) -> None:
            bronze = self.bronze[feed]
            self._finish_rewrites(feed)
            bronze.run(bronze.watch(Location(self.spark, base_path) / feed.name))
            self.silver[feed].run(bronze.table.backlog(), after_silver_batch)

        run_in_parallel(self.spark, (partial(load_feed, feed) for feed in FEEDS))
        self.refresh_gold()
        return self

    def adopt(self, bank: Bank) -> Lake:
        """Import externally loaded bronze tables in place, and build silver and gold from them."""

        def import_feed(feed: Feed) -> None:
            bronze = self.bronze[feed]
            if not bronze.stored_schema():
                bronze.store_schema(dict(bank.raw(feed).drop(*LINEAGE_COLUMNS).dtypes))
            bronze.table.adopt(bank.raw_files(feed))
            self.silver[feed].run(bronze.table.backlog(commits_per_batch=1))

        run_in_parallel(self.spark, (partial(import_feed, feed) for feed in FEEDS))
        self.refresh_gold()
        return self

    def catch_up(self) -> None:
        """Complete the bronze and silver work left by an interrupted run, without ingesting new files."""

        def recover_feed(feed: Feed) -> None:
            self._finish_rewrites(feed)
            self.silver[feed].run(self.bronze[feed].table.backlog())

        run_in_parallel(self.spark, (partial(recover_feed, feed) for feed in FEEDS))

    def _finish_rewrites(self, feed: Feed) -> None:
        for table in self._tables_of(feed):
            if isinstance(table, AppendTable):
                table.finish_rewrite()

    def refresh_gold(self) -> None:
        """Rebuild the marts whose upstream silver tables have changed, reading the dimensions and only new transactions.

        A mart's commit id is the sum of its upstream table versions.
        """
        versions = {feed: flow.table.version() for feed, flow in self.silver.items()}
        commits = {
            name: sum(versions[feed] for feed in get_mart_feeds(name))
            for name in self.gold
        }
        stale_marts = [
            name
            for name, table in self.gold.items()
            if commits[name] not in table.commits()
        ]
        silver = _PreaggregatedBank(self.root, self.subtotals)

        def rebuild_mart(name: str) -> None:
            self.gold[name].replace(commits[name], build_mart(name, silver))

        def rebuild_stale_marts(uses_transactions: bool) -> None:
            names = [
                name
                for name in stale_marts
                if (TRANSACTIONS in get_mart_feeds(name)) == uses_transactions
            ]
            if names and uses_transactions:
                self.subtotals.run(self.silver[TRANSACTIONS].table.backlog())
            run_in_parallel(self.spark, (partial(rebuild_mart, name) for name in names))

        run_in_parallel(
            self.spark,
            (
                partial(rebuild_stale_marts, uses_transactions)
                for uses_transactions in (True, False)
            ),
        )
        self.declare_names()

    def declare_names(self) -> None:
        """Register the current version of each table in the catalog, if the lake has a prefix."""
        if self.prefix is None:
            return

        def register_table(layer: str, name: str, table: Table) -> None:
            full_name = qualified(self.prefix + layer, name)
            data_path = Location(self.spark, table.pattern())
            state = table.version(), table.rewrite_count(), table.schema
            if self._declared.get(full_name) != state:
                declare_table(
                    full_name,
                    table.schema,
                    description(layer, name),
                    data_path,
                    keeper=self.root.qualified,
                )
                self._declared[full_name] = state

        layers = {
            "bronze": {
                feed.bronze_name: flow.table for feed, flow in self.bronze.items()
            },
            "silver": {
                feed.silver_name: flow.table for feed, flow in self.silver.items()
            },
            "gold": self.gold,
        }
        for layer in layers:
            create_namespace(self.prefix + layer, self.root / "namespaces" / layer)
        run_in_parallel(
            self.spark,
            (
                partial(register_table, layer, *item)
                for layer in layers
                for item in layers[layer].items()
            ),
        )
        if not self._prefix_file.exists():
            self._prefix_file.write_text(self.prefix)

    def layers(self) -> dict[str, dict[str, DataFrame]]:
        """Return the stored tables, keyed by layer and name."""
        return {
            "bronze": {
                feed.bronze_name: flow.read() for feed, flow in self.bronze.items()
            },
            "silver": {
                feed.silver_name: flow.read() for feed, flow in self.silver.items()
            },
            "gold": {name: table.read() for name, table in self.gold.items()},
        }

    def rule_counts(self) -> DataFrame:
        """Return the stored results of all data quality rules."""
        return union_labelled(
            "dataset",
            {feed.name: flow.rule_counts() for feed, flow in self.silver.items()},
        )

    def control_totals(self) -> DataFrame:
        """Return each table's row count and, if it has a control column, its control total."""

        def compute_totals(tables: dict[str, DataFrame]) -> DataFrame:
            return union_labelled(
                "table_name",
                {
                    name: df.agg(*control_aggregates(name))
                    for name, df in tables.items()
                },
            )

        return union_labelled(
            "layer",
            {layer: compute_totals(tables) for layer, tables in self.layers().items()},
        )

    def _tables_of(self, feed: Feed) -> list[Table]:
        """Return the tables that store a feed's rows."""
        silver = self.silver[feed]
        return [
            self.bronze[feed].table,
            silver.table,
            *([] if feed.is_append_only else [silver.changes]),
        ]

    def superseded(self, feeds: Iterable[Feed] = FEEDS) -> list[Location]:
        """Return the given feeds' obsolete data folders, for cleanup by the storage retention job."""
        feeds = set(feeds)
        tables = [
            table for feed in FEEDS if feed in feeds for table in self._tables_of(feed)
        ]
        tables += (
            [self.subtotals.table, self.subtotals.per_account]
            if TRANSACTIONS in feeds
            else []
        )
        marts = [
            table
            for name, table in self.gold.items()
            if feeds.intersection(get_mart_feeds(name))
        ]
        folders = [
            *(table.superseded() for table in tables),
            *(mart.superseded(keep=1) for mart in marts),
        ]
        return [folder for table_folders in folders for folder in table_folders]


def load_lake(
    spark: SparkSession,
    base_path: str,
    output_path: str,
    as_of: date | None = None,
    prefix: str | None = None,
) -> Lake:
    """Load new CSV files under `base_path` into the lake at `output_path`, creating the lake if needed."""
    return Lake(spark, output_path, as_of, prefix=prefix).load(base_path)
