"""Downstream replicas of a lake's bronze and silver tables, kept in sync through change data capture (CDC)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellerlake.jobs import job
from tellerlake.operators.unions import union_all, union_labelled
from tellerlake.operators.winners import last_per_key
from tellerlake.plans.feeds import FEEDS, Feed
from tellerlake.plans.medallion.lake import Lake, record_id_columns
from tellerlake.plans.medallion.loads import (
    DRILL_CUTOFF_DATE,
    split_deliveries_by_date,
    restored_feeds,
)
from tellerlake.plans.periods import REPORT_DATE
from tellerlake.session import run_in_parallel
from tellerlake.sources.archive import land_deliveries
from tellerlake.sources.location import Location
from tellerlake.sources.scratch import scratch
from tellerlake.sources.tables import AppendTable, KeyedTable
from tellerlake.streaming.backlog import StreamSourceTable
from tellerlake.streaming.flow import Flow

CHANGE_COLUMNS = ("commit_time", "change_type")


class AppendReplicationFlow(Flow):
    """Replicates inserts from an append-only table. The flow's checkpoint tracks its offset in the source."""

    def __init__(self, location: Location, source: StreamSourceTable):
        super().__init__(location)
        self.table = AppendTable(location / "data")
        self._source = source
        self._received: list[DataFrame] = []

    def poll(self) -> DataFrame:
        """Apply the changes since the last poll, one source commit at a time, and return them."""
        rewrite_count = str(self._source.rewrite_count())
        state_file = self.location / "source_rewrites"
        if not state_file.exists():
            state_file.write_text(rewrite_count)
        if state_file.read_text() != rewrite_count:
            raise RuntimeError(
                f"{self._source.location.uri} has been repaired, so its copy must be made anew"
            )
        self._received = [self.prepare(self._source.read_parts([]))]
        self.run(self._source.backlog(commits_per_batch=1))
        return union_all(self._received)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "*", "ingest_datetime AS commit_time", "'insert' AS change_type"
        )

    def apply(self, batch_df: DataFrame, commit_id: int) -> None:
        self.store(batch_df, commit_id)
        self._received.append(batch_df)

    def store(self, changes_df: DataFrame, commit_id: int) -> None:
        self.table.append(commit_id, changes_df.drop(*CHANGE_COLUMNS))


class KeyedReplicationFlow(AppendReplicationFlow):
    """Replicates a latest-value (SCD Type 1) or history (SCD Type 2) table by upserting from its change feed."""

    def __init__(self, location: Location, source: StreamSourceTable, feed: Feed):
        super().__init__(location, source)
        self.table = KeyedTable(
            location / "data",
            [feed.key, "valid_from"] if feed.keeps_history else [feed.key],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, changes_df: DataFrame, commit_id: int) -> None:
        latest_df = last_per_key(
            changes_df.filter("change_type != 'update_preimage'"),
            self.table.keys,
            ["commit_time"],
        )
        self.table.upsert(commit_id, latest_df.drop(*CHANGE_COLUMNS), changes_df)


class Replica:
    """Replicas of a lake's eight bronze and silver tables under `path`, each with its own checkpoint."""

    def __init__(self, lake: Lake, path: str):
        root = Location(lake.spark, path)
        self.spark = lake.spark
        self.copies: dict[str, AppendReplicationFlow] = {}
        for feed in FEEDS:
            silver = lake.silver[feed]
            target_dir = root / feed.silver_name
            self.copies[feed.bronze_name] = AppendReplicationFlow(
                root / feed.bronze_name, lake.bronze[feed].table
            )
            self.copies[feed.silver_name] = (
                AppendReplicationFlow(target_dir, silver.table)
                if feed.is_append_only
                else KeyedReplicationFlow(target_dir, silver.changes, feed)
            )

    def poll(self) -> dict[str, DataFrame]:
        """Sync all replica tables and return the changes applied to each, as full rows."""
        return dict(
            zip(
                self.copies,
                run_in_parallel(
                    self.spark, (flow.poll for flow in self.copies.values())
                ),
            )
        )


@job
def lake_replication(
    spark: SparkSession, data_dir: str, drill_day: date = DRILL_CUTOFF_DATE
) -> DataFrame:
    """Simulate replication: load a lake twice, sync a replica after each load, and list the changes it received.

    The first load ingests the files that arrived before `drill_day`, and the second ingests the rest.
    """
    lake = Lake(spark, scratch(spark, "lake").uri, REPORT_DATE)
    replica_path = scratch(spark, "replica").uri
    feeds_by_table = {
        name: feed for feed in FEEDS for name in (feed.bronze_name, feed.silver_name)
    }

    def project_changes(name: str, changes_df: DataFrame) -> DataFrame:
        return changes_df.select(
            *CHANGE_COLUMNS, *record_id_columns(feeds_by_table[name], name, changes_df)
        )

    changes_by_read = {}
    with restored_feeds(spark, data_dir) as (base_path, deliveries):
        for read_no, batch in enumerate(
            split_deliveries_by_date(deliveries, drill_day), start=1
        ):
            land_deliveries(batch)
            changes_by_table = Replica(lake.load(base_path), replica_path).poll()
            changes_by_read[read_no] = union_labelled(
                "table_name",
                {
                    name: project_changes(name, df)
                    for name, df in changes_by_table.items()
                },
            )
    return union_labelled("read_no", changes_by_read)
