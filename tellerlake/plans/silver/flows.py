"""Streaming flows from bronze to silver."""

from __future__ import annotations

import threading
from abc import abstractmethod
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.dates import month_start
from tellerlake.functions.text import quoted
from tellerlake.operators.changes import history_changes, upsert_changes
from tellerlake.operators.expectations import (
    count_rule_results,
    get_rejected_rows,
    enforce_rules,
)
from tellerlake.operators.totals import add_up
from tellerlake.operators.unions import union_all
from tellerlake.plans.feeds import Feed
from tellerlake.session import cached, run_in_parallel
from tellerlake.sources.location import Location
from tellerlake.sources.scratch import workspace
from tellerlake.sources.tables import (
    PARTITION_COLUMN,
    MATCH_FLAG,
    AppendTable,
    KeyedTable,
    id_partition_expr,
)
from tellerlake.streaming.backlog import StreamSourceTable
from tellerlake.streaming.dedup import unseen
from tellerlake.streaming.flow import Flow

# Temp views are session-scoped. Flows that start concurrently for the same feed must each resolve their own view.
_VIEW_LOCK = threading.Lock()


class SilverFlow(Flow):
    """Cleans a feed's bronze stream, records data quality metrics per batch, and writes the valid rows."""

    def __init__(self, feed: Feed, location: Location, as_of: date | None = None):
        super().__init__(location)
        self.feed = feed
        self.as_of = as_of
        self.quality = AppendTable(location / "quality")

    def _stage(self, accepted_df: DataFrame) -> DataFrame:
        # A batch may be written to several tables, which must all get the same timestamp.
        now = (
            F.current_timestamp()
            if accepted_df.isStreaming
            else F.lit(datetime.now(UTC))
        )
        return self.feed.classify(
            enforce_rules(accepted_df, self.feed.rules), self.as_of
        ).withColumn("process_datetime", now)

    def _count(self, df: DataFrame, commit: int | str) -> None:
        # Use an aggregation because observed metrics would double-count the rows of a retried stage.
        self.quality.append(commit, count_rule_results(df, self.feed.rules))

    def _marked(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        return df.join(keys.withColumn(MATCH_FLAG, F.lit(True)), self.feed.key, "left")

    @abstractmethod
    def store(self, staged_df: DataFrame, commit: int) -> None:
        """Write a batch of staged rows."""

    def read(self) -> DataFrame:
        """Read the table without `process_datetime`, the only column that depends on when the flow ran."""
        return self.table.read().drop("process_datetime")

    def rule_counts(self) -> DataFrame:
        """Return pass and fail counts per rule, summed over all batches."""
        return add_up(self.quality.read(), ["rule_name", "rule_action"])


class FirstSeenDedupFlow(SilverFlow):
    """Deduplicates across all batches, keeping the first row per key. Rules run once per key, including null."""

    def __init__(self, feed: Feed, location: Location, as_of: date | None = None):
        super().__init__(feed, location, as_of)
        self.table = StreamSourceTable(location / "data", id_partition_expr(feed.key))

    def apply(self, batch_df: DataFrame, commit: int | str) -> None:
        deduped_df = self.feed.reduce(self.feed.accept(batch_df))
        self._store_unseen(deduped_df, commit, self.feed.keys_of(batch_df))
        # This is the largest feed. Reading a few of the stored columns back costs far less than caching the batch.
        self._count(
            union_all(
                [self.table.read_commit(commit), self._newly_dropped(batch_df, commit)]
            ),
            commit,
        )

    def store(self, staged_df: DataFrame, commit: int | str) -> None:
        self.table.append(commit, staged_df)

    def rebuild(
        self, keys: DataFrame, bronze_df: DataFrame, still_valid: Column
    ) -> None:
        """Reprocess the given distinct keys from `bronze_df`, retaining existing rows that match `still_valid`."""

        def flag_stale_rows(df: DataFrame) -> DataFrame:
            retained_df = df.filter(F.coalesce(still_valid, F.lit(True)))
            return union_all([self._marked(df.filter(~still_valid), keys), retained_df])

        self.table.rewrite(flag_stale_rows)
        with workspace(self.spark, "rebuild") as materialize:
            deduped_df = materialize(
                self.feed.reduce(self.feed.accept_keys(bronze_df, keys))
            )
            self._store_unseen(
                deduped_df,
                f"repair-{self.table.version()}",
                deduped_df.select(self.feed.key),
            )

    def _store_unseen(
        self, deduped_df: DataFrame, commit: int | str, incoming_keys_df: DataFrame
    ) -> None:
        """Append rows with new keys, clustered by partition and ingest month so that each load spans few files."""
        cluster_cols = {
            PARTITION_COLUMN: F.expr(self.table.blocks),
            "_load_month": month_start("ingest_datetime"),
        }
        new_df = unseen(deduped_df, self.table, commit, incoming_keys_df).withColumns(
            cluster_cols
        )
        self.store(
            self._stage(new_df.hint("rebalance", *cluster_cols).drop(*cluster_cols)),
            commit,
        )

    def _newly_dropped(self, batch_df: DataFrame, commit: int | str) -> DataFrame:
        """Return the rejected rows. The null key is never stored, so earlier metrics determine whether it is new."""
        key_rule, *other_rules = self.feed.rules
        prior_counts_df = self.quality.before(commit)
        is_key_failure = (F.col("rule_name") == key_rule.name) & (
            F.col("failed_count") > 0
        )
        rejected_df = get_rejected_rows(
            self.feed.reduce(self.feed.accept(batch_df)).dropna(subset=self.feed.key),
            other_rules,
        )
        if prior_counts_df is None or prior_counts_df.filter(is_key_failure).isEmpty():
            return union_all([rejected_df, self._first_keyless(batch_df)])
        return rejected_df

    def _first_keyless(self, batch_df: DataFrame) -> DataFrame | None:
        """Return the first accepted row with a null key. Later loads are read only if the earliest yields none."""
        null_key_df = self.feed.without_key(batch_df)
        count, min_ingest_micros = null_key_df.selectExpr(
            "count(*)", "unix_micros(min(ingest_datetime))"
        ).first()
        if not count:
            return None
        is_later_load = F.col("ingest_datetime") > F.timestamp_micros(
            F.lit(min_ingest_micros)
        )
        accepted_df = self.feed.accept(
            null_key_df.filter(~is_later_load | F.isnull("ingest_datetime"))
        )
        first_row_df = self.feed.reduce(
            self.feed.accept(null_key_df) if accepted_df.isEmpty() else accepted_df
        )
        return get_rejected_rows(first_row_df, self.feed.rules)


class DimensionFlow(SilverFlow):
    """Cleans dimension rows before writing them. For streaming input, it registers two streaming temp views.

    `accepted_<feed>` holds the cleaned and masked rows before validation, and is what the flow reads. `staged_<feed>`
    holds the classified rows that pass validation.
    """

    def prepare(self, source_df: DataFrame) -> DataFrame:
        view_name = f"accepted_{self.feed.name}"
        cleaned_df = self.feed.accept(source_df)
        if not source_df.isStreaming:
            return cleaned_df
        with _VIEW_LOCK:
            cleaned_df.createOrReplaceTempView(view_name)
            accepted_df = self.spark.readStream.table(view_name)
        self._stage(accepted_df).createOrReplaceTempView(f"staged_{self.feed.name}")
        return accepted_df

    def apply(self, batch_df: DataFrame, commit: int) -> None:
        with cached(batch_df):
            staged_df = self._stage(batch_df)
            run_in_parallel(
                self.spark,
                [
                    partial(self._count, batch_df, commit),
                    partial(self.store, staged_df, commit),
                ],
            )


class StagingFlow(DimensionFlow):
    """Appends every staged row without deduplication."""

    def __init__(self, feed: Feed, location: Location, as_of: date | None = None):
        super().__init__(feed, location, as_of)
        self.table = AppendTable(location / "data")

    def store(self, staged_df: DataFrame, commit: int) -> None:
        self.table.append(commit, staged_df)


class MergeFlow(DimensionFlow):
    """Merges each batch into an SCD type 1 or type 2 table. Handles late-arriving and duplicate rows."""

    def __init__(self, feed: Feed, location: Location, as_of: date | None = None):
        super().__init__(feed, location, as_of)
        self.table = KeyedTable(location / "data", [feed.key])

    def store(self, staged_df: DataFrame, commit: int) -> None:
        self.table.merge(commit, staged_df, self.feed.reduce)


class ChangeFeedFlow(MergeFlow):
    """A merge flow that also appends a change data feed to the `changes` table, with full pre- and post-images.

    Each load counts as one commit, regardless of batch boundaries. For SCD type 1, the change feed therefore includes
    every load's update to a key, even one overwritten in the same batch. For SCD type 2, it includes every opening and
    closing of a version.
    """

    def __init__(self, feed: Feed, location: Location, as_of: date | None = None):
        super().__init__(feed, location, as_of)
        self.changes = StreamSourceTable(location / "changes")

    def store(self, staged_df: DataFrame, commit: int) -> None:
        def append_changes() -> None:
            self.changes.append(
                commit,
                self._changes(self.table.rows_of(staged_df, before=commit), staged_df),
            )

        run_in_parallel(
            self.spark, [partial(super().store, staged_df, commit), append_changes]
        )

    def _changes(
        self, existing_df: DataFrame | None, staged_df: DataFrame
    ) -> DataFrame:
        key_cols = [self.feed.key]
        if self.feed.keeps_history:
            merged_df = self.feed.reduce(union_all([existing_df, staged_df]))
            changes_df = history_changes(
                merged_df.limit(0) if existing_df is None else existing_df,
                merged_df,
                key_cols,
            )
            return changes_df.withColumn("is_current", F.isnull("valid_to"))
        existing_df = staged_df.limit(0) if existing_df is None else existing_df
        return upsert_changes(
            existing_df,
            self.feed.latest_per_load(staged_df),
            key_cols,
            self.feed.delivery_order(staged_df),
        )

    def rebuild(
        self, keys: DataFrame, bronze_df: DataFrame, still_valid: Column
    ) -> None:
        """Reprocess the given distinct keys from `bronze_df`, retaining existing rows that match `still_valid`.

        The change feed for these keys is also regenerated, as if bronze had always had its current contents.
        """
        retained_df = self.table.rows_of(keys).filter(still_valid)
        staged_df = self._stage(self.feed.accept_keys(bronze_df, keys))
        rebuilt_df = union_all(
            [
                staged_df.join(
                    retained_df, [self.feed.key, "ingest_datetime"], "left_anti"
                ),
                retained_df,
            ]
        )
        with workspace(self.spark, "rebuild") as materialize:
            rebuilt_df = materialize(rebuilt_df.select(*map(quoted, staged_df.columns)))
            self.table.repair(self.feed.reduce(rebuilt_df), keys)
            self.changes.rewrite(partial(self._marked, keys=keys))
            self.changes.append(
                f"repair-{self.changes.version()}", self._changes(None, rebuilt_df)
            )


def create_silver_flow(
    feed: Feed, location: Location, as_of: date | None = None
) -> FirstSeenDedupFlow | ChangeFeedFlow:
    """Create the flow that maintains the feed's silver table in a lake."""
    return (FirstSeenDedupFlow if feed.is_append_only else ChangeFeedFlow)(
        feed, location, as_of
    )
