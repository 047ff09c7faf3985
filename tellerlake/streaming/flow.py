"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tellerlake.session import configure
from tellerlake.sources.location import Location
from tellerlake.sources.tables import AppendTable, Table, scan_parquet
from tellerlake.streaming.backlog import CommitBacklog

BatchHook = Callable[[int], None]
Source = DataFrame | CommitBacklog

# Spark batch IDs start at 0, which leaves this commit ID free for creating tables before any data arrives.
_EMPTY_COMMIT = -1


class Flow(ABC):
    """Writes the micro-batches of a stream to tables with exactly-once semantics.

    Spark retries any batch it has not checkpointed. `apply` uses the batch ID as the commit ID, so tables that already
    have that commit ignore the retry. Tables and checkpoint share one directory, as neither is valid alone.
    """

    table: Table

    def __init__(self, location: Location):
        self.location = location
        self.spark = configure(location.spark)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations, either to the stream itself or to each batch of a backlog."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, commit: int) -> None:
        """Write one batch of prepared rows."""

    def read(self) -> DataFrame:
        """Read the flow's current output."""
        return self.table.read()

    def run(self, source: Source, after_batch: BatchHook | None = None) -> Self:
        """Process all data that has arrived since the last run, then stop.

        `after_batch` is called after each batch is written, before Spark checkpoints it as complete.
        """
        query = self._start(source, {"availableNow": True}, after_batch)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.table.exists():
            empty_df = (
                source.read([])
                if isinstance(source, CommitBacklog)
                else scan_parquet(self.spark, source.schema, [])
            )
            self.apply(self.prepare(empty_df), _EMPTY_COMMIT)
        return self

    def follow(self, source: Source, interval: timedelta) -> StreamingQuery:
        """Start a background query that polls for new input at the given trigger interval."""
        return self._start(
            source,
            {"processingTime": f"{interval // timedelta(milliseconds=1)} milliseconds"},
        )

    def _start(
        self, source: Source, trigger: dict, after_batch: BatchHook | None = None
    ) -> StreamingQuery:
        is_backlog = isinstance(source, CommitBacklog)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(
                self.prepare(source.rows(batch_df)) if is_backlog else batch_df,
                batch_id,
            )
            if after_batch:
                after_batch(batch_id)

        stream_df = source.notices() if is_backlog else self.prepare(source)
        writer = stream_df.writeStream.foreachBatch(write_batch).trigger(**trigger)
        return writer.option(
            "checkpointLocation", (self.location / "checkpoint").uri
        ).start()


class AppendFlow(Flow):
    """Appends a stream to a table without transforming it."""

    def __init__(self, location: Location):
        super().__init__(location)
        self.table = AppendTable(location / "data")

    def apply(self, batch_df: DataFrame, commit: int) -> None:
        self.table.append(commit, batch_df)
