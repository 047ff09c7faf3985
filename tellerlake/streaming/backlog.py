"""Stream stored tables in size-bounded batches of complete loads, in load order, without copying the data.

Spark's file source splits batches at file boundaries, so it would either split a load or read the whole backlog at
once. Flows instead stream manifests (`notices`): small files that each reference a slice of the table. The flow's
checkpoint tracks its progress.
"""

from __future__ import annotations

import json
import math
import time
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tellerlake.operators.unions import union_all
from tellerlake.sources.location import Location, literally, reported_path
from tellerlake.sources.tables import AppendTable, file_stream_reader, scan_parquet

# Soft limit: a batch ends with the first load that takes it past this row count.
ROWS_PER_BATCH = 500_000_000
# Maximum commits per batch for a consumer that is catching up on a lake table.
COMMITS_PER_BATCH = 8

_LOAD_TIME = StructType([StructField("ingest_datetime", TimestampType())])
# Spark orders files by modification time, so manifests are written at least one clock tick apart.
_CLOCK_TICK_SECONDS = 0.011


@dataclass(frozen=True)
class CommitBacklog:
    """A manifest queue in `folder`. Each lists `parts` for `read` and an optional load time range, `first` to `last`."""

    folder: Location
    read: Callable[[Collection[str]], DataFrame]
    notices_per_batch: int = 1
    rows_per_notice: int = ROWS_PER_BATCH

    def notices(self) -> DataFrame:
        return (
            file_stream_reader(self.folder)
            .option("maxFilesPerTrigger", self.notices_per_batch)
            .text(self.folder.uri)
        )

    def rows(self, manifests_df: DataFrame) -> DataFrame:
        """Read the rows referenced by a micro-batch of manifests."""
        return union_all(
            self._portion(**json.loads(text)) for (text,) in manifests_df.collect()
        )

    def _portion(
        self, parts: list[str], first: int | None = None, last: int | None = None
    ) -> DataFrame:
        if first is None:
            return self.read(parts)
        return self.read(parts).filter(
            f"ingest_datetime BETWEEN timestamp_micros({first}) AND timestamp_micros({last})"
        )

    def announce_new(
        self, files: Collection[str], min_batches: int = 1
    ) -> CommitBacklog:
        """Publish manifests, as in `announce`, for the files that no manifest references yet."""
        manifests = (
            json.loads(manifest_file.read_text())
            for manifest_file in self.folder.children("loads-*/*.json")
        )
        published_files = {file for manifest in manifests for file in manifest["parts"]}
        new_files = set(files) - published_files
        if new_files and min_batches == 1:
            # Data that fits in one batch is not split, so there is no need to map loads to files.
            stats_df = self._load_times(new_files).selectExpr(
                "count(*)", "min(loaded_at)", "max(loaded_at)"
            )
            count, first, last = stats_df.first()
            if count <= self.rows_per_notice:
                return self._post(
                    [{"parts": sorted(new_files), "first": first, "last": last}]
                    if count
                    else []
                )
        return self.announce(new_files, F.lit(True), min_batches)

    def announce(
        self, files: Collection[str], predicate: Column, min_batches: int = 1
    ) -> CommitBacklog:
        """Publish the loads matching `predicate` as similarly sized batches, each listing only the files it needs."""
        if not files:
            return self
        loads = (
            self._load_times(files)
            .filter(predicate)
            .groupBy("loaded_at", "file")
            .count()
            .groupBy("loaded_at")
        )
        loads = sorted(loads.agg(F.sum("count"), F.collect_list("file")).collect())
        batch_size = min(
            math.ceil(sum(count for _, count, _ in loads) / min_batches),
            self.rows_per_notice,
        )
        batches, row_offset = defaultdict(dict), 0
        for loaded_at, count, paths in loads:
            batches[row_offset // batch_size][loaded_at] = paths
            row_offset += count

        manifests = []
        for batch in batches.values():
            parts = sorted(
                {reported_path(path) for paths in batch.values() for path in paths}
            )
            manifests.append({"parts": parts, "first": min(batch), "last": max(batch)})
        return self._post(manifests)

    def _load_times(self, files: Collection[str]) -> DataFrame:
        df = scan_parquet(
            self.folder.spark, _LOAD_TIME, [literally(file) for file in files]
        )
        return df.selectExpr(
            "*",
            "unix_micros(ingest_datetime) AS loaded_at",
            "_metadata.file_path AS file",
        )

    def _post(self, manifests: list[dict]) -> CommitBacklog:
        staging_dir = self.folder.new_subfolder("_loads")
        for index, manifest in enumerate(manifests):
            time.sleep(_CLOCK_TICK_SECONDS)
            (staging_dir / f"{index:08}.json").write_text(json.dumps(manifest))
        if manifests:
            staging_dir.move_to(self.folder / staging_dir.name.removeprefix("_"))
        return self


class StreamSourceTable(AppendTable):
    """An append-only table that publishes a manifest per commit, so that any number of flows can consume it."""

    def backlog(self, commits_per_batch: int = COMMITS_PER_BATCH) -> CommitBacklog:
        return CommitBacklog(
            self.location.parent / f"{self.location.name}_notices",
            self.read_parts,
            commits_per_batch,
        )

    def append(self, commit: int | str, df: DataFrame) -> None:
        super().append(commit, df)
        if not (
            manifest_file := self.backlog().folder / f"commit-{commit:0>8}.json"
        ).exists():
            manifest_file.write_text(json.dumps({"parts": [f"commit={commit}"]}))

    def adopt(self, files: Collection[str]) -> None:
        super().adopt(files)
        self.backlog().announce_new(self._adopted_files())
