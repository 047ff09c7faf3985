"""Parquet tables with atomic, idempotent writes, for jobs that may fail and retry a batch.

Every write is a commit: Spark writes to a hidden staging directory, which is then renamed to include the commit ID.
Readers never see a partial commit, and rewriting the same commit is a no-op. Each table has one writer at a time
and requires a file system with atomic directory renames. Nothing is overwritten.

Tables that grow with the data are partitioned by key range, so that a batch can prune most partitions.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tellerlake.operators.joins import semi_join, join_null_safe
from tellerlake.operators.unions import union_all
from tellerlake.sources.location import (
    Location,
    combine_globs,
    literally,
    reported_path,
)

PARTITION_COLUMN = "key_block"
# Adjacent keys share a partition. Partition IDs wrap around, which caps the directory count even for sparse keys.
IDS_PER_PARTITION = 2**22
DAYS_PER_PARTITION = 16
PARTITION_COUNT = 1024

# Boolean column that flags the rows targeted by a table rewrite.
MATCH_FLAG = "_hit"

Transform = Callable[[DataFrame], DataFrame]

_ADOPTED_COMMIT_FOLDER = "commit=adopted"
_COMMIT_PATH_PATTERN = rf"/commit=([^/]+)/(?:{PARTITION_COLUMN}=\d+/)?[^/]+$"


def id_partition_expr(column: str, ids_per_block: int = IDS_PER_PARTITION) -> str:
    """Return the SQL partition expression for a numeric key. Null and non-numeric keys map to partition 0."""
    return f"pmod(coalesce(try_cast({column} AS BIGINT), 0) DIV {ids_per_block}, {PARTITION_COUNT})"


def date_partition_expr(column: str) -> str:
    return id_partition_expr(f"unix_date(to_date({column}))", DAYS_PER_PARTITION)


def without_hits(marked: DataFrame) -> DataFrame:
    return marked.filter(f"{MATCH_FLAG} IS NOT TRUE")


def file_stream_reader(folder: Location) -> DataStreamReader:
    """Return a recursive file stream reader. Raises `maxFileAge`, whose default skips new files dated a week back."""
    return folder.make_folder().spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def scan_parquet(
    spark: SparkSession, schema: StructType, patterns: Collection[str]
) -> DataFrame:
    """Read Parquet files at or below the globs. Missing columns are null, and no globs gives an empty DataFrame."""
    if not patterns:
        return spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    return (
        spark.read.option("recursiveFileLookup", True).schema(schema).parquet(*patterns)
    )


class Table(ABC):
    """Base class for tables. `blocks` is the SQL partition expression, if the table is partitioned."""

    def __init__(self, location: Location, blocks: str | None = None):
        self.location = location
        self.blocks = blocks

    @abstractmethod
    def version(self) -> int:
        """Return the table version, which increases with every commit."""

    @abstractmethod
    def _content(self) -> list[str]:
        """Return fully qualified globs for the current data, or an empty list before the first commit."""

    def exists(self) -> bool:
        return bool(self._content())

    def pattern(self) -> str:
        """Return a single glob for the current data, for use by a catalog or another engine."""
        return combine_globs(self._content())

    def read(self) -> DataFrame:
        if not (patterns := self._content()):
            raise FileNotFoundError(
                f"nothing has been committed to {self.location.uri}"
            )
        return self._scan(patterns)

    def rewrite_count(self) -> int:
        """Return the number of times committed rows have been rewritten."""
        return (self.location / "_rewrites").count_partitions("rewrite")

    def superseded(self) -> list[Location]:
        """List directories that new reads and retried batches no longer need. Only valid while no writer is active."""
        return self.location.children("_drafts/*")

    @property
    def schema(self) -> StructType:
        """The widest committed schema. It is stored separately because an empty partitioned write produces no files."""
        if not (schema_files := (self.location / "_columns").children("[0-9]*")):
            raise FileNotFoundError(
                f"nothing has been committed to {self.location.uri}"
            )
        return StructType.fromJson(
            json.loads(max(schema_files, key=lambda file: int(file.name)).read_text())
        )

    def widen(self, schema: StructType) -> None:
        """Evolve the table to `schema` if that has more columns. New columns are null for existing rows."""
        if not (schema_file := self.location / "_columns" / str(len(schema))).exists():
            schema_file.write_text(schema.json())

    def _scan(self, patterns: Collection[str]) -> DataFrame:
        return scan_parquet(self.location.spark, self.schema, patterns)

    def _draft(self, df: DataFrame, *partition_cols: str) -> Location:
        staging_dir = (self.location / "_drafts").new_subfolder("draft")
        if self.blocks:
            df = df.selectExpr("*", f"{self.blocks} AS {PARTITION_COLUMN}")
            partition_cols = (*partition_cols, PARTITION_COLUMN)
        df.write.parquet(staging_dir.uri, partitionBy=list(partition_cols) or None)
        return staging_dir


class AppendTable(Table):
    """An append-only table. Any Parquet reader can read its directory, unless it has adopted external files."""

    def version(self) -> int:
        return self.location.count_partitions("commit")

    def _content(self) -> list[str]:
        if not self.version():
            return []
        return [
            f"{self.location.qualified}/commit=*",
            *map(literally, self._adopted_files()),
        ]

    def append(self, commit: int | str, df: DataFrame) -> None:
        """Append rows. Streams use numeric commit IDs and other writers use names, so the two never collide."""
        if not (target := self.location / f"commit={commit}").exists():
            self.widen(df.schema)
            self._draft(df).move_to(target)

    def adopt(self, files: Collection[str]) -> None:
        """Register external Parquet files as a read-only part of the table. Only the first call has any effect."""
        if not (self.location / _ADOPTED_COMMIT_FOLDER).exists():
            staging_dir = (self.location / "_drafts").new_subfolder("draft")
            (staging_dir / "_files").write_text(json.dumps(sorted(files)))
            staging_dir.move_to(self.location / _ADOPTED_COMMIT_FOLDER)

    def _adopted_files(self) -> list[str]:
        manifest = self.location / _ADOPTED_COMMIT_FOLDER / "_files"
        return json.loads(manifest.read_text()) if manifest.exists() else []

    def before(
        self, commit: int | str, blocks: Iterable[int] | None = None
    ) -> DataFrame | None:
        """Read the given partitions of all other commits, so that a retried batch sees the same data."""
        pattern = (
            "commit=*"
            if blocks is None
            else f"commit=*/{PARTITION_COLUMN}={{{','.join(map(str, blocks))}}}"
        )
        commit_dir = self.location / f"commit={commit}"
        other_paths = [
            folder.uri
            for folder in self.location.children(pattern)
            if commit_dir not in (folder, folder.parent)
        ]
        return self._scan(other_paths) if other_paths else None

    def read_commit(self, commit: int | str) -> DataFrame:
        return self.read_parts([f"commit={commit}"])

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        """Read commits by directory name, and adopted files (or their rewritten replacements) by path."""
        commit_dirs = {
            part if part.startswith("commit=") else _ADOPTED_COMMIT_FOLDER
            for part in parts
        }
        adopted_files = (
            set(parts).intersection(self._adopted_files())
            if _ADOPTED_COMMIT_FOLDER in commit_dirs
            else ()
        )
        return self._scan(
            [
                *((self.location / name).uri for name in commit_dirs),
                *map(literally, adopted_files),
            ]
        )

    def stream(self, **options: object) -> DataFrame:
        """Read the table as a file stream, for consumers that do not depend on load boundaries."""
        return (
            file_stream_reader(self.location)
            .options(**options)
            .schema(self.schema)
            .parquet(self.pattern())
        )

    def rewrite(
        self, flag_rows: Transform, transform: Transform = without_hits
    ) -> None:
        """Rewrite the managed or adopted files in which `flag_rows` sets `MATCH_FLAG`. By default, drop those rows."""
        self.finish_rewrite()
        existing_df = self.read()
        matched_df = flag_rows(
            existing_df.selectExpr("*", "_metadata.file_path AS _file")
        ).filter(MATCH_FLAG)
        affected_files = {
            reported_path(file)
            for (file,) in matched_df.select("_file").distinct().collect()
        }
        if not affected_files:
            return
        adopted_files = set(self._adopted_files())
        commits = {
            (
                "adopted"
                if file in adopted_files
                else re.search(_COMMIT_PATH_PATTERN, file)[1]
            )
            for file in affected_files
        }
        affected_df = self._scan(
            [literally(file) for file in affected_files & adopted_files]
        ).withColumn("commit", F.lit("adopted"))
        if managed_files := [
            literally(file) for file in affected_files - adopted_files
        ]:
            commit_expr = "substring_index(substring_index(_metadata.file_path, '/commit=', -1), '/', 1)"
            affected_df = (
                self._scan(managed_files)
                .withColumn("commit", F.expr(commit_expr))
                .union(affected_df)
            )

        staging_dir = self._draft(
            transform(flag_rows(affected_df)).drop(MATCH_FLAG), "commit"
        )
        unchanged_files = defaultdict(list)
        for file in sorted(
            set(map(reported_path, existing_df.inputFiles()))
            - adopted_files
            - affected_files
        ):
            commit, _, name = file.rpartition("/commit=")[2].partition("/")
            unchanged_files[commit].append(name)
        for commit in commits:
            (staging_dir / f"commit={commit}" / "_kept").write_text(
                json.dumps(unchanged_files[commit])
            )
        if "adopted" in commits:
            (staging_dir / _ADOPTED_COMMIT_FOLDER / "_files").write_text(
                json.dumps(sorted(adopted_files - affected_files))
            )
        staging_dir.move_to(
            self.location / "_rewrites" / f"rewrite={self.rewrite_count()}"
        )
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Swap rewritten commits into place, resuming any swap that an earlier run left incomplete."""
        for rewritten_dir in self.location.children("_rewrites/*/commit=*"):
            commit_dir = self.location / rewritten_dir.name
            unchanged_manifest = rewritten_dir / "_kept"
            rewritten_dir.take_over(
                commit_dir,
                (
                    json.loads(unchanged_manifest.read_text())
                    if unchanged_manifest.exists()
                    else []
                ),
            )
            if commit_dir.exists():
                commit_dir.move_to(self.location / "_replaced" / uuid.uuid4().hex)
            rewritten_dir.move_to(commit_dir)

    def superseded(self) -> list[Location]:
        return [*super().superseded(), *self.location.children("_replaced/*")]


class SnapshotTable(Table):
    """A table in which each commit is a full snapshot that replaces the previous one."""

    def __init__(self, location: Location):
        super().__init__(location)
        self._written: StructType | None = None

    def commits(self) -> list[int]:
        return sorted(map(int, self.location.partitions("snapshot")))

    def version(self) -> int:
        return max(self.commits(), default=-1) + 1

    def _content(self, before: float = math.inf) -> list[str]:
        return [
            f"{self.location.qualified}/snapshot={commit}"
            for commit in self.commits()
            if commit < before
        ][-1:]

    @property
    def schema(self) -> StructType:
        return self._written or self.location.spark.read.parquet(self.pattern()).schema

    def replace(self, commit: int, df: DataFrame) -> None:
        if not (target := self.location / f"snapshot={commit}").exists():
            self._draft(df).move_to(target)
            self._written = df.schema

    def refresh(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next snapshot and read it back."""
        self.replace(self.version(), df)
        return self.read()

    def before(self, commit: int) -> DataFrame | None:
        """Read the last snapshot before `commit`, if any, so that a retried batch sees the same data."""
        return self._scan(patterns) if (patterns := self._content(commit)) else None

    def superseded(self, keep: int = 2) -> list[Location]:
        """List staging directories and all but the last `keep` snapshots. A flow that may retry a batch needs two."""
        return [
            *super().superseded(),
            *(
                self.location / f"snapshot={commit}"
                for commit in self.commits()[:-keep]
            ),
        ]


class KeyedTable(Table):
    """A table that supports upserts by key. Keys need not be unique, and null is a valid key.

    Commits are copy-on-write: each one rewrites the partitions containing its keys into its own directory. The table
    consists of the latest version of each partition, so reading it is a plain scan.
    """

    def __init__(
        self, location: Location, keys: Sequence[str], blocks: str | None = None
    ):
        super().__init__(location, blocks or id_partition_expr(keys[0]))
        self.keys = list(keys)

    @staticmethod
    def _number(commit_dir: Location) -> tuple[int, int]:
        """Parse `commit=<batch>.<repairs>` into the commit's last batch ID and the table's repair count."""
        batch_id, repair_count = commit_dir.name.removeprefix("commit=").split(".")
        return int(batch_id), int(repair_count)

    def _commits(self) -> list[tuple[int, int]]:
        return sorted(map(self._number, self.location.children("commit=*")))

    def version(self) -> int:
        return sum(max(self._commits(), default=(-1, 0))) + 1

    def _newest(
        self, before: float = math.inf, blocks: Iterable[int] | None = None
    ) -> list[Location]:
        partition_glob = "*" if blocks is None else f"{{{','.join(map(str, blocks))}}}"
        folders = sorted(
            self.location.children(f"commit=*/{PARTITION_COLUMN}={partition_glob}"),
            key=lambda folder: self._number(folder.parent),
        )
        return list(
            {
                folder.name: folder
                for folder in folders
                if self._number(folder.parent)[0] < before
            }.values()
        )

    def _content(self) -> list[str]:
        return [
            f"{self.location.qualified}/{folder.parent.name}/{folder.name}"
            for folder in self._newest()
        ]

    def blocks_of(self, df: DataFrame) -> list[int]:
        return [
            partition
            for (partition,) in df.selectExpr(self.blocks).distinct().collect()
        ]

    def before(
        self, commit: float, blocks: Iterable[int] | None = None
    ) -> DataFrame | None:
        """Read the given partitions as they were before `commit`, so that a retried batch sees the same data."""
        if not any(batch_id < commit for batch_id, _ in self._commits()):
            return None
        return self._scan([folder.uri for folder in self._newest(commit, blocks)])

    def near(self, keys_df: DataFrame, before: float = math.inf) -> DataFrame | None:
        """Read the partitions that the keys in `keys_df` map to, or return None if the table has no commits."""
        return self.before(before, self.blocks_of(keys_df)) if self._commits() else None

    def rows_of(self, keys_df: DataFrame, before: float = math.inf) -> DataFrame | None:
        """Look up the rows whose keys are in `keys_df`, scanning only the relevant partitions."""
        existing_df = self.near(keys_df, before)
        return (
            None if existing_df is None else semi_join(existing_df, keys_df, self.keys)
        )

    def merge(self, commit: int, df: DataFrame, combine: Transform) -> None:
        """Apply `combine` to the union of existing and new rows, and commit the result.

        `combine` must process each key independently and leave already combined rows unchanged.
        """
        self._commit(
            commit, df, lambda existing_df: combine(union_all([existing_df, df]))
        )

    def upsert(self, commit: int, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Replace all existing rows matching `keys` with `df`. `keys` defaults to the keys in `df`."""
        keys = df if keys is None else keys
        self._commit(
            commit, keys, lambda existing_df: self._replaced(existing_df, keys, df)
        )

    def repair(self, df: DataFrame, keys: DataFrame) -> None:
        """Like `upsert`, but runs between two batches of the flow that writes the table."""
        batch_id, repair_count = self._commits()[-1]
        self._write(
            (batch_id, repair_count + 1),
            keys,
            lambda existing_df: self._replaced(existing_df, keys, df),
        )

    def repair_all(self, df: DataFrame) -> None:
        """Replace all existing rows with `df`, between two batches of the flow that writes the table."""
        batch_id, repair_count = self._commits()[-1]
        self._write((batch_id, repair_count + 1), self.read(), lambda _: df)

    def _replaced(
        self, existing_df: DataFrame | None, keys: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        if existing_df is None:
            return updates_df
        return union_all(
            [
                updates_df,
                join_null_safe(
                    existing_df, keys.select(*self.keys), self.keys, "left_anti"
                ),
            ]
        )

    def _commit(
        self,
        commit: int,
        keys: DataFrame,
        transform: Callable[[DataFrame | None], DataFrame],
    ) -> None:
        commits = self._commits()
        last_batch_id, repair_count = commits[-1] if commits else (-math.inf, 0)
        if commit > last_batch_id:
            self._write((commit, repair_count), keys, transform)
        elif all(commit != batch_id for batch_id, _ in commits):
            raise ValueError(
                f"commit {commit} is older than the content of {self.location.uri}"
            )

    def _write(
        self,
        commit: tuple[int, int],
        keys: DataFrame,
        transform: Callable[[DataFrame | None], DataFrame],
    ) -> None:
        # Emptied partitions still get a directory. A new table has nothing to look up, so it starts with partition 0.
        partitions = self.blocks_of(keys) if self._commits() else [0]
        df = transform(self.before(math.inf, partitions))
        self.widen(df.schema)
        # Rebalance to write few files per partition while still splitting large partitions across tasks.
        staging_dir = self._draft(
            df.withColumn(PARTITION_COLUMN, F.expr(self.blocks))
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )
        for partition in partitions:
            (staging_dir / f"{PARTITION_COLUMN}={partition}").make_folder()
        staging_dir.move_to(self.location / "commit={}.{}".format(*commit))

    def superseded(self) -> list[Location]:
        batch_ids = [batch_id for batch_id, _ in self._commits()[-2:]]
        may_retry = len(set(batch_ids)) == 2
        retained_dirs = {
            *self._newest(),
            *(self._newest(before=batch_ids[-1]) if may_retry else ()),
        }
        stale_dirs = (
            folder
            for folder in self.location.children(f"commit=*/{PARTITION_COLUMN}=*")
            if folder not in retained_dirs
        )
        return [*super().superseded(), *stale_dirs]
