"""Spark session configuration, caching, and concurrent execution of independent Spark actions."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

RUNTIME_SETTINGS = {
    # Feed timestamps are in UTC, as are all hour, day and month boundaries in reports.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins without manual salting rely on AQE to broadcast or split skewed partitions based on runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keeps a small cached micro-batch from being written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A batch usually touches very few table partitions, so a task can write them concurrently without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression dominates the planning of short micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates a few hundred classes. With the default cache size of 100, every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Per-task sort and aggregation targets for `create_sized_session`. A million feed rows take a few hundred MB.
ROWS_PER_TASK = 1_000_000
SHUFFLED_BYTES_PER_TASK = 16 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to a running session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tellerlake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def create_sized_session(
    spark: SparkSession, row_count: int, stored_bytes: int
) -> SparkSession:
    """Return a session tuned to scan and shuffle a table of this size with up to about `ROWS_PER_TASK` rows per task.

    Spark splits files by compressed size and uses a fixed number of shuffle partitions, so task memory would otherwise
    grow with the table. Settings are inherited from `spark` and kept if they already yield smaller tasks. Other jobs
    in `spark` are not affected.
    """
    num_tasks = math.ceil(row_count / ROWS_PER_TASK)
    if num_tasks <= 1:
        return spark
    sized_session = spark.newSession()
    settings = spark.conf.getAll
    num_partitions = settings.get(_INITIAL_PARTITION_NUM_KEY) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    settings[_INITIAL_PARTITION_NUM_KEY] = str(max(int(num_partitions), num_tasks))
    for key, max_bytes in {
        _MAX_PARTITION_BYTES_KEY: math.ceil(stored_bytes / num_tasks),
        _ADVISORY_PARTITION_SIZE_KEY: SHUFFLED_BYTES_PER_TASK,
    }.items():
        settings[key] = str(min(_parse_byte_size(spark.conf.get(key)), max_bytes))
    for key, value in settings.items() - sized_session.conf.getAll.items():
        sized_session.conf.set(key, value)
    return sized_session


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([bkmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so none is left writing in the background.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
