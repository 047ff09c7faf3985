"""Shared helpers for corpus operators: table reads, row keys, and scratch storage with eager cleanup."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.session import configure
from tellerlake.sources.scratch import Store, workspace

# The JVM and the Python worker each hold a few batches off-heap. Spark's default suits small rows, not documents.
ARROW_BATCH_BYTES = 4 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def coalesce_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build the `key` for joining results back to texts, even with null or duplicate ids. Duplicate rows share it."""
    return F.struct(
        id_column, F.xxhash64(coalesce_empty(text_column)).alias("text_hash")
    ).alias("key")


def row_struct() -> Column:
    """Pack all columns into a `whole` struct to avoid collisions with intermediate columns. Unpack with `whole.*`."""
    return F.struct("*").alias("whole")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, no matter how often `body` references it inside array functions."""
    return F.transform(F.array(value), body)[0]


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a parameter table as a literal in the query plan, so no Python worker is needed to produce it."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>"))
    )


@contextmanager
def stepwise(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a workspace that limits disk usage by deleting each step's shuffle files once its table is written."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with workspace(spark, purpose) as store:
            yield store
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
