"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tellerlake.session import run_in_parallel
from tellerlake.sources.location import Location
from tellerlake.sources.tables import SnapshotTable

# Scratch tables are written once and read soon after, so they favour speed over size. Dictionary encoding takes
# about half of the Parquet write time, and small row groups let many tasks read a file in parallel.
SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 2**20),
}

Store = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may do without one. It gets a private folder, which may come to hold unmasked records and is
    therefore removed when the process ends.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tellerlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch(
    spark: SparkSession, purpose: str, persistent_path: str | None = None
) -> Location:
    """Return the location of `persistent_path` if given, otherwise a unique path under the scratch root."""
    if persistent_path:
        return Location(spark, persistent_path)
    return Location(spark, get_scratch_root(spark)) / f"{purpose}-{uuid.uuid4().hex}"


def temporary_folder(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[Location]:
    """Create a scratch folder that is deleted when the `with` block exits. Results must not depend on its files."""
    return Location(spark, get_scratch_root(spark)).temporary_subfolder(purpose)


def store_result(
    rows: DataFrame, name: str, table_path: str | None = None
) -> DataFrame:
    """Overwrite the table at `table_path` with `rows`, or write a new scratch table, and read the result back."""
    return SnapshotTable(scratch(rows.sparkSession, name, table_path)).refresh(rows)


def _write_and_read_back(location: Location, rows: DataFrame) -> DataFrame:
    rows.write.options(**SCRATCH_OPTIONS).parquet(location.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(location.uri)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, computing it once and truncating its lineage."""
    return _write_and_read_back(scratch(rows.sparkSession, purpose), rows)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes intermediate DataFrames.

    Its tables are deleted when the `with` block exits, so results must not depend on them.
    """
    with temporary_folder(spark, purpose) as temp_dir:
        yield lambda rows: _write_and_read_back(temp_dir / uuid.uuid4().hex, rows)


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently and return them in argument order."""
    spark = next(iter(tables.values())).sparkSession
    return run_in_parallel(
        spark, (partial(materialize, df, purpose) for purpose, df in tables.items())
    )
