"""Shared test helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerlake.plans.feeds import Feed
from tellerlake.specs import inline_specs
from tellerlake.streaming.flow import Flow

# Minimal column values for a valid bronze row in any feed.
VALID_VALUES = {
    "txn_id": 1,
    "account_id": 1,
    "customer_id": 1,
    "branch_code": "BR1",
    "amount": "1",
    "balance": "1",
    "file_name": "a.csv",
    "ingest_datetime": datetime(2025, 1, 1),
}
VALID_STATUS = {"transactions": "SUCCESS", "accounts": "ACTIVE"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, inlining the SQL specs it references."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(inline_specs(query)).to_arrow_table()


def run_spec(name: str, data_dir: str | Path) -> pa.Table:
    return run_sql(f"SELECT * FROM {name}", data_dir)


def precompute_in_parallel(
    request: pytest.FixtureRequest, compute: Callable
) -> Iterator[Callable]:
    """Yield a function that looks up the result of `compute` for a test's parameters. Use as a fixture body.

    Results for all selected tests are precomputed in a thread pool, since one job on small tables leaves cores idle.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    unique_cases = {frozenset(case.items()): case for case in cases}
    futures = {key: pool.submit(compute, **case) for key, case in unique_cases.items()}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


def stop_after_writing(commit: int) -> None:
    raise InterruptedError("stopped by the test")


def interrupt_before_checkpoint(flow: Flow, stream_df: DataFrame) -> None:
    """Interrupt the flow after it writes its next micro-batch but before Spark commits the checkpoint."""
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        flow.run(stream_df, stop_after_writing)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples. Naive datetimes are treated as UTC regardless of the system time zone."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_bronze_df(spark: SparkSession, feed: Feed, *overrides: dict) -> DataFrame:
    """Create a bronze DataFrame with one row per dict of column overrides, applied on top of valid defaults."""
    columns = StructType.fromDDL(feed.bronze_ddl).names
    rows = (
        {**VALID_VALUES, "status": VALID_STATUS.get(feed.name), **override}
        for override in overrides
    )
    return make_df(
        spark, feed.bronze_ddl, [[row.get(name) for name in columns] for row in rows]
    )


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and returning timestamps as naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (column.to_pylist() for column in table.columns)
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns)
    ]


def sorted_rows(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats are only used as tiebreakers, since they may differ by rounding error."""

    def sort_key(row: tuple) -> list[tuple]:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is not None, type(value).__name__, value) for value in floats_last
        ]

    return sorted(
        to_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
        key=sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Also compare column names if both sides have them."""
    if isinstance(expected, DataFrame | pa.Table):
        assert (
            actual.schema.names == expected.schema.names
        ), f"{actual.schema.names} != {expected.schema.names}"
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Load `values` into a column named `value` and return the result of `expression` for each row."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in to_tuples(df.select(expression))]
