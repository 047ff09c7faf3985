"""Ingest landed CSV files into bronze."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.measures import total
from tellerlake.functions.text import quoted
from tellerlake.jobs import job
from tellerlake.operators.records import Schema, rescued_fields
from tellerlake.operators.unions import union_labelled
from tellerlake.plans.feeds import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    FEEDS,
    TRANSACTIONS,
    Feed,
)
from tellerlake.plans.layout import bronze_folder
from tellerlake.session import run_in_parallel
from tellerlake.sources.archive import land_deliveries, read_archive, restored_files
from tellerlake.sources.location import Location
from tellerlake.sources.scratch import scratch
from tellerlake.streaming.ingest import IngestFlow

# Schema inference would treat phone numbers as numeric, dropping their leading zeros and plus signs.
TYPE_HINTS = {"phone_number": "string"}


def ingest_datasets(
    spark: SparkSession,
    base_path: str,
    output_path: str,
    datasets: Mapping[str, Schema | None],
    type_hints: Schema = TYPE_HINTS,
) -> dict[str, IngestFlow]:
    """Append the new files in each `<base_path>/<dataset>` directory to the dataset's bronze table.

    `datasets` maps each name to the schema for its first run, or to None to infer the schema.
    """

    def ingest_dataset(name: str) -> IngestFlow:
        flow = IngestFlow(
            bronze_folder(Location(spark, output_path), name),
            datasets[name],
            type_hints,
        )
        return flow.run(flow.watch(Location(spark, base_path) / name))

    return dict(
        zip(
            datasets,
            run_in_parallel(
                spark, (partial(ingest_dataset, name) for name in datasets)
            ),
        )
    )


def count_file_rows(bronze: DataFrame, key: str) -> DataFrame:
    """Count the bronze rows per source file, and how many have rescued fields, a ragged line or a null key."""
    return bronze.groupBy("file_name").agg(
        F.max("ingest_datetime").alias("ingest_datetime"),
        F.count("*").alias("row_count"),
        F.count("rescued_data").alias("rescued_rows"),
        F.count("ragged_line").alias("ragged_rows"),
        F.count_if(F.isnull(key)).alias("keyless_rows"),
    )


def count_column_outcomes(flow: IngestFlow) -> DataFrame:
    """Return the stored type and the loaded, rescued and null counts of each column in the ingested headers."""
    files = flow.files.read()
    schema = flow.stored_schema() or {}
    record_count = files.agg(total("record_count")).first()[0]
    outcomes = files.selectExpr("explode(header) AS column_name", "'named' AS outcome")
    if schema:
        loaded = F.array_compact(
            F.array(*(F.when(F.col(quoted(name)).isNotNull(), name) for name in schema))
        )
        column_names = flow.read().select(
            loaded.alias("loaded"), F.map_keys(rescued_fields()).alias("rescued")
        )
        by_outcome = column_names.unpivot([], ["loaded", "rescued"], "outcome", "names")
        outcomes = outcomes.union(by_outcome.select(F.explode("names"), "outcome"))

    stored_types = [
        F.when(F.col("column_name") == name, data_type)
        for name, data_type in schema.items()
    ]
    return (
        outcomes.withColumn(
            "pinned_type", F.coalesce(*stored_types, F.lit(None).cast("string"))
        )
        .groupBy("column_name", "pinned_type")
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(f"{name}_count")
                for name in ("loaded", "rescued")
            )
        )
        .withColumn(
            "null_count", record_count - F.col("loaded_count") - F.col("rescued_count")
        )
    )


def ingest_archive(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> dict[str, IngestFlow]:
    """Restore the archived files of the feeds and load them into new bronze tables."""
    datasets = {feed.name: feed.schema for feed in feeds}
    with restored_files(read_archive(spark, data_dir), list(datasets)) as (
        base_path,
        deliveries,
    ):
        land_deliveries(deliveries)
        return ingest_datasets(spark, base_path, scratch(spark, "lake").uri, datasets)


@job
def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files of all four feeds into bronze, and count each file's total and malformed rows."""
    flows = ingest_archive(spark, data_dir, FEEDS)
    return union_labelled(
        "dataset",
        {
            feed.name: count_file_rows(flows[feed.name].read(), feed.key)
            for feed in FEEDS
        },
    )


@job
def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction files into bronze, one row per record, tolerating schema drift between files."""
    return ingest_archive(spark, data_dir, [TRANSACTIONS])[TRANSACTIONS.name].read()


@job
def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer files into bronze, preserving names, padding, leading zeros and plus signs."""
    return ingest_archive(spark, data_dir, [CUSTOMERS])[CUSTOMERS.name].read()


@job
def ingest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account files into bronze, one row per record, rescuing added columns and malformed ids."""
    return ingest_archive(spark, data_dir, [ACCOUNTS])[ACCOUNTS.name].read()


@job
def ingest_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branch files into bronze, one row per record, rescuing added columns."""
    return ingest_archive(spark, data_dir, [BRANCHES])[BRANCHES.name].read()


@job
def ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from its first delivery, load the rest with that schema, and count outcomes per column.

    `pinned_type` is null for columns added later. The loaded, rescued and null counts sum to the feed's record count.
    """
    datasets = {feed.name: None for feed in FEEDS}
    output_path = scratch(spark, "lake").uri
    with restored_files(read_archive(spark, data_dir), list(datasets)) as (
        base_path,
        deliveries,
    ):
        first_deliveries = {
            delivery.dataset: delivery for delivery in reversed(deliveries)
        }
        land_deliveries(first_deliveries.values())
        ingest_datasets(spark, base_path, output_path, datasets)
        land_deliveries(
            delivery
            for delivery in deliveries
            if delivery is not first_deliveries[delivery.dataset]
        )
        flows = ingest_datasets(spark, base_path, output_path, datasets)
    outcomes = run_in_parallel(
        spark, (partial(count_column_outcomes, flow) for flow in flows.values())
    )
    return union_labelled("dataset", dict(zip(flows, outcomes)))
