"""Type inference, schema drift and rescued data reports for landed files.

On a line archive, the jobs preview what ingestion would find. On a lake, they report on past loads using bronze and
its file log, so the source files do not need to exist any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.text import quoted
from tellerlake.jobs import job
from tellerlake.operators.inference import infer_types
from tellerlake.operators.records import (
    LINEAGE_COLUMNS,
    Schema,
    bind_records,
    extract_file_headers,
    extract_file_records,
    rescued_fields,
)
from tellerlake.operators.unions import union_labelled
from tellerlake.plans.bank import StoredBank, open_bank
from tellerlake.plans.feeds import FEEDS, Feed
from tellerlake.sources.archive import ARCHIVE_FILE_KEY, read_archive
from tellerlake.sources.scratch import materialize
from tellerlake.streaming.ingest import IngestFlow


def compare_headers(headers: DataFrame, schema: Schema) -> DataFrame:
    """Compare each file's header with the schema, and report added, missing and reordered columns."""
    expected = F.lit(list(schema))
    return headers.select(
        "file_name",
        F.array_join(F.sort_array(F.array_except("header", expected)), ",").alias(
            "added_columns"
        ),
        F.array_join(F.sort_array(F.array_except(expected, "header")), ",").alias(
            "missing_columns"
        ),
        (
            F.array_intersect("header", expected)
            != F.array_intersect(expected, "header")
        ).alias("is_reordered"),
        (F.col("header") != expected).alias("has_drift"),
        "record_count",
    )


def count_rescued_values(bronze: DataFrame, schema: Schema) -> DataFrame:
    """Count each distinct rescued value per file and column, with the reason it was rescued."""
    values = bronze.select(
        "file_name", F.explode(rescued_fields()).alias("column_name", "raw_value")
    )
    reason = F.when(F.col("column_name").isin(*schema), "type_mismatch").otherwise(
        "unknown_column"
    )
    return values.groupBy(*values.columns, reason.alias("reason")).agg(
        F.count("*").alias("occurrences")
    )


def _filter_by_feed(df: DataFrame, feed: Feed) -> DataFrame:
    return df.filter(F.col("dataset") == feed.name)


def _read_lines_and_headers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = read_archive(spark, data_dir)
    # Materialized headers have a known size, so Spark can broadcast them if they fit, or else split a skewed join.
    return lines, materialize(extract_file_headers(lines, ARCHIVE_FILE_KEY), "headers")


def _get_bronze_flows(spark: SparkSession, data_dir: str) -> dict[str, IngestFlow]:
    """Return a lake's bronze flows by dataset, or an empty dict if `data_dir` is not a lake."""
    bank = open_bank(spark, data_dir)
    return (
        {feed.name: bank.ingested(feed) for feed in FEEDS}
        if isinstance(bank, StoredBank)
        else {}
    )


def _get_ingested_headers(flow: IngestFlow) -> DataFrame:
    """Return one header row per ingested file, even if the file was ingested in chunks."""
    return (
        flow.files.read()
        .groupBy(*LINEAGE_COLUMNS, "header")
        .agg(F.sum("record_count").alias("record_count"))
    )


def _infer_ingested_types(flow: IngestFlow) -> DataFrame:
    """Infer types from records reconstructed from bronze, where each field is either in its column or rescued."""
    map_entries = (
        (F.lit(name), F.col(quoted(name)).cast("string"))
        for name in flow.stored_schema()
    )
    field_map = F.create_map(*(part for entry in map_entries for part in entry)).alias(
        "bound"
    )
    headers = _get_ingested_headers(flow)
    records = (
        flow.read()
        .select(*LINEAGE_COLUMNS, field_map, rescued_fields().alias("rescued"))
        .join(headers, [*LINEAGE_COLUMNS])
    )
    fields = F.expr("transform(header, name -> coalesce(rescued[name], bound[name]))")
    return infer_types(records.withColumn("fields", fields), headers, by=["file_name"])


@job
def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits each column of each landed file.

    The candidate types are int, bigint, double, date, timestamp and boolean. Records are not sampled, so a single
    mismatched value widens a column, with string as the fallback.
    """
    if flows := _get_bronze_flows(spark, data_dir):
        return union_labelled(
            "dataset",
            {name: _infer_ingested_types(flow) for name, flow in flows.items()},
        )
    lines, headers = _read_lines_and_headers(spark, data_dir)
    return infer_types(
        extract_file_records(lines, headers, ARCHIVE_FILE_KEY),
        headers,
        by=ARCHIVE_FILE_KEY,
    )


@job
def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed files have added, missing or reordered columns, compared with their feed's schema.

    A renamed column appears as one added and one missing column.
    """
    if flows := _get_bronze_flows(spark, data_dir):
        reports = {
            name: compare_headers(_get_ingested_headers(flow), flow.stored_schema())
            for name, flow in flows.items()
        }
        return union_labelled("dataset", reports)
    _, headers = _read_lines_and_headers(spark, data_dir)
    reports = {
        feed.name: compare_headers(_filter_by_feed(headers, feed), feed.schema)
        for feed in FEEDS
    }
    return union_labelled("dataset", reports)


@job
def rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in landed files that do not match their feed's schema, so that they can be fixed upstream.

    `reason` is unknown_column for a header name outside the schema, and type_mismatch for a malformed id.
    """
    if flows := _get_bronze_flows(spark, data_dir):
        counts = {
            name: count_rescued_values(flow.read(), flow.stored_schema())
            for name, flow in flows.items()
        }
        return union_labelled("dataset", counts)
    lines, headers = _read_lines_and_headers(spark, data_dir)

    def count_rescued_for_feed(feed: Feed) -> DataFrame:
        bronze = bind_records(
            _filter_by_feed(lines, feed),
            headers,
            ARCHIVE_FILE_KEY,
            feed.schema,
            keep=["file_name"],
        )
        return count_rescued_values(bronze, feed.schema)

    return union_labelled(
        "dataset", {feed.name: count_rescued_for_feed(feed) for feed in FEEDS}
    )
