"""Publish the bronze, silver and gold layers as catalog tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.jobs import job
from tellerlake.operators.unions import union_all, union_labelled
from tellerlake.plans.bank import Bank, StoredBank, open_bank
from tellerlake.plans.feeds import FEEDS, Feed
from tellerlake.plans.gold.marts import MARTS, build_mart
from tellerlake.plans.medallion.descriptions import description
from tellerlake.plans.medallion.lake import Lake, control_aggregates
from tellerlake.plans.medallion.loads import (
    DRILL_CUTOFF_DATE,
    split_deliveries_by_date,
    restored_feeds,
)
from tellerlake.plans.periods import REPORT_DATE
from tellerlake.session import run_in_parallel
from tellerlake.sources.archive import land_deliveries
from tellerlake.sources.catalog import (
    create_namespace,
    describe_table,
    publish_table,
    qualified,
)
from tellerlake.sources.location import Location
from tellerlake.sources.scratch import materialize, scratch

TABLE_NAMES = {
    "bronze": [feed.bronze_name for feed in FEEDS],
    "silver": [feed.silver_name for feed in FEEDS],
    "gold": list(MARTS),
}


class _PublishedSilver(Bank):
    """Reads silver tables from the catalog so that the marts do not recompute them."""

    def silver(self, feed: Feed) -> DataFrame:
        return self.spark.table(qualified("silver", feed.silver_name))


def publish_layers(bank: Bank, output_dir: Location) -> None:
    """Build all twelve tables from bronze, write them to `output_dir` and register each in its layer's namespace."""

    def publish(layer: str, name: str, df: DataFrame) -> None:
        publish_table(
            qualified(layer, name),
            df,
            description(layer, name),
            output_dir / layer / name,
        )

    def publish_layer(layer: str, tables: Mapping[str, DataFrame]) -> None:
        create_namespace(layer, output_dir / layer)
        run_in_parallel(
            bank.spark,
            (partial(publish, layer, name, df) for name, df in tables.items()),
        )

    publish_layer("bronze", {feed.bronze_name: bank.raw(feed) for feed in FEEDS})
    publish_layer("silver", {feed.silver_name: bank.silver(feed) for feed in FEEDS})
    published_silver = _PublishedSilver(output_dir)
    publish_layer("gold", {name: build_mart(name, published_silver) for name in MARTS})


def list_published(
    spark: SparkSession, prefix: str = "", tables: Mapping[str, list[str]] = TABLE_NAMES
) -> DataFrame:
    """List the published tables with their catalog tags, comments and row counts."""

    def summarize_table(layer: str, name: str) -> DataFrame:
        table_info = describe_table(spark, qualified(prefix + layer, name))
        metadata = {
            "layer": layer,
            "table_name": name,
            "quality_tag": table_info.tags.get("quality"),
            "layer_tag": table_info.tags.get("layer"),
            "source_format": table_info.tags.get("source_format"),
            "table_comment": table_info.comment,
        }
        columns = [
            F.lit(value).cast("string").alias(column)
            for column, value in metadata.items()
        ]
        return spark.table(qualified(prefix + layer, name)).agg(
            *columns, F.count("*").alias("row_count")
        )

    return union_all(
        summarize_table(layer, name)
        for layer, names in tables.items()
        for name in names
    )


def read_published_metrics(spark: SparkSession, prefix: str) -> DataFrame:
    """Return each table's control totals, malformed row counts and last ingestion time, read through the catalog."""

    def compute_table_metrics(layer: str, name: str) -> DataFrame:
        malformed_metrics = {
            "rescued_rows": "rescued_data",
            "ragged_rows": "ragged_line",
        }
        return spark.table(qualified(prefix + layer, name)).agg(
            *control_aggregates(name),
            *(
                F.count(column).alias(metric)
                for metric, column in malformed_metrics.items()
                if layer == "bronze"
            ),
            *(
                [F.max("ingest_datetime").alias("last_ingested_at")]
                if layer != "gold"
                else []
            ),
        )

    def compute_layer_metrics(layer: str) -> DataFrame:
        return union_labelled(
            "table_name",
            {name: compute_table_metrics(layer, name) for name in TABLE_NAMES[layer]},
        )

    return union_labelled(
        "layer", {layer: compute_layer_metrics(layer) for layer in TABLE_NAMES}
    )


@job
def layer_table_catalog(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Publish all three layers as catalog tables with comments and tags, and list their catalog metadata.

    If `data_dir` is a lake, its tables are registered in place and later loads keep them up to date. If it is a
    directory of bronze tables, the layers are built and written to `table_path` (default: the session's warehouse).
    """
    bank = open_bank(spark, data_dir)
    if isinstance(bank, StoredBank):
        lake = Lake.existing(spark, data_dir)
        lake.prefix = lake.prefix or ""
        lake.declare_names()
        return list_published(
            spark, lake.prefix, {**TABLE_NAMES, "gold": list(lake.gold)}
        )
    publish_layers(
        bank, Location(spark, table_path or spark.conf.get("spark.sql.warehouse.dir"))
    )
    return list_published(spark)


@job
def lake_named_tables(
    spark: SparkSession,
    data_dir: str,
    drill_day: date = DRILL_CUTOFF_DATE,
    table_path: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Simulate two lakes sharing a catalog to show that loads alone keep their catalog tables up to date.

    `main` loads the files from before `drill_day`, `side` loads the rest, and both are read through the catalog. Then
    `main` also loads the rest, and both are read again. Namespaces follow the pattern `<prefix>main_bronze`.
    """
    root, prefix = (
        scratch(spark, "lakes", table_path),
        prefix or f"drill_{uuid.uuid4().hex[:8]}_",
    )
    lakes = {
        name: Lake(spark, (root / name).uri, REPORT_DATE, prefix=f"{prefix}{name}_")
        for name in ("main", "side")
    }

    def snapshot_metrics(round_no: int) -> DataFrame:
        metrics_df = union_labelled(
            "lake",
            {
                name: read_published_metrics(spark, lake.prefix)
                for name, lake in lakes.items()
            },
        )
        return materialize(
            metrics_df.select(F.lit(round_no).alias("round_no"), "*"), "readings"
        )

    with (
        restored_feeds(spark, data_dir) as (main_path, main_deliveries),
        restored_feeds(spark, data_dir) as (side_path, side_deliveries),
    ):
        first_batch, second_batch = split_deliveries_by_date(main_deliveries, drill_day)
        land_deliveries(
            [*first_batch, *split_deliveries_by_date(side_deliveries, drill_day)[1]]
        )
        lakes["main"].load(main_path)
        lakes["side"].load(side_path)
        first_snapshot_df = snapshot_metrics(1)
        land_deliveries(second_batch)
        lakes["main"].load(main_path)
    return first_snapshot_df.union(snapshot_metrics(2))
