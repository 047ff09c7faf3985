"""Jobs that load a data folder's archived CSV files through bronze, silver and gold."""

from __future__ import annotations

import threading
from contextlib import AbstractContextManager, ExitStack
from datetime import date, timedelta
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tellerlake.jobs import job
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds import FEEDS
from tellerlake.plans.medallion.continuous import ContinuousLoad
from tellerlake.plans.medallion.lake import Lake, load_lake
from tellerlake.plans.periods import REPORT_DATE
from tellerlake.session import run_in_parallel
from tellerlake.sources.archive import (
    Delivery,
    land_deliveries,
    read_archive,
    restored_files,
)
from tellerlake.sources.scratch import scratch

DRILL_CUTOFF_DATE = date(2025, 7, 5)


def restored_feeds(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[tuple[str, list[Delivery]]]:
    return restored_files(read_archive(spark, data_dir), [feed.name for feed in FEEDS])


def split_deliveries_by_date(
    deliveries: list[Delivery], cutoff_date: date
) -> tuple[list[Delivery], list[Delivery]]:
    """Split deliveries into those that arrived before `cutoff_date` and those that arrived on or after it."""
    early_deliveries = [
        delivery for delivery in deliveries if delivery.arrived_at.date() < cutoff_date
    ]
    return early_deliveries, [
        delivery for delivery in deliveries if delivery.arrived_at.date() >= cutoff_date
    ]


def build_refreshed_lake(spark: SparkSession, data_dir: str, as_of: date) -> Lake:
    """Build a new lake from the bronze tables in `data_dir`, then incrementally load the archived files."""
    lake = Lake(spark, scratch(spark, "lake").uri, as_of)
    with ExitStack() as stack:
        restore_feeds = partial(stack.enter_context, restored_feeds(spark, data_dir))
        _, (base_path, deliveries) = run_in_parallel(
            spark, [partial(lake.adopt, open_bank(spark, data_dir)), restore_feeds]
        )
        land_deliveries(deliveries)
        return lake.load(base_path)


def interrupt_load(lake: Lake, base_path: str) -> None:
    """Start a load and inject a failure after each silver flow writes a batch, but before it checkpoints that batch."""
    interrupted = threading.Event()

    def inject_failure(commit: int) -> None:
        interrupted.set()
        raise InterruptedError(f"recovery drill: stopping after silver batch {commit}")

    try:
        lake.load(base_path, after_silver_batch=inject_failure)
    except StreamingQueryException:
        if not interrupted.is_set():
            raise


@job
def medallion_full_load(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build bronze, silver and gold from CSV files in one run, and return the stored customer mart."""
    with restored_feeds(spark, data_dir) as (base_path, deliveries):
        land_deliveries(deliveries)
        lake = load_lake(spark, base_path, scratch(spark, "lake").uri, as_of)
    return lake.gold["customer_360"].read()


@job
def medallion_incremental_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Load new CSV files into a lake built from the existing bronze tables, and return the stored branch mart."""
    return (
        build_refreshed_lake(spark, data_dir, as_of)
        .gold["branch_summary"]
        .read()
        .orderBy("branch_code")
    )


@job
def medallion_restart(
    spark: SparkSession,
    data_dir: str,
    drill_day: date = DRILL_CUTOFF_DATE,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Test recovery: interrupt a load, restart it, load the remaining files, and return each table's control totals.

    The interrupted load covers the files that arrived before `drill_day`. The totals must match an uninterrupted load.
    """
    output_path = scratch(spark, "lake").uri
    with restored_feeds(spark, data_dir) as (base_path, deliveries):
        early_deliveries, remaining_deliveries = split_deliveries_by_date(
            deliveries, drill_day
        )
        land_deliveries(early_deliveries)
        interrupt_load(Lake(spark, output_path, as_of), base_path)
        load_lake(spark, base_path, output_path, as_of)
        land_deliveries(remaining_deliveries)
        lake = load_lake(spark, base_path, output_path, as_of)
    return lake.control_totals()


@job
def medallion_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers continuously with wall-clock ingest times as files land, and return each table's control totals.

    Half of the files land before startup, and the rest land while the streams run. The streams are stopped once
    gold reflects all files.
    """
    lake = Lake(spark, scratch(spark, "lake").uri, wall_clock=True)
    with restored_feeds(spark, data_dir) as (base_path, deliveries):
        midpoint = len(deliveries) // 2
        land_deliveries(deliveries[:midpoint])
        with ContinuousLoad(
            lake,
            base_path,
            timedelta(milliseconds=250),
            gold_every=timedelta(minutes=1),
        ) as load:
            land_deliveries(deliveries[midpoint:])
            load.catch_up()
    return lake.control_totals()
