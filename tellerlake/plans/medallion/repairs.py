"""Repairs to data already loaded into a lake: load rollback, rescued column promotion and customer erasure.

Each repair flags bronze rows and defines a transform for them. Silver is rebuilt for the affected keys only, then gold
is refreshed, and bronze is rewritten last. This order makes repairs restartable and idempotent: rerunning an
interrupted repair matches the rows again, and rerunning a completed one matches none. Loads must not run during a
repair.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.dates import start_of_day
from tellerlake.functions.measures import total
from tellerlake.functions.text import upper_code
from tellerlake.jobs import job
from tellerlake.operators.joins import bloom_prefilter
from tellerlake.operators.records import (
    Schema,
    adopt_rescued,
    adoptable_names,
    rescued_fields,
)
from tellerlake.operators.unions import union_all, union_labelled
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    FEEDS,
    TRANSACTIONS,
    Feed,
)
from tellerlake.plans.feeds.customers import PAN_FORMAT
from tellerlake.plans.medallion.lake import Lake, record_id_columns
from tellerlake.plans.medallion.loads import (
    DRILL_CUTOFF_DATE,
    split_deliveries_by_date,
    build_refreshed_lake,
    restored_feeds,
)
from tellerlake.plans.periods import REPORT_DATE
from tellerlake.session import run_in_parallel
from tellerlake.sources.archive import land_deliveries
from tellerlake.sources.location import Location
from tellerlake.sources.scratch import Store, materialize, scratch, workspace
from tellerlake.sources.tables import MATCH_FLAG, Transform, without_hits

# Schema drift: columns that the source systems have added since the feed schemas were agreed.
ADDED_COLUMNS = {
    TRANSACTIONS: {"terminal_no": "bigint", "remarks": "string"},
    ACCOUNTS: {"interest_rate": "string", "is_joint": "string"},
    CUSTOMERS: {"address": "string"},
    BRANCHES: {"tier": "bigint"},
}


@dataclass(frozen=True)
class _Repair:
    """The definition of a repair for one feed.

    `mark` sets `MATCH_FLAG` on bronze rows, and `change` transforms or deletes the flagged rows. Silver rows that
    satisfy `still_valid` are left unchanged.
    """

    mark: Transform
    still_valid: Column
    change: Transform = without_hits


def _apply_repairs(lake: Lake, repairs: Mapping[Feed, _Repair]) -> None:
    def rebuild_silver(feed: Feed, store: Store) -> Feed | None:
        repair = repairs[feed]
        flagged_df = repair.mark(lake.bronze[feed].read())
        affected_keys_df = store(
            feed.keys_of(flagged_df.filter(MATCH_FLAG)).dropna().distinct()
        )
        repaired_df = repair.change(flagged_df).drop(MATCH_FLAG)
        missing_columns = set(feed.unmasked(repaired_df).columns) - set(
            lake.silver[feed].table.schema.names
        )
        if affected_keys_df.isEmpty() and not missing_columns:
            return None
        lake.silver[feed].rebuild(affected_keys_df, repaired_df, repair.still_valid)
        return feed

    def rewrite_bronze(feed: Feed) -> None:
        lake.bronze[feed].table.rewrite(repairs[feed].mark, repairs[feed].change)

    with workspace(lake.spark, "repair") as store:
        rebuilt_feeds = run_in_parallel(
            lake.spark, (partial(rebuild_silver, feed, store) for feed in repairs)
        )
    if TRANSACTIONS in rebuilt_feeds:
        lake.subtotals.recount(lake.silver[TRANSACTIONS].table)
    lake.refresh_gold()
    run_in_parallel(lake.spark, (partial(rewrite_bronze, feed) for feed in repairs))
    lake.declare_names()


def loaded_between(first_day: date, last_day: date) -> Column:
    loaded_at = F.col("ingest_datetime")
    return (loaded_at >= start_of_day(first_day)) & (
        loaded_at < start_of_day(last_day + timedelta(days=1))
    )


def roll_back_loads(
    lake: Lake, load_filter: Column, feeds: Iterable[Feed] = FEEDS
) -> None:
    """Roll back the loads whose `ingest_datetime` matches `load_filter` in all three layers, as if they never ran.

    Their files remain marked as processed, so later loads do not re-ingest them. Data quality counts still reflect
    everything that was delivered.
    """
    lake.catch_up()
    _apply_repairs(
        lake,
        dict.fromkeys(
            feeds,
            _Repair(lambda df: df.withColumn(MATCH_FLAG, load_filter), ~load_filter),
        ),
    )


def promote_rescued_columns(lake: Lake, added: Mapping[Feed, Schema]) -> None:
    """Append columns to the stored schemas and backfill them without re-reading any landed files.

    Existing rows have their values moved out of `rescued_data`, except values that do not fit the column type. The
    new columns pass through to silver without cleaning or masking.
    """

    def build_validated_repair(feed: Feed, columns: Schema) -> _Repair:
        existing_names = {
            *lake.bronze[feed].table.schema.names,
            *lake.silver[feed].table.schema.names,
        }
        for name, data_type in columns.items():
            if name != name.strip().lower() or (
                name in existing_names and stored_schemas[feed].get(name) != data_type
            ):
                raise ValueError(
                    f"{feed.name} cannot take a new {data_type} column named {name!r}"
                )
        has_rescued_values = F.isnotnull("rescued_data") & (
            F.size(adoptable_names(columns)) > 0
        )
        promote_columns = partial(adopt_rescued, columns=columns)
        return _Repair(
            lambda df: df.withColumn(MATCH_FLAG, has_rescued_values),
            F.lit(False),
            promote_columns,
        )

    stored_schemas = {feed: lake.bronze[feed].stored_schema() for feed in added}
    repairs = {
        feed: build_validated_repair(feed, columns) for feed, columns in added.items()
    }
    lake.catch_up()
    for feed, columns in added.items():
        if columns.keys() - stored_schemas[feed].keys():
            lake.bronze[feed].store_schema({**stored_schemas[feed], **columns})
    _apply_repairs(lake, repairs)


def erase_customers(lake: Lake, requests_df: DataFrame) -> list[Location]:
    """Delete the customer records for each requested `customer_id` from bronze, silver, its change feed and the marts.

    A bronze row with a null ID is also deleted if a digit sequence in its rescued ID equals a requested ID, or if it
    shares a valid tax ID with a requested customer. Accounts and transactions are retained.

    Superseded table versions created by this run are removed. Those from earlier runs are returned; they still contain
    the erased rows until the storage retention job removes them.
    """
    lake.catch_up()
    bronze_df = lake.bronze[CUSTOMERS].read()
    customer_id = F.expr("try_cast(customer_id AS BIGINT)")
    rescued_id = rescued_fields()["customer_id"]
    tax_id = upper_code(F.col("pan_number"))

    with workspace(lake.spark, "erasure") as store:
        ids_df = store(requests_df.select(customer_id.alias("_id")).dropna().distinct())
        tax_ids_df = bronze_df.join(
            ids_df, customer_id == F.col("_id"), "left_semi"
        ).filter(tax_id.rlike(PAN_FORMAT))
        tax_ids_df = store(tax_ids_df.select(tax_id.alias("_tax_id")).distinct())
        digits_df = (
            bronze_df.filter("customer_id IS NULL")
            .select(rescued_id.alias("_sent_id"))
            .distinct()
        )
        digits_df = digits_df.selectExpr(
            "_sent_id", "explode(regexp_extract_all(_sent_id, '[0-9]+', 0)) AS digits"
        )
        rescued_ids_df = store(
            digits_df.join(ids_df, F.expr("digits = string(_id)"), "left_semi")
            .select("_sent_id")
            .distinct()
        )

        def flag_for_erasure(df: DataFrame) -> DataFrame:
            with_id_df = df.filter("customer_id IS NOT NULL").join(
                ids_df, customer_id == F.col("_id"), "left"
            )
            null_id_df = df.filter("customer_id IS NULL").join(
                rescued_ids_df, rescued_id == F.col("_sent_id"), "left"
            )
            joined_df = union_all(
                [
                    with_id_df,
                    null_id_df.join(tax_ids_df, tax_id == F.col("_tax_id"), "left"),
                ]
            )
            is_match = F.expr("coalesce(string(_id), _sent_id, _tax_id) IS NOT NULL")
            return joined_df.withColumn(MATCH_FLAG, is_match).drop(
                "_id", "_sent_id", "_tax_id"
            )

        _apply_repairs(lake, {CUSTOMERS: _Repair(flag_for_erasure, F.lit(False))})

    remaining_folders = [
        folder for folder in lake.superseded([CUSTOMERS]) if not folder.remove_if_own()
    ]
    if remaining_folders:
        warnings.warn(
            f"erased rows remain in {len(remaining_folders)} superseded folders until those are removed",
            stacklevel=2,
        )
    return remaining_folders


def diff_rollback(feed: Feed, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the rows of `before_df` that were removed, replaced or extended.

    Both inputs must have the columns from `record_id_columns`.
    """
    join_keys = (
        ["record_key", "ingest_datetime"] if feed.keeps_history else ["record_key"]
    )
    new_value_exprs = [
        f"{name} AS new_{name}"
        for name in ("file_name", "ingest_datetime", "money_value", "valid_to")
    ]
    outcome_expr = """CASE
        WHEN new_ingest_datetime IS NULL THEN 'removed'
        WHEN new_ingest_datetime != ingest_datetime THEN 'replaced'
        WHEN new_valid_to IS DISTINCT FROM valid_to THEN 'extended'
    END AS outcome"""
    joined_df = before_df.join(
        after_df.selectExpr(*join_keys, *new_value_exprs), join_keys, "left"
    )
    new_columns = (name for name in joined_df.columns if name.startswith("new_"))
    return joined_df.selectExpr(
        "record_key", "ingest_datetime", outcome_expr, *new_columns
    ).filter("outcome IS NOT NULL")


@job
def load_rollback(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 1),
    last_day: date = date(2025, 3, 31),
) -> DataFrame:
    """Simulate rolling back the loads in a date range, and list the silver rows that are removed or changed.

    `outcome` is "replaced" if the key's record now comes from another delivery, "extended" if a version's validity
    period is now longer, and "removed" otherwise. Runs on a scratch lake over the bronze tables in `data_dir`, which
    are not modified.
    """
    lake = Lake(spark, scratch(spark, "lake").uri, REPORT_DATE).adopt(
        open_bank(spark, data_dir)
    )
    load_filter = loaded_between(first_day, last_day)

    def select_record_ids(feed: Feed, silver_df: DataFrame) -> DataFrame:
        return silver_df.select(record_id_columns(feed, feed.silver_name, silver_df))

    def snapshot_affected_rows(feed: Feed) -> DataFrame:
        silver_df = lake.silver[feed].read()
        affected_df = silver_df.filter(load_filter)
        if feed.keeps_history:
            affected_df = silver_df.join(
                affected_df.select(feed.key), feed.key, "left_semi"
            )
        return materialize(select_record_ids(feed, affected_df), "before")

    def read_repaired_rows(feed: Feed) -> DataFrame:
        return select_record_ids(
            feed,
            bloom_prefilter(
                lake.silver[feed].read(),
                F.col(feed.key),
                snapshots[feed].select("record_key"),
            ),
        )

    snapshots = dict(
        zip(
            FEEDS,
            run_in_parallel(
                spark, (partial(snapshot_affected_rows, feed) for feed in FEEDS)
            ),
        )
    )
    roll_back_loads(lake, load_filter)
    diffs = {
        feed.silver_name: diff_rollback(feed, snapshots[feed], read_repaired_rows(feed))
        for feed in FEEDS
    }
    return union_labelled("table_name", diffs)


@job
def schema_migration(
    spark: SparkSession,
    data_dir: str,
    drill_day: date = DRILL_CUTOFF_DATE,
    added: Mapping[Feed, Schema] = ADDED_COLUMNS,
) -> DataFrame:
    """Simulate promoting new source columns between two loads, and return those columns from silver.

    The first load ingests the files that arrived before `drill_day`, and the second ingests the rest.
    """
    lake = Lake(spark, scratch(spark, "lake").uri, REPORT_DATE)
    with restored_feeds(spark, data_dir) as (base_path, deliveries):
        first_batch, second_batch = split_deliveries_by_date(deliveries, drill_day)
        land_deliveries(first_batch)
        promote_rescued_columns(lake.load(base_path), added)
        land_deliveries(second_batch)
        lake.load(base_path)

    def read_promoted_columns(feed: Feed) -> DataFrame:
        key = F.col(feed.key).cast("string").alias("record_key")
        return (
            lake.silver[feed]
            .read()
            .select(key, "ingest_datetime", "file_name", *added.get(feed, ()))
        )

    return union_labelled(
        "table_name",
        {
            feed.silver_name: read_promoted_columns(feed)
            for feed in dict.fromkeys([*added, *FEEDS])
        },
    )


@job
def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate erasing the customers in `erasure_requests`, and count erased and remaining rows per customer and layer.

    Runs on a new lake over the bronze tables and files in `data_dir`, which are not modified. Rows with a null ID are
    grouped as one customer.
    """
    lake = build_refreshed_lake(spark, data_dir, REPORT_DATE)
    tables = {
        "bronze": lake.bronze[CUSTOMERS],
        "versions": lake.silver[CUSTOMERS],
        "mart": lake.gold["customer_360"],
    }
    requests = spark.read.schema("customer_id bigint, requested_at timestamp")
    requests = requests.parquet(f"{data_dir}/erasure_requests.parquet")

    def build_row_counters(suffix: str) -> DataFrame:
        customer_id = F.col("customer_id").cast("bigint")
        return union_all(
            table.read().select(customer_id, F.lit(1).alias(f"{name}_{suffix}"))
            for name, table in tables.items()
        )

    before_df = materialize(build_row_counters("before"), "before")
    erase_customers(lake, requests)
    return (
        union_all(
            [
                before_df,
                build_row_counters("left"),
                requests.dropna(subset="customer_id"),
            ]
        )
        .groupBy("customer_id")
        .agg(
            F.min("requested_at").alias("requested_at"),
            *(
                (total(f"{name}_before") - total(f"{name}_left")).alias(
                    f"{name}_erased"
                )
                for name in ("bronze", "versions")
            ),
            *(total(f"{name}_left").alias(f"{name}_left") for name in tables),
        )
    )
