"""Backfill silver transactions from rescued data in bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.jobs import job
from tellerlake.operators.records import LINEAGE_COLUMNS, rescued_fields
from tellerlake.plans.bank import StoredBank, open_bank
from tellerlake.plans.bronze.ingest import ingest_archive
from tellerlake.plans.feeds import TRANSACTIONS
from tellerlake.plans.medallion.lake import Lake
from tellerlake.plans.silver.flows import FirstSeenDedupFlow
from tellerlake.sources.scratch import scratch


def backfill_renamed_column(
    silver: FirstSeenDedupFlow, bronze: DataFrame, column: str, sent_as: str
) -> DataFrame:
    """Append and return the rows missing from silver because the source renamed `column` to `sent_as`.

    Repaired rows go through the standard validation rules and existing silver keys are left unchanged, so the
    backfill is idempotent. Bronze is not modified. The flow must not be running.
    """
    repaired = (
        bronze.filter(F.isnull(column))
        .withColumn(column, rescued_fields()[sent_as])
        .dropna(subset=column)
    )
    commit_id = f"backfill-{silver.table.version()}"
    silver.apply(repaired, commit_id)
    return silver.table.read_commit(commit_id)


@job
def rescued_amount_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill transactions rejected by silver because their source file named the amount column `txn_amount`.

    Recovered rows are appended to silver and returned; existing transactions are unchanged. An existing lake is
    backfilled in place and its gold marts are refreshed. A line archive is first ingested into new tables.
    """
    lake = (
        Lake.existing(spark, data_dir)
        if isinstance(open_bank(spark, data_dir), StoredBank)
        else None
    )
    if lake:
        bronze = lake.bronze[TRANSACTIONS].table
        silver = lake.silver[TRANSACTIONS]
    else:
        bronze = ingest_archive(spark, data_dir, [TRANSACTIONS])[
            TRANSACTIONS.name
        ].table
        silver = FirstSeenDedupFlow(
            TRANSACTIONS, scratch(spark, TRANSACTIONS.silver_name)
        )
    recovered = backfill_renamed_column(
        silver.run(bronze.backlog()), bronze.read(), "amount", sent_as="txn_amount"
    )
    if lake:
        lake.refresh_gold()
    return recovered.select(*TRANSACTIONS.schema, *LINEAGE_COLUMNS)
