"""Detect and redact tax ids and phone numbers that bypass silver masking because of an unexpected format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.labels import flag
from tellerlake.jobs import job
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds.customers import MASKS
from tellerlake.sources.scratch import store_result


def find_unmasked_columns(versions: DataFrame) -> DataFrame:
    """Count unmasked versions per customer and PII column. The output excludes the values themselves."""
    exposed_columns = F.array(
        *(F.when(mask.exposes(F.col(name)), name) for name, mask in MASKS.items())
    )
    return (
        versions.withColumn("column_name", F.explode(exposed_columns))
        .filter("column_name IS NOT NULL")
        .groupBy("customer_id", "column_name")
        .agg(
            F.count("*").alias("exposed_versions"),
            F.min("valid_from").alias("first_exposed_at"),
            F.bool_or("is_current").alias("exposed_now"),
        )
    )


def redact_customers(customers: DataFrame) -> DataFrame:
    """Redact every unmasked PII value, and count the redactions in `redacted_fields`."""
    redacted_columns = {name: mask.redact(F.col(name)) for name, mask in MASKS.items()}
    redacted_count = sum(
        flag(mask.exposes(F.col(name))) for name, mask in MASKS.items()
    )
    return customers.withColumns(
        {**redacted_columns, "redacted_fields": redacted_count}
    )


@job
def masking_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with an unmasked tax id or phone number in a current or expired silver version."""
    return find_unmasked_columns(open_bank(spark, data_dir).customer_versions)


@job
def customers_redacted(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Write the current customers with fail-closed masking, so that no tax id or phone number is exposed."""
    columns = [
        "customer_id",
        "full_name",
        "kyc_status",
        "branch_code",
        "pan_number",
        "is_pan_valid",
        "phone_number",
    ]
    redacted = redact_customers(open_bank(spark, data_dir).customers.select(*columns))
    return store_result(redacted, "customers_redacted", table_path)
