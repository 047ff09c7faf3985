"""Know Your Customer (KYC) reports and customer identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.dates import MICROS_PER_DAY, micros_between, month_start
from tellerlake.functions.measures import total
from tellerlake.jobs import job
from tellerlake.operators.components import find_connected_components
from tellerlake.operators.history import collapse_runs
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.operators.totals import add_up
from tellerlake.plans.bank import Bank, open_bank
from tellerlake.plans.feeds import CUSTOMERS
from tellerlake.plans.feeds.accounts import IS_OPEN
from tellerlake.plans.feeds.customers import PAN_FORMAT
from tellerlake.plans.gold.rollups import aggregate_account_activity, with_activity
from tellerlake.session import cached

# Ten digits that are not all the same.
_PLAUSIBLE_PHONE_PATTERN = r"^(?!(\d)\1{9})\d{10}\z"


def compute_unverified_exposure(bank: Bank) -> DataFrame:
    """Aggregate open accounts of unverified customers by branch, currency and KYC status group."""
    successful_activity = aggregate_account_activity(
        bank.transactions.filter("status = 'SUCCESS'")
    )
    per_owner = (
        with_activity(bank.accounts.filter(IS_OPEN), successful_activity)
        .groupBy("customer_id", "branch_code", "currency")
        .agg(
            F.count("*").alias("account_count"),
            F.expr("1L AS customer_count"),
            F.sum("balance").alias("total_balance"),
            total("transaction_count").alias("transaction_count"),
            total("transaction_amount").alias("transaction_amount"),
        )
    )
    kyc_groups = bank.customers.selectExpr(
        "customer_id",
        "if(kyc_status IN ('VERIFIED', 'PENDING', 'REJECTED'), kyc_status, 'INVALID') AS kyc_group",
    )
    with_kyc = per_owner.join(kyc_groups, "customer_id", "left").fillna(
        "NO_CUSTOMER", subset="kyc_group"
    )
    unverified = with_kyc.filter("kyc_group != 'VERIFIED'")
    return add_up(
        unverified.drop("customer_id"), ["branch_code", "currency", "kyc_group"]
    )


def summarize_kyc_transitions(customer_versions: DataFrame) -> DataFrame:
    """Count KYC status transitions per month, with the average days spent in the previous status."""
    runs = collapse_runs(customer_versions, ["customer_id"], ["kyc_status"])
    days_in_status = micros_between("valid_from", "valid_to") / MICROS_PER_DAY
    return (
        runs.withColumn(
            "to_status",
            F.lead("kyc_status").over(
                Window.partitionBy("customer_id").orderBy("valid_from")
            ),
        )
        .filter("NOT is_current")
        .groupBy(
            month_start("valid_to").alias("month_start"),
            F.col("kyc_status").alias("from_status"),
            "to_status",
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.avg(days_in_status).alias("average_days_before"),
        )
    )


def _extract_hashed_identifiers(customers: DataFrame) -> DataFrame:
    """Return distinct (customer, identifier) pairs. Identifiers are hashes of type and value, never raw values."""
    validity_checks = {
        "pan_number": F.col("pan_number").rlike(PAN_FORMAT),
        "email": F.col("email").contains("@"),
        "phone_number": F.col("phone_number").rlike(_PLAUSIBLE_PHONE_PATTERN),
    }
    digests = [
        F.when(check, F.unhex(F.sha2(F.concat(F.lit(f"{col}:"), col), 256)))
        for col, check in validity_checks.items()
    ]
    return (
        customers.select("node", F.explode(F.array(*digests)).alias("identifier"))
        .dropna()
        .distinct()
    )


def find_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Cluster customers by shared identifiers, returning each one's cluster ID (minimum customer ID) and cluster size.

    Customers sharing an identifier are linked to its minimum customer ID rather than pairwise, so the edge count is
    linear: a phone number shared by a million customers produces a million edges.
    """
    customers = CUSTOMERS.unmasked(raw_customers).dropna(subset="customer_id")
    customers = customers.withColumn("node", F.expr("try_cast(customer_id AS BIGINT)"))
    identifiers = _extract_hashed_identifiers(customers)
    holder_counts = identifiers.groupBy("identifier").agg(
        F.min("node").alias("least"), F.count("*").alias("holders")
    )
    with cached(identifiers), cached(holder_counts.filter("holders > 1")) as shared_df:
        edges = salted_join(
            identifiers,
            shared_df,
            "identifier",
            HotKeys.from_sizes(shared_df.drop("least")),
            "inner",
        )
        clusters = find_connected_components(edges.select("node", "least"))
    return (
        customers.select("customer_id", "node")
        .distinct()
        .join(clusters, "node", "left")
        .selectExpr(
            "customer_id",
            "coalesce(string(component), customer_id) AS cluster_id",
            "coalesce(component_size, 1) AS cluster_size",
        )
    )


@job
def kyc_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report balances and transaction volume per branch for open accounts whose owner is not KYC-verified.

    `kyc_group` is PENDING, REJECTED, INVALID for any other status, or NO_CUSTOMER for an owner without a record.
    """
    return compute_unverified_exposure(open_bank(spark, data_dir))


@job
def kyc_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly KYC status transitions and the average time spent in the previous status."""
    return summarize_kyc_transitions(open_bank(spark, data_dir).customer_versions)


@job
def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that have ever shared a tax ID, email or phone number, directly or transitively.

    Reads from bronze because masked values cannot be compared. Identifiers are never stored or returned.
    """
    return find_identity_clusters(open_bank(spark, data_dir).raw(CUSTOMERS))
