"""The customers feed. Silver keeps every ingested version (SCD Type 2), with tax ID and phone number masked."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerlake.functions.dates import completed_years
from tellerlake.functions.labels import label_by_range, flag
from tellerlake.functions.parsing import read_date
from tellerlake.functions.privacy import Mask
from tellerlake.functions.text import digits_only, plain_email, title_case, upper_code
from tellerlake.operators.expectations import DROP, Rule
from tellerlake.operators.history import version_history
from tellerlake.plans.feeds.feed import Feed

# A PAN (the Indian tax ID) is five letters, four digits and a letter.
PAN_FORMAT = r"^[A-Z]{5}[0-9]{4}[A-Z]\z"
# Masking preserves a PAN's first three letters and last letter, and a ten-digit phone number's last four digits.
MASKS = {
    "pan_number": Mask(head="[A-Z]{3}", hidden="[A-Z0-9]", width=6, tail="[A-Z]"),
    "phone_number": Mask(head="", hidden="[0-9]", width=6, tail="[0-9]{4}"),
}
# Business-defined age groups, in completed years.
AGE_GROUPS = {
    "Minor": ("<", 18),
    "Young Adult": ("<=", 30),
    "Adult": ("<=", 50),
    "Mature": ("<=", 65),
}


def age_group(age: Column) -> Column:
    return label_by_range(age, AGE_GROUPS, "Senior")


def _mask_pii() -> dict[str, Column]:
    """Return the masked PII columns and `is_pan_valid`, which must be computed from the unmasked PAN."""
    masked_cols = {name: mask.apply(F.col(name)) for name, mask in MASKS.items()}
    return {**masked_cols, "is_pan_valid": flag(F.col("pan_number").rlike(PAN_FORMAT))}


def _mask_and_redact_pii() -> dict[str, Column]:
    masked_cols = _mask_pii()
    return masked_cols | {
        name: mask.redact(masked_cols[name]) for name, mask in MASKS.items()
    }


def _derive_columns(as_of: Column) -> dict[str, Column]:
    age = completed_years("date_of_birth", as_of)
    return {
        "full_name": F.concat_ws(" ", "first_name", "last_name"),
        "is_pan_valid": F.col("is_pan_valid"),
        "customer_age": age,
        "age_group": age_group(age),
        "is_kyc_verified": flag(F.col("kyc_status") == "VERIFIED"),
    }


CUSTOMERS = Feed(
    name="customers",
    schema={
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "date_of_birth": "string",
        "pan_number": "string",
        "kyc_status": "string",
        "branch_code": "string",
        "email": "string",
        "phone_number": "string",
    },
    id_types={"customer_id": "string"},
    readers={"date_of_birth": read_date},
    cleaners={
        "first_name": title_case,
        "last_name": title_case,
        "pan_number": upper_code,
        "kyc_status": upper_code,
        "branch_code": upper_code,
        "email": plain_email,
        "phone_number": digits_only,
    },
    protect=_mask_pii,
    derive=_derive_columns,
    rules=(
        Rule("customer_id is not null", "customer_id IS NOT NULL", DROP),
        Rule("branch_code is not null", "branch_code IS NOT NULL"),
        Rule(
            "kyc_status is valid", "kyc_status IN ('VERIFIED', 'PENDING', 'REJECTED')"
        ),
        Rule("PAN format is valid", "is_pan_valid = 1"),
    ),
    keep=version_history,
)

# Variant with fail-closed masking: tax IDs and phone numbers in an unexpected format are redacted before silver.
REDACTED_CUSTOMERS = replace(CUSTOMERS, protect=_mask_and_redact_pii)

# Customer attribute columns, excluding the key, lineage and derived columns.
CUSTOMER_FIELDS = tuple(name for name in CUSTOMERS.schema if name != CUSTOMERS.key)
