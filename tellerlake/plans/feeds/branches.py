"""The branches feed. Silver keeps every ingested version of a branch (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerlake.functions.labels import label_by_keyword
from tellerlake.functions.text import title_case
from tellerlake.operators.expectations import DROP, Rule
from tellerlake.operators.history import version_history
from tellerlake.plans.feeds.feed import Feed

# Branch types in order of precedence, with the keywords to match in the title-cased branch name.
BRANCH_TYPES = {
    "Main": ["Main"],
    "Central": ["Central"],
    "Corporate": ["Corporate"],
    "Technology": ["Tech Park", "Hitech"],
    "Specialized": ["Diamond", "Marine"],
}


def _derive_columns(as_of: Column) -> dict[str, Column]:
    return {
        "branch_type": label_by_keyword(F.col("branch_name"), BRANCH_TYPES, "Other")
    }


BRANCHES = Feed(
    name="branches",
    schema={
        "branch_code": "string",
        "branch_name": "string",
        "city": "string",
        "state": "string",
        "region": "string",
    },
    id_types={},
    readers={},
    # `branch_code` is not uppercased, so a lowercase code will not join to any account. `orphan_keys` reports these.
    cleaners={
        "branch_code": F.trim,
        "branch_name": title_case,
        "city": title_case,
        "state": title_case,
        "region": title_case,
    },
    derive=_derive_columns,
    rules=(
        Rule("branch_code is not null", "branch_code IS NOT NULL", DROP),
        Rule("branch_name is not null", "branch_name IS NOT NULL"),
        Rule("city is not null", "city IS NOT NULL"),
        Rule("state is not null", "state IS NOT NULL"),
    ),
    keep=version_history,
)
