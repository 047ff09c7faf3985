"""Tests that jobs match their SQL specification, if they have one, and that all jobs handle empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tellerlake.jobs import all_jobs
from tellerlake.specs import has_spec
from tests.support import assert_same_rows, precompute_in_parallel, run_spec

JOBS = all_jobs()
MART_TYPES = {
    "transaction_summary": "int int string string bigint bigint bigint decimal(20,2) decimal(14,6)",
    "account_summary": "string string string string bigint bigint decimal(18,2) decimal(18,2) bigint decimal(18,2)",
    "branch_summary": "string string string string bigint bigint bigint decimal(28,2) decimal(30,2) bigint",
    "customer_360": "string string bigint string bigint decimal(28,2)"
    + " bigint" * 4
    + " decimal(20,2) timestamp",
}


@pytest.fixture(scope="module")
def banks(odd_bank, empty_bank, test_data) -> dict[str, str]:
    return {"odd": odd_bank, "empty": empty_bank, "small": str(test_data / "sf0.001")}


@pytest.fixture(scope="module")
def result_of(request, spark, banks):
    yield from precompute_in_parallel(
        request, lambda name, bank: JOBS[name](spark, banks[bank]).toArrow()
    )


@pytest.mark.parametrize("bank", ["odd", "empty", "small"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_spec(name)])
def test_job_matches_its_specification(result_of, banks, name, bank):
    expected = run_spec(name, banks[bank])
    assert_same_rows(result_of(name=name, bank=bank), expected)
    assert (
        bank != "odd" or expected.num_rows > 0
    ), "the odd bank must give every job something to find"


@pytest.mark.parametrize("bank", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if not has_spec(name)])
def test_job_returns_no_rows_or_zero_counts_for_empty_input(result_of, name, bank):
    rows = result_of(name=name, bank=bank).to_pylist()
    assert [row for row in rows if row.get("row_count") != 0] == []


@pytest.mark.parametrize("bank", ["small"])
@pytest.mark.parametrize("name", ["branch_summary", "branch_summary_current"])
def test_branch_marts_are_sorted_by_branch_code(result_of, name, bank):
    codes = result_of(name=name, bank=bank)["branch_code"].to_pylist()
    assert len(codes) > 100 and codes == sorted(codes)


@pytest.mark.parametrize("bank", ["empty", "small"])
@pytest.mark.parametrize("name", MART_TYPES)
def test_marts_have_expected_column_types(result_of, name, bank):
    schema = from_arrow_schema(result_of(name=name, bank=bank).schema)
    assert (
        " ".join(field.dataType.simpleString() for field in schema) == MART_TYPES[name]
    )
