"""Tests that sketch-based reports match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tellerlake.plans.reports.estimates import (
    QUANTILES,
    approx_active_customers,
    approx_amount_quantiles,
    find_heavy_hitters,
)
from tests.support import assert_same_rows, run_sql, to_tuples

EXACT_ACTIVE_CUSTOMERS_SQL = """
    SELECT coalesce(period, 'ALL'), coalesce(place, 'ALL'), count(*), count(DISTINCT customer_id)
    FROM (
        SELECT strftime(txn_timestamp, '%Y-%m') AS period, coalesce(region, 'UNKNOWN') AS place, customer_id
        FROM postings
        JOIN clean_accounts ON postings.account_id = clean_accounts.account_id::BIGINT
        LEFT JOIN current_branches USING (branch_code)
    )
    GROUP BY CUBE (period, place)"""
SORTED_AMOUNTS_SQL = """
    SELECT date_trunc('month', txn_timestamp)::DATE, channel_category, list(amount ORDER BY amount)
    FROM clean_transactions
    GROUP BY ALL"""


@pytest.fixture(params=["odd", "large"])
def bank(request, odd_bank, test_data) -> str:
    return odd_bank if request.param == "odd" else str(test_data / "sf0.1")


def index_by_group(table) -> dict[tuple, tuple]:
    return {row[:2]: row[2:] for row in to_tuples(table)}


def test_approx_active_customers_are_within_five_percent(spark, bank):
    estimated = index_by_group(approx_active_customers(spark, bank))
    exact = index_by_group(run_sql(EXACT_ACTIVE_CUSTOMERS_SQL, bank))
    assert estimated.keys() == exact.keys()
    for group, (transaction_count, customer_count) in exact.items():
        assert estimated[group] == (
            transaction_count,
            pytest.approx(customer_count, rel=0.05, abs=2),
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, bank):
    estimated = index_by_group(approx_amount_quantiles(spark, bank))
    exact = index_by_group(run_sql(SORTED_AMOUNTS_SQL, bank))
    assert estimated.keys() == exact.keys()
    for group, (amounts,) in exact.items():
        count, min_amount, *quantiles, max_amount = estimated[group]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        tolerance = 0.002 * count + 1
        for probability, amount in zip(QUANTILES.values(), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_finds_heavy_hitter_in_single_partition_among_unique_keys(spark):
    key_expr = "CASE WHEN id < 200 THEN -1 WHEN id < 399 THEN -2 WHEN id < 20000 THEN id END AS key"
    assert_same_rows(
        find_heavy_hitters(
            spark.range(0, 21_000, 1, 7).selectExpr(key_expr), "key", 0.01
        ),
        [(-1, 200, 20_000)],
    )
