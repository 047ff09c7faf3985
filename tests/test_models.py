"""Test that models beat simple baselines on held-out data, avoid leakage, and handle edge cases and small inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tellerlake.plans.bank import open_bank
from tellerlake.plans.models.forecast import (
    HISTORY_END,
    daily_volume_forecast,
    forecast_counts,
)
from tellerlake.plans.models.scores import (
    MODEL_CUTOFF,
    account_inactivity_model,
    score_failures,
    score_inactivity,
    transaction_failure_model,
)
from tellerlake.plans.models.segments import (
    SEGMENT_FEATURES,
    customer_segments,
    fit_centroids,
    with_segments,
)
from tellerlake.plans.periods import FEED_START
from tests.support import make_df, run_sql, to_tuples

CHANNEL_FAILURE_RATE_SQL = f"""
    SELECT txn_id, (status = 'FAILED')::INT AS outcome,
        avg((status = 'FAILED')::INT) FILTER (txn_timestamp < '{MODEL_CUTOFF}') OVER (PARTITION BY channel) AS baseline
    FROM clean_transactions
    WHERE status != 'PENDING'
    QUALIFY txn_timestamp >= '{MODEL_CUTOFF}'"""
TIME_SINCE_LAST_USE_SQL = f"""
    SELECT account_id, (max(txn_timestamp) < '{MODEL_CUTOFF}')::INT AS outcome,
        -epoch(max(txn_timestamp) FILTER (txn_timestamp < '{MODEL_CUTOFF}')) AS baseline,
        count(*) FILTER (txn_timestamp < '{MODEL_CUTOFF}') AS recent
    FROM postings
    WHERE txn_timestamp::DATE - DATE '{MODEL_CUTOFF}' BETWEEN -90 AND 89
    GROUP BY account_id
    HAVING recent > 0"""
DAILY_COUNTS_SQL = f"""
    SELECT channel_category, txn_timestamp::DATE - DATE '{HISTORY_END}', count(*)
    FROM clean_transactions
    GROUP BY ALL"""


@pytest.fixture(scope="module")
def bank(test_data) -> str:
    return str(test_data / "sf0.01")


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def join_baseline(scores_df, sql: str, data_dir: str) -> pd.DataFrame:
    """Join the scored rows one-to-one with the `outcome` and `baseline` columns returned by `sql`."""
    joined_pdf = scores_df.toPandas().merge(
        run_sql(sql, data_dir).to_pandas(), how="outer", validate="1:1", indicator=True
    )
    assert (joined_pdf["_merge"] == "both").all()
    return joined_pdf.fillna({"baseline": joined_pdf.baseline.mean()})


def test_failure_model_beats_channel_failure_rate_baseline(spark, bank):
    pdf = join_baseline(
        transaction_failure_model(spark, bank), CHANNEL_FAILURE_RATE_SQL, bank
    )
    assert (pdf.is_failed == pdf.outcome).all()
    assert (
        roc_auc(pdf.failure_probability, pdf.outcome)
        >= roc_auc(pdf.baseline, pdf.outcome) + 0.03
    )
    assert pdf.failure_probability.mean() == pytest.approx(pdf.outcome.mean(), abs=0.02)


def test_inactivity_model_beats_recency_baseline(spark, bank):
    pdf = join_baseline(
        account_inactivity_model(spark, bank), TIME_SINCE_LAST_USE_SQL, bank
    )
    assert (pdf.went_inactive == pdf.outcome).all() and (
        pdf.recent_transactions == pdf.recent
    ).all()
    scores = pdf.inactivity_probability
    assert roc_auc(scores, pdf.outcome) >= roc_auc(pdf.baseline, pdf.outcome) + 0.02
    assert scores.mean() == pytest.approx(pdf.outcome.mean(), abs=0.06)


def test_forecast_beats_trailing_four_week_mean(spark, bank):
    counts = {
        (category, day): count
        for category, day, count in to_tuples(run_sql(DAILY_COUNTS_SQL, bank))
    }
    rows = to_tuples(daily_volume_forecast(spark, bank))
    assert len(rows) == 28 * len({category for category, _ in counts})
    forecast_error = baseline_error = 0
    for category, day, actual, forecast in rows:
        assert actual == counts.get((category, (day - HISTORY_END).days), 0)
        forecast_error += abs(forecast - actual)
        baseline_error += abs(
            np.mean([counts.get((category, -lag), 0) for lag in range(28)]) - actual
        )
    assert forecast_error <= 0.9 * baseline_error


@pytest.mark.parametrize("score", [score_failures, score_inactivity])
def test_scores_on_edge_cases_have_no_leakage_from_post_cutoff_outcomes(
    spark, odd_bank, score
):
    transactions_df = open_bank(spark, odd_bank).transactions
    is_held_out = F.expr(f"txn_timestamp >= '{MODEL_CUTOFF}' AND status != 'PENDING'")
    relabeled_df = transactions_df.withColumn(
        "status", F.when(is_held_out, "FAILED").otherwise(F.col("status"))
    )
    original_scores, relabeled_scores = (
        {
            key: probability
            for key, *_, probability in to_tuples(score(df, MODEL_CUTOFF))
        }
        for df in (transactions_df, relabeled_df)
    )
    assert original_scores and all(
        0 <= probability <= 1 for probability in original_scores.values()
    )
    assert relabeled_scores == pytest.approx(original_scores, abs=1e-6)


def test_forecast_on_edge_cases_has_no_leakage_from_future_data(spark, odd_bank):
    transactions_df = open_bank(spark, odd_bank).transactions
    full_data_forecast, history_only_forecast = (
        {
            row[:2]: row[3]
            for row in to_tuples(forecast_counts(df, FEED_START, HISTORY_END))
        }
        for df in (
            transactions_df,
            transactions_df.where(f"to_date(txn_timestamp) <= '{HISTORY_END}'"),
        )
    )
    assert full_data_forecast and min(full_data_forecast.values()) >= 0
    assert history_only_forecast == pytest.approx(full_data_forecast)


def test_segments_have_lower_inertia_than_amount_quintiles(spark, bank):
    customers_pdf = (
        customer_segments(spark, bank)
        .toPandas()
        .sort_values(["total_transaction_amount", "customer_id"])
    )
    log_features = np.log1p(customers_pdf[list(SEGMENT_FEATURES)].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each cluster centroid."""
        return np.stack(
            [
                ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in range(5)
            ]
        )

    def compute_inertia(labels: np.ndarray) -> float:
        return np.choose(labels, squared_distances(labels)).sum()

    segments = customers_pdf.segment.to_numpy()
    quintiles = np.arange(len(points)) * 5 // len(points)
    assert set(segments) == set(range(5))
    assert (squared_distances(segments).argmin(axis=0) == segments).mean() >= 0.95
    assert compute_inertia(segments) <= 0.75 * compute_inertia(quintiles)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_customers_get_separate_segments(spark, distinct):
    df = make_df(
        spark,
        "amount int, constant int",
        [(0, 1)] * 200 + [(amount, 1) for amount in range(distinct)],
    )
    assignments = set(
        to_tuples(with_segments(df, ["amount", "constant"]).select("amount", "segment"))
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == distinct


def test_fit_reinitializes_empty_cluster_and_converges(spark):
    points_df = make_df(
        spark,
        "point array<double>, count long",
        [([value], 1) for value in (0, 2, 10, 12, 100, 102)],
    )
    assert sorted(fit_centroids(points_df, [[0.0], [100.0], [5000.0]], wanted=3)) == [
        [1],
        [11],
        [101],
    ]
