"""Payment failure and account inactivity models. Both are trained only on data from before a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.dates import date_or_today, start_of_day
from tellerlake.functions.labels import flag
from tellerlake.functions.measures import total
from tellerlake.jobs import job
from tellerlake.plans.bank import open_bank
from tellerlake.plans.feeds.transactions import IS_POSTED
from tellerlake.session import cached
from tellerlake.sources.scratch import materialize

MODEL_CUTOFF = date(2025, 4, 1)
HORIZON_DAYS = 90
# Training snapshot dates for the inactivity model, in days before the cutoff. Every label is known by the cutoff.
TRAINING_OFFSETS = (90, 135, 180)


def _fit_and_score(
    train_df: DataFrame, scoring_df: DataFrame, featurizer: Transformer, output_col: str
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add its predicted probability to `scoring_df` as `output_col`.

    `train_df` must have `label` and `weight` columns. The L2 penalty is a unit Gaussian prior on each coefficient. It
    limits overfitting on rare categories and weakens as the training set grows.
    """
    with cached(
        featurizer.transform(train_df).select("features", "label", "weight")
    ) as features_df:
        total_weight, positive_weight = features_df.agg(
            total("weight"), total(F.expr("weight * label"))
        ).first()
        if positive_weight in (0, total_weight):
            return scoring_df.withColumn(
                output_col, F.lit((positive_weight + 1) / (total_weight + 2))
            )
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / total_weight,
            standardization=False,
            tol=1e-5,
        ).fit(features_df)
    return model.transform(featurizer.transform(scoring_df)).withColumn(
        output_col, vector_to_array(F.col("probability"))[1]
    )


def score_failures(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Predict the failure probability of settled payments on or after the cutoff from channel, type, hour and amount.

    Earlier payments are pre-aggregated by features and label, so training iterates over the counts and scans the
    payments only once. Feature hashing avoids building a category vocabulary.
    """
    settled_df = transactions.filter(
        "status != 'PENDING' AND txn_timestamp IS NOT NULL"
    ).select(
        "txn_id",
        "channel",
        "txn_type",
        F.hour("txn_timestamp").cast("string").alias("hour"),
        F.round(F.log10("amount") - 3, 1).alias("size"),
        flag(F.col("status") == "FAILED").alias("is_failed"),
        (F.col("txn_timestamp") < start_of_day(cutoff)).alias("is_past"),
    )
    settled_df = materialize(settled_df, "settled")
    feature_cols = ["channel", "txn_type", "hour", "size"]
    train_df = (
        settled_df.filter("is_past")
        .groupBy(*feature_cols, "is_failed")
        .count()
        .toDF(*feature_cols, "label", "weight")
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=2**13
    )
    scored_df = _fit_and_score(
        train_df, settled_df.filter("NOT is_past"), hasher, "failure_probability"
    )
    return scored_df.select("txn_id", "is_failed", "failure_probability")


def _build_usage_snapshots(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Build usage features and an inactivity label per account and snapshot date (`offset` days before the cutoff).

    Each snapshot includes only the accounts that were recently active as of its date.
    """
    daily_df = (
        transactions.filter(IS_POSTED)
        .groupBy(
            "account_id",
            F.datediff(date_or_today(cutoff), "txn_timestamp").alias(
                "days_before_cutoff"
            ),
        )
        .count()
        .withColumn("offset", F.explode(F.lit([0, *TRAINING_OFFSETS])))
    )
    days_ago = F.col("days_before_cutoff") - F.col("offset")
    is_before_snapshot = days_ago >= 1

    def count_postings(min_days_ago: int, max_days_ago: int) -> Column:
        return total("count", where=days_ago.between(min_days_ago, max_days_ago))

    return (
        daily_df.groupBy("account_id", "offset")
        .agg(
            count_postings(1, HORIZON_DAYS).alias("recent_transactions"),
            F.count_if(days_ago.between(1, 30)).alias("days_used_lately"),
            F.count_if(days_ago.between(1, HORIZON_DAYS)).alias("days_used_recently"),
            F.count_if(is_before_snapshot).alias("days_used"),
            F.min(F.when(is_before_snapshot, days_ago)).alias("idle_days"),
            F.max(F.when(is_before_snapshot, days_ago)).alias("known_days"),
            flag(count_postings(1 - HORIZON_DAYS, 0) == 0).alias("went_inactive"),
        )
        .filter("recent_transactions > 0")
    )


def score_inactivity(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that an account active in the 90 days before the cutoff is inactive for the next 90.

    The model is trained on equivalent snapshots at earlier dates. The strongest predictors are the account's baseline
    usage rate and the activity expected at that rate since its last transaction.
    """
    usage_rate = F.col("days_used") / (F.col("known_days") + HORIZON_DAYS)
    features = {
        "log_rate": F.log(usage_rate),
        "missed_uses": F.log1p(usage_rate * F.col("idle_days")),
        "chance_of_a_lull": F.exp(-usage_rate * HORIZON_DAYS),
        "idleness": F.col("idle_days") / HORIZON_DAYS,
        "late_use": F.log1p("days_used_lately"),
        "recent_use": F.log1p("days_used_recently"),
    }
    features["long_silence"] = features["missed_uses"] ** 2
    usage_df = materialize(
        _build_usage_snapshots(transactions, cutoff), "usage"
    ).withColumns(features)
    train_df = usage_df.filter("offset > 0").selectExpr(
        *features, "went_inactive AS label", "1 AS weight"
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    scored_df = _fit_and_score(
        train_df, usage_df.filter("offset = 0"), assembler, "inactivity_probability"
    )
    return scored_df.select(
        "account_id", "recent_transactions", "went_inactive", "inactivity_probability"
    )


@job
def transaction_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Train a failure model on payments before the cutoff, and score the later ones.

    `is_failed` is the ground-truth label for evaluation. Data on or after the cutoff is excluded from training.
    """
    return score_failures(open_bank(spark, data_dir).transactions, cutoff)


@job
def account_inactivity_model(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict which recently active accounts will be inactive for the next 90 days.

    `went_inactive` is the ground-truth label for evaluation. Data on or after the cutoff does not affect the scores.
    """
    return score_inactivity(open_bank(spark, data_dir).transactions, cutoff)
