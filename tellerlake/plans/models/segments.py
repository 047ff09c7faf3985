"""Customer segmentation using k-means clustering."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.jobs import job
from tellerlake.plans.bank import open_bank
from tellerlake.plans.gold.marts import build_mart
from tellerlake.session import cached
from tellerlake.sources.scratch import materialize

SEGMENT_FEATURES = (
    "account_count",
    "total_balance",
    "total_transactions",
    "total_transaction_amount",
)
# Fitting stops when no centroid moves by more than the tolerance, or at the iteration limit.
CONVERGENCE_TOLERANCE = 0.002
MAX_ITERATIONS = 60

Point = Sequence[float]


def _with_scaled_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add `point`, an array of log-transformed, standardized features.

    The log transform prevents a few large outliers from dominating the clusters.
    """
    log_cols = [F.log1p(name) for name in feature_cols]
    stats = df.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.max(col) > F.min(col))
            for col in log_cols
        )
    ).first()
    scaled_cols = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
    ]
    return df.withColumn("point", F.array(*scaled_cols))


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the `segment` whose centroid is nearest to `point` and the squared `distance` to it."""

    def build_candidate(centroid: Column, segment: Column) -> Column:
        squared_diffs = F.zip_with(
            centroid, "point", lambda left, right: (left - right) * (left - right)
        )
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(squared_distance.alias("distance"), segment.alias("segment"))

    return F.array_min(
        F.transform(F.lit([list(centroid) for centroid in centroids]), build_candidate)
    )


def fit_centroids(
    points_df: DataFrame, centroids: Sequence[Point], wanted: int
) -> list[Point]:
    """Run Lloyd's algorithm on distinct points weighted by `count` until `wanted` non-empty clusters converge.

    An empty cluster is reinitialized at the point furthest from its assigned centroid.
    """
    weighted_mean = F.array(
        *(
            F.expr(f"sum(point[{dim}] * count) / sum(count)")
            for dim in range(len(centroids[0]))
        )
    )
    for iteration in itertools.count():
        by_segment = points_df.withColumn(
            "nearest", _nearest_centroid(centroids)
        ).groupBy("nearest.segment")
        furthest = F.max(F.struct("nearest.distance", "point")).alias("furthest")
        clusters = sorted(
            by_segment.agg(weighted_mean.alias("mean"), furthest).collect()
        )
        centroids = [centroids[row.segment] for row in clusters]
        if len(clusters) < wanted:
            centroids.append(max(row.furthest for row in clusters).point)
        elif iteration >= MAX_ITERATIONS or all(
            math.dist(centroid, row.mean) <= CONVERGENCE_TOLERANCE
            for centroid, row in zip(centroids, clusters)
        ):
            return centroids
        else:
            centroids = [row.mean for row in clusters]


def with_segments(
    df: DataFrame, feature_cols: Sequence[str], num_segments: int = 5
) -> DataFrame:
    """Add a `segment` ID from 0 to `num_segments` - 1, fitting k-means on distinct points weighted by row count."""
    scaled_df = _with_scaled_features(materialize(df, "customers"), feature_cols)
    with cached(
        scaled_df.groupBy("point")
        .count()
        .withColumn("features", array_to_vector(F.col("point")))
    ) as points_df:
        k = min(points_df.count(), num_segments)
        if k < 2:
            return scaled_df.drop("point").withColumn("segment", F.lit(0))
        model = KMeans(
            k=k,
            weightCol="count",
            tol=CONVERGENCE_TOLERANCE,
            maxIter=MAX_ITERATIONS,
            seed=0,
        ).fit(points_df)
        centroids = fit_centroids(
            points_df, [centroid.tolist() for centroid in model.clusterCenters()], k
        )
    return scaled_df.withColumn(
        "segment", _nearest_centroid(centroids)["segment"]
    ).drop("point")


@job
def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by their holdings and activity in the customer mart."""
    mart_df = build_mart("customer_360_current", open_bank(spark, data_dir))
    return with_segments(
        mart_df.select("customer_id", *SEGMENT_FEATURES), SEGMENT_FEATURES
    )
