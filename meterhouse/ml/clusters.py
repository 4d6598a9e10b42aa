"""Cluster pickup zones by hourly demand profile, e.g. commuter, office and nightlife zones."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    expr,
    lit,
    sqrt,
    zip_with,
)

from meterhouse.concurrency import run_concurrently
from meterhouse.functions.predicates import all_not_null
from meterhouse.schema import ORIGIN, PICKUP
from meterhouse.sources.storage import materialize

_ZONES_PER_TASK = 100_000
_NUM_STARTS = 5


def build_hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each pickup zone's trip count and the share of its pickups in each of the 24 hours."""
    pickups = trips.filter(all_not_null(PICKUP, ORIGIN))
    counts = pickups.groupBy(ORIGIN, F.hour(PICKUP).alias("hour")).count()
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in range(24)
    )
    return counts.groupBy(ORIGIN).agg(
        F.sum("count").alias("total_trips"),
        expr(f"array({shares_sql})").alias("hourly_shares"),
    )


def cluster_zones(trips: DataFrame, k: int = 4) -> DataFrame:
    """Run k-means to convergence on the hourly profiles, adding cluster id and centroid distance."""
    profiles = materialize(build_hourly_profiles(trips), "hourly-profiles")
    zone_count, distinct_count = profiles.agg(
        count("*"), count_distinct("hourly_shares")
    ).first()
    if min(k, distinct_count) < 2:
        return profiles.withColumns(
            {"cluster_id": lit(0).cast("long"), "distance": lit(0.0)}
        )

    # K-means initialization depends on partitioning and row order, so fix both for reproducibility.
    features_df = (
        profiles.repartition(zone_count // _ZONES_PER_TASK + 2, ORIGIN)
        .sortWithinPartitions(ORIGIN)
        .withColumn("features", array_to_vector(col("hourly_shares")))
    )
    model = _fit_best_kmeans(
        features_df, min(k, distinct_count), all_differ=distinct_count == zone_count
    )
    centroid = lit([centre.tolist() for centre in model.clusterCenters()])[
        col("prediction")
    ]
    squared_diffs = zip_with("hourly_shares", centroid, lambda x, y: (x - y) * (x - y))
    return model.transform(features_df).select(
        *profiles.columns,
        col("prediction").cast("long").alias("cluster_id"),
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _fit_best_kmeans(df: DataFrame, k: int, all_differ: bool) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty cluster.

    Low-volume zones have outlier profiles, which k-means|| favours as initial centroids. Random
    initialization works better, but only k-means|| guarantees distinct initial centroids.
    """
    init_mode = "random" if all_differ else "k-means||"
    estimators = (
        KMeans(k=k, initMode=init_mode, initSteps=k, seed=seed, tol=1e-12, maxIter=1000)
        for seed in range(_NUM_STARTS)
    )
    models = run_concurrently(
        df.sparkSession, [partial(kmeans.fit, df) for kmeans in estimators]
    )
    valid_models = [model for model in models if all(model.summary.clusterSizes)]
    if not valid_models:
        raise RuntimeError("K-means left a cluster empty in every start")
    return min(valid_models, key=lambda model: round(model.summary.trainingCost, 9))
