"""Cluster pickup zones by hourly demand profile, such as office, nightlife or residential."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import clock
from farebox.session import checkpoint, run_concurrently

_HOURS = range(24)


def build_zone_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Build a ``profile`` of 24 hourly pickup shares for each zone with at least ``min_trips``."""
    shares = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    return (
        trips.groupBy("pulocationid", clock.hour_of_day("pickup_ts").alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(F.sum("count").alias("trips"), F.expr(f"array({shares}) AS profile"))
        .filter(F.col("trips") >= min_trips)
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> DataFrame:
    """Run k-means to convergence with several seeds, and apply the lowest-cost model."""
    # Spark's k-means fails if k exceeds the number of distinct points.
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("prediction", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=500, tol=1e-9)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        profiles.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def cluster_zones(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20, num_runs: int = 3
) -> DataFrame:
    """Return each zone's cluster and its squared distance to the centroid.

    Each cluster is identified by its smallest zone id.
    """
    assignments = _assign_clusters(
        checkpoint(build_zone_profiles(trips, min_trips)), num_clusters, num_runs
    )
    centroids = assignments.groupBy("prediction").agg(
        F.min("pulocationid").alias("cluster_id"),
        F.expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)}) AS centre"
        ),
    )
    squared_distance = "aggregate(zip_with(profile, centre, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)"
    return assignments.join(centroids, "prediction").selectExpr(
        "pulocationid", "trips", "cluster_id", f"{squared_distance} AS squared_distance"
    )
