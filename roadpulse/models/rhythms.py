"""Similarity search and clustering of links by their 24-hour speed profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.analytics.speeds import filter_valid_speeds
from roadpulse.functions.clock import hour_of_day
from roadpulse.functions.numbers import is_positive
from roadpulse.operators.joins import join_lookup
from roadpulse.operators.neighbours import find_nearest_neighbours
from roadpulse.scratch import materialize

HOURS_PER_DAY = 24
KMEANS_RESTARTS = 3

_PROFILES_PER_TASK = 200_000
_MIN_TASKS = 4
_MAX_ITERATIONS = 300
_CONVERGENCE_TOLERANCE = 1e-6


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each link's `base_speed` and `profile`, its hourly mean speeds divided by `base_speed`.

    Links are excluded if their readings do not cover all 24 hours of the day or the sum of their speeds overflows.
    """
    hourly = filter_valid_speeds(readings).groupBy(
        "link_id", hour_of_day().alias("hour")
    )
    hourly = hourly.agg(F.avg("avg_speed").alias("speed"))
    return (
        hourly.groupBy("link_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "speed")))["speed"].alias(
                "speeds"
            )
        )
        .withColumn(
            "base_speed",
            F.aggregate("speeds", F.lit(0.0), lambda acc, speed: acc + speed)
            / HOURS_PER_DAY,
        )
        .where((F.size("speeds") == HOURS_PER_DAY) & is_positive("base_speed"))
        .selectExpr(
            "link_id",
            "base_speed",
            "transform(speeds, speed -> speed / base_speed) AS profile",
        )
    )


def find_similar_links(readings: DataFrame, count: int = 5) -> DataFrame:
    """Return each link's `count` approximate nearest neighbours by daily speed profile."""
    profiles = build_daily_profiles(readings).selectExpr(
        "link_id AS id", "profile AS vector"
    )
    neighbours = find_nearest_neighbours(profiles, count)
    return neighbours.selectExpr(
        "id AS link_id", "position", "neighbour AS similar_link_id", "distance"
    )


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = f"zip_with({left_col}, {right_col}, (a, b) -> (a - b) * (a - b))"
    return F.expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Sort models from best to worst: most non-empty clusters first, then lowest training cost."""
    n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
    return -n_non_empty, round(model.summary.trainingCost, 9)


def _with_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    n_profiles = profiles.count()
    if n_clusters == 1 or n_profiles == 0:
        return profiles.withColumn("cluster", F.lit(0))
    # K-means initialization samples per partition, so partition and sort by link_id to make it deterministic.
    n_partitions = max(_MIN_TASKS, n_profiles // _PROFILES_PER_TASK)
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    training = (
        features.repartition(n_partitions, "link_id")
        .sortWithinPartitions("link_id")
        .select("features")
        .persist()
    )
    # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=n_clusters,
        predictionCol="cluster",
        initSteps=n_clusters,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        solver="row",
    )
    try:
        best_model = min(
            (kmeans.setSeed(seed).fit(training) for seed in range(KMEANS_RESTARTS)),
            key=_model_sort_key,
        )
    finally:
        training.unpersist()
    return best_model.transform(features).drop("features")


def cluster_profiles(
    readings: DataFrame, centroids_path: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster the daily profiles with k-means and write each cluster's mean profile to `centroids_path`."""
    clustered = _with_clusters(materialize(build_daily_profiles(readings)), n_clusters)
    mean_profile = F.array(
        *(F.expr(f"avg(profile[{hour}])") for hour in range(HOURS_PER_DAY))
    )
    centroids = clustered.groupBy("cluster").agg(
        F.count("*").alias("n_links"), mean_profile.alias("mean_profile")
    )
    centroids.write.parquet(centroids_path)
    saved_centroids = readings.sparkSession.read.schema(centroids.schema).parquet(
        centroids_path
    )
    return join_lookup(clustered, saved_centroids, ["cluster"]).select(
        "link_id",
        "base_speed",
        "profile",
        "cluster",
        _euclidean_distance("profile", "mean_profile").alias("distance"),
    )
