"""Clustering of zones by hourly pickup profile, e.g. into office and nightlife areas."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources.scratch import materialize, materialize_with_count

HOURS = range(24)
MAX_STARTS = 20


def cluster_zones(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster zones with k-means on their 24 hourly pickup shares, weighted by trip count.

    `cluster_id` is the cluster's smallest zone id, and `centre_distance` is the Euclidean distance
    to its centroid.
    """
    hourly_shares = [
        F.count_if(F.col("pickup_hour") == hour) / F.count("*") for hour in HOURS
    ]
    zones = materialize(
        trips.dropna(subset="pickup_location_id")
        .groupBy(F.col("pickup_location_id").alias("location_id"))
        .agg(F.count("*").alias("trips"), F.array(*hourly_shares).alias("profile"))
    )
    assignments = zones.join(_cluster_profiles(zones, num_clusters), "profile")

    centroid = [
        F.sum(F.col("profile")[hour] * F.col("trips")) / F.sum("trips")
        for hour in HOURS
    ]
    centroids = assignments.groupBy("cluster").agg(
        F.min("location_id").alias("cluster_id"), F.array(*centroid).alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster").select(
        "location_id", "trips", "cluster_id", distance.alias("centre_distance")
    )


def _cluster_profiles(zones: DataFrame, num_clusters: int) -> DataFrame:
    """Assign a `cluster` to each distinct `profile` by running k-means to convergence."""
    profiles, num_profiles = materialize_with_count(
        zones.groupBy("profile")
        .agg(F.sum("trips").alias("trips"), F.min("location_id").alias("first_zone"))
        .sortWithinPartitions("first_zone")
    )
    if num_profiles <= num_clusters:
        return profiles.select("profile", F.col("first_zone").alias("cluster"))

    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(
        k=num_clusters,
        weightCol="trips",
        predictionCol="cluster",
        tol=1e-9,
        maxIter=500,
    )
    for attempt in range(MAX_STARTS):
        kmeans.setParams(seed=attempt, initMode="random" if attempt else "k-means||")
        model = kmeans.fit(points)
        # A poor initialization can leave a cluster empty.
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points).select("profile", "cluster")
    raise RuntimeError(
        f"no start of k-means ended with {num_clusters} non-empty clusters"
    )
