"""Groups of pickup locations whose demand follows the same rhythm through the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, expr, lit, sqrt, zip_with

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions.clock import hour_of
from tollgauge.workspace import materialize

# Seeding draws per partition, so a fixed number of them makes the clusters the same on any cluster.
TRAINING_PARTITIONS = 4
MAX_ITERATIONS = 1000
MAX_SEEDS = 20


def build_hourly_profiles(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per busy pickup location, its `trips` and its `profile`: their 24 fractions by pickup hour."""
    dated = trips.dropna(subset=["pickup_time", "pickup_loc"])
    hourly = dated.groupBy("pickup_loc", hour_of("pickup_time").alias("hour")).count()
    locations = hourly.groupBy("pickup_loc").agg(
        expr("sum(count) AS trips"),
        expr("map_from_entries(collect_list(struct(hour, count))) AS by_hour"),
    )
    return locations.filter(col("trips") > config.min_location_trips).selectExpr(
        "pickup_loc",
        "trips",
        "transform(sequence(0, 23), hour -> zeroifnull(by_hour[hour]) / trips) AS profile",
    )


def _fit_k_means(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Run k-means until no point moves, and start over with a longer seeding if a cluster ends up empty."""
    k_means = KMeans(k=k, tol=0.0, maxIter=MAX_ITERATIONS, predictionCol="cluster")
    for attempt in range(MAX_SEEDS):
        model = k_means.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise ArithmeticError(f"Found no split into {k} non-empty clusters")


def cluster_profiles(
    profiles: DataFrame, config: AuditConfig = DEFAULT_CONFIG, clusters: int = 4
) -> DataFrame:
    """Add each location's `cluster` and its `distance` from that cluster's mean profile.

    There are fewer clusters than asked for only if there are fewer distinct profiles.
    """
    ordered = profiles.repartition(
        TRAINING_PARTITIONS, "pickup_loc"
    ).sortWithinPartitions("pickup_loc")
    points = materialize(ordered).withColumn("features", array_to_vector("profile"))
    k = min(clusters, points.select("profile").distinct().count())
    if k < 2:
        return points.selectExpr(*profiles.columns, "0 AS cluster", "0D AS distance")
    model = _fit_k_means(points, k, config.seed)
    centre = lit([centre.tolist() for centre in model.clusterCenters()])[col("cluster")]
    gaps = zip_with("profile", centre, lambda own, mean: own - mean)
    distance = sqrt(aggregate(gaps, lit(0.0), lambda total, gap: total + gap * gap))
    return model.transform(points).select(
        *profiles.columns, "cluster", distance.alias("distance")
    )
