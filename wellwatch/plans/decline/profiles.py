"""Typical decline curves, found by clustering each well's normalized early production profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.numbers import fast_round
from wellwatch.sources.workspace import materialize

NUM_PERIODS = 6
PERIOD_DAYS = 30
NUM_CLUSTERS = 4

# Round so that identical profiles compare equal regardless of floating-point summation order.
_PROFILE_DECIMALS = 12
_CONVERGENCE_TOLERANCE = 1e-4
_MAX_ITERATIONS = 1000
_MAX_SEED_ATTEMPTS = 20
_MIN_PARTITIONS = 4
_WELLS_PER_PARTITION = 250_000


def decline_profiles(readings: DataFrame) -> DataFrame:
    """Normalize each later period's mean production by the first's, for wells with readings in every period."""
    first_dates = readings.groupBy("id_well").agg(
        F.min("prod_date").alias("first_date")
    )
    period = F.floor(F.datediff("prod_date", "first_date") / PERIOD_DAYS)
    first_mean, *later_means = [
        F.avg(F.when(period == index, F.col("prod"))) for index in range(NUM_PERIODS)
    ]
    profile = F.array(
        *[fast_round(mean / first_mean, _PROFILE_DECIMALS) for mean in later_means]
    )
    return (
        readings.join(first_dates, "id_well")
        .groupBy("id_well")
        .agg(F.array_compact(profile).alias("profile"))
        .filter(F.size("profile") == len(later_means))
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add each well's k-means `cluster_id`, and the cluster's mean profile as `centroid`."""
    profiles = materialize(profiles)
    n_wells, n_distinct_profiles = profiles.select(
        F.count("*"), F.count_distinct("profile")
    ).first()
    # Even with a seed, k-means initialization depends on partitioning and row order, so make both deterministic.
    n_partitions = _MIN_PARTITIONS + n_wells // _WELLS_PER_PARTITION
    partitioned = profiles.repartition(n_partitions, "id_well").sortWithinPartitions(
        "id_well"
    )
    clustered = _assign_clusters(partitioned, min(n_clusters, n_distinct_profiles))
    means = [F.avg(F.col("profile")[index]) for index in range(NUM_PERIODS - 1)]
    centroids = clustered.groupBy("cluster_id").agg(F.array(*means).alias("centroid"))
    # Safe to broadcast: there are at most `n_clusters` centroids.
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "id_well", "profile", "cluster_id", "centroid"
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case that a cluster is empty."""
    if n_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    kmeans = KMeans(
        predictionCol="cluster_id",
        k=n_clusters,
        initSteps=n_clusters,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    features = profiles.withColumn("features", array_to_vector("profile"))
    for seed in range(_MAX_SEED_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(features)
        if all(model.summary.clusterSizes):
            return model.transform(features)
    raise RuntimeError(
        f"k-means left one of {n_clusters} clusters empty under {_MAX_SEED_ATTEMPTS} seeds"
    )
