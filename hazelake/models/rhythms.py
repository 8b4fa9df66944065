"""K-means clustering of locations by their diurnal pollution profile."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    log,
    max_by,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from hazelake.feeds import LOCATION
from hazelake.functions import clock
from hazelake.functions.vectors import array_mean, squared_distance, vector_literal
from hazelake.operators.sampling import hash_uniform
from hazelake.sources.bronze import read_readings
from hazelake.sources.storage import materialize

NUM_CLUSTERS = 4
HOURS = clock.HOURS_PER_DAY

# K-means has converged once no centroid moves further than this.
CONVERGENCE_TOLERANCE = 1e-3

# All initialisations run the first iterations together, then only the lowest-cost one continues.
NUM_INITIALIZATIONS = 16
INIT_ITERATIONS = 4


def hourly_profiles(readings: DataFrame) -> DataFrame:
    """Compute each location's mean PM2.5 by hour of day, normalised by the mean of the 24 values.

    Locations without a positive mean for every hour are excluded.
    """
    hourly_means = sort_array(collect_list(struct("hour", "pm25")))["pm25"]
    return (
        readings.groupBy(*LOCATION, clock.hour_of_day("timestamp").alias("hour"))
        .agg(avg("pm25").alias("pm25"))
        .filter(col("pm25") > 0)
        .groupBy(*LOCATION)
        .agg(hourly_means.alias("means"))
        .filter(size("means") == HOURS)
        .withColumn("level", array_mean("means"))
        .withColumn("profile", transform("means", lambda mean: mean / col("level")))
        .select(*LOCATION, "profile")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its ``distance`` from that cluster's centroid.

    K-means is sensitive to initialisation, and sequential restarts would each take many passes.
    All initialisations therefore share their passes over the profiles, and only the best is
    iterated to convergence, at one pass per iteration.
    """
    profiles = materialize(profiles)
    centres = _select_initial_centroids(profiles, num_clusters, seed)
    mean_profile = _aggregate_per_hour("avg").alias("mean")
    while True:
        assignments = profiles.withColumn(
            "nearest", _nearest_centroid(_centroids_literal(centres))
        ).select("*", "nearest.*")
        farthest = F.max(struct("squared", "profile")).alias("farthest")
        cluster_stats = sorted(
            assignments.groupBy("cluster").agg(mean_profile, farthest).collect()
        )
        means = np.array([row.mean for row in cluster_stats]).reshape(-1, HOURS)
        outlier = max((row.farthest for row in cluster_stats), default=None)
        if outlier and len(cluster_stats) < num_clusters and outlier.squared > 1e-20:
            centres = np.vstack([means, outlier.profile])
        elif cluster_stats and (
            len(means) < len(centres)
            or _max_centroid_shift(centres, means) > CONVERGENCE_TOLERANCE
        ):
            centres = means
        else:
            distance = sqrt(
                squared_distance("profile", _centroids_literal(means)[col("cluster")])
            )
            return assignments.select(
                *profiles.columns, "cluster", distance.alias("distance")
            )


def _centroids_literal(centres: np.ndarray) -> Column:
    return array(*map(vector_literal, centres)).cast("array<array<double>>")


def _max_centroid_shift(before: np.ndarray, after: np.ndarray) -> float:
    return np.linalg.norm(after - before, axis=1).max()


def _aggregate_per_hour(statistic: str) -> Column:
    return array(*(expr(f"{statistic}(profile[{hour}])") for hour in range(HOURS)))


def _nearest_centroid(centres: Column) -> Column:
    def distance_with_index(centre: Column, index: Column) -> Column:
        squared_dist = squared_distance("profile", centre)
        return struct(squared_dist.alias("squared"), index.alias("cluster"))

    return array_min(transform(centres, distance_with_index))


def _assign_clusters_per_init(
    profiles: DataFrame, centres_by_init: np.ndarray
) -> DataFrame:
    """Find the nearest ``cluster`` and ``squared`` distance per profile and initialisation (``start``)."""
    centres = from_json(
        lit(json.dumps(centres_by_init.tolist())), "array<array<array<double>>>"
    )
    nearest = posexplode(transform(centres, _nearest_centroid)).alias(
        "start", "nearest"
    )
    return profiles.select("*", nearest).select("*", "nearest.*")


def _select_initial_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> np.ndarray:
    """Return the best of several k-means++ initialisations after a few iterations on all profiles."""
    centres_by_init = np.empty((NUM_INITIALIZATIONS, 0, HOURS))
    for centre_index in range(num_clusters):
        # Taking the largest key samples a profile with probability proportional to squared distance.
        exponential_draw = -log(
            hash_uniform(lit(seed), lit(centre_index), "start", *LOCATION)
        )
        sampling_key = coalesce("squared", lit(1.0)) / exponential_draw
        samples = (
            _assign_clusters_per_init(profiles, centres_by_init)
            .groupBy("start")
            .agg(max_by("profile", sampling_key))
        )
        if not (centres := [[centre] for _, centre in sorted(samples.collect())]):
            return np.ones((1, HOURS))
        centres_by_init = np.concatenate([centres_by_init, centres], axis=1)

    for _ in range(INIT_ITERATIONS):
        groups = _assign_clusters_per_init(profiles, centres_by_init).groupBy(
            "start", "cluster"
        )
        costs = np.zeros(NUM_INITIALIZATIONS)
        for init_index, cluster, mean, cost in groups.agg(
            _aggregate_per_hour("avg"), F.sum("squared")
        ).collect():
            centres_by_init[init_index, cluster] = mean
            costs[init_index] += cost
    return centres_by_init[costs.argmin()]


def daily_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into four groups by diurnal profile, such as rush-hour or night peaks."""
    return cluster_profiles(hourly_profiles(read_readings(spark, data_dir)))
