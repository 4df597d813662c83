"""Cluster stages by hourly boarding profile to identify types such as home and work areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    min_by,
    pmod,
    transform,
    xxhash64,
    zip_with,
)

from farestage.functions import ticket
from farestage.functions.arithmetic import constant_array
from farestage.scratch import materialize

DEFAULT_NUM_CLUSTERS = 6

_HOURS = range(24)

Profile = list[float]


def build_hourly_profiles(tickets: DataFrame) -> DataFrame:
    """Count each origin's tickets that have a valid time and compute their share per hour of day."""
    shares = [count_if(col("hour_of_day") == hour) / count("*") for hour in _HOURS]
    return (
        tickets.select(ticket.origin(), ticket.hour_of_day())
        .dropna()
        .groupBy("from_stage")
        .agg(count("*").alias("n_tickets"), array(shares).alias("hourly_shares"))
    )


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = DEFAULT_NUM_CLUSTERS,
    tolerance: float = 0.002,
) -> DataFrame:
    """Run k-means on profiles, adding ``cluster_id`` and ``squared_distance`` to the cluster mean.

    Clusters are never empty, and fewer than ``num_clusters`` are returned only if there are fewer
    distinct profiles. Iteration stops once reassignment would reduce the total squared distance by
    a fraction of at most ``tolerance``. Initialisation depends only on the data, not on its
    partitioning, so results are deterministic.
    """
    profiles = materialize(profiles)
    centroids = _init_centroids(profiles, [], num_clusters)
    means, cost, _ = _update_centroids(profiles, centroids)
    while True:
        next_centroids = _init_centroids(profiles, means, len(centroids))
        next_means, next_cost, reassigned_cost = _update_centroids(
            profiles, next_centroids
        )
        if (
            len(means) == len(centroids)
            and cost - reassigned_cost <= tolerance * cost + 1e-12
        ):
            break
        centroids = next_centroids
        means = next_means
        cost = next_cost
    return _assign_clusters(profiles, centroids).withColumn(
        "squared_distance", _squared_distances(means)[col("cluster_id")]
    )


def _init_centroids(
    profiles: DataFrame, centroids: list[Profile], num_clusters: int
) -> list[Profile]:
    """Add centroids up to ``num_clusters``, sampling profiles by squared distance (k-means++)."""
    while len(centroids) < num_clusters:
        uniform = (
            pmod(xxhash64("from_stage", lit(len(centroids))), 2**32) + 0.5
        ) / 2**32
        weight = coalesce(array_min(_squared_distances(centroids)), lit(1.0))
        weighted_sample = min_by("hourly_shares", -log(uniform) / weight)
        new_centroid = profiles.filter(weight > 0).agg(weighted_sample).first()[0]
        if new_centroid is None:
            break
        centroids = [*centroids, new_centroid]
    return centroids


def _update_centroids(
    profiles: DataFrame, centroids: list[Profile]
) -> tuple[list[Profile], float, float]:
    """Run one k-means iteration and return the means and the costs after and before the update."""
    mean_profile = array([expr(f"avg(hourly_shares[{hour}])") for hour in _HOURS])
    cluster_stats = sorted(
        _assign_clusters(profiles, centroids)
        .groupBy("cluster_id")
        .agg(mean_profile, count("*"), F.sum("squared_distance"))
        .collect()
    )
    initial_cost = sum(cost for *_, cost in cluster_stats)
    cost_reduction = sum(
        size * sum((a - b) ** 2 for a, b in zip(mean, centroids[cluster_id]))
        for cluster_id, mean, size, _ in cluster_stats
    )
    return (
        [mean for _, mean, *_ in cluster_stats],
        initial_cost - cost_reduction,
        initial_cost,
    )


def _assign_clusters(profiles: DataFrame, centroids: list[Profile]) -> DataFrame:
    min_distance = array_min("distances")
    return profiles.withColumn("distances", _squared_distances(centroids)).select(
        *profiles.columns,
        (array_position("distances", min_distance) - 1).cast("int").alias("cluster_id"),
        min_distance.alias("squared_distance"),
    )


def _squared_distances(centroids: list[Profile]) -> Column:
    """Return the squared Euclidean distance from ``hourly_shares`` to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(
            "hourly_shares", centroid, lambda a, b: (a - b) * (a - b)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(constant_array(centroids, "array<double>"), squared_distance)
