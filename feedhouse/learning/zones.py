"""Geographic dining zones: per-city k-means clustering of restaurant positions."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedhouse.plans.linkage import has_usable_position
from feedhouse.sources.scratch import materialize

NUM_ZONES = 8

# A city has converged when a centroid update would lower its sum of squared distances by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.005
_EPSILON = 1e-10
_MAX_ITERATIONS = 200
_CANDIDATES_PER_CENTROID = 8
_MAX_COST = 180.0**2 + 360.0**2

Centroids = dict[int, list[list[float]]]


def assign_dining_zones(
    restaurants: DataFrame, num_zones: int = NUM_ZONES
) -> DataFrame:
    """Assign each restaurant with a usable position the `zone_id` and centroid of the nearest zone in its city.

    Each iteration assigns the restaurants of all cities in one Spark job and collects one row per zone. Iteration stops
    when the centroids have converged and no zone is empty. Initial centroids are also sampled from the full dataset.
    """
    points = restaurants.where(has_usable_position()).select(
        "restaurant_id", "city_id", "latitude", "longitude"
    )
    points = materialize(points)
    centroids = _init_centroids(points, num_zones)
    for _ in range(_MAX_ITERATIONS):
        summaries = _summarize_zones(
            points.withColumn("zone", _nearest_centroid(centroids))
        ).collect()
        updated = {
            city: _update_centroids(
                centroids[city], [row for row in summaries if row.city_id == city]
            )
            for city in centroids
        }
        if updated == centroids:
            assigned = points.withColumn("zone", _nearest_centroid(centroids))
            return assigned.select(
                *points.columns,
                "zone.zone_id",
                "zone.centre_latitude",
                "zone.centre_longitude",
            )
        centroids = updated
    raise RuntimeError(f"The dining zones did not settle in {_MAX_ITERATIONS} passes.")


def _nearest_centroid(centroids: Centroids) -> Column:
    return F.array_min(_centroid_distances(centroids))


def _centroid_distances(centroids: Centroids) -> Column:
    """Return the centroids of the restaurant's city, each with its squared distance as `cost`."""

    def with_distance(centroid: Column, index: Column) -> Column:
        delta_lat = F.col("latitude") - centroid[0]
        delta_lon = F.col("longitude") - centroid[1]
        return F.struct(
            (delta_lat * delta_lat + delta_lon * delta_lon).alias("cost"),
            (index + 1).alias("zone_id"),
            centroid[0].alias("centre_latitude"),
            centroid[1].alias("centre_longitude"),
        )

    by_city = F.from_json(
        F.lit(json.dumps(centroids)), "map<string, array<array<double>>>"
    )
    return F.transform(by_city[F.col("city_id").cast("string")], with_distance)


def _summarize_zones(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("city_id", "zone.zone_id").agg(
        F.count("*").alias("size"),
        F.array(F.avg("latitude"), F.avg("longitude")).alias("mean"),
        F.sum("zone.cost").alias("cost"),
        F.max(F.struct("zone.cost", "latitude", "longitude")).alias("farthest"),
    )


def _update_centroids(
    centroids: list[list[float]], zones: list[Row]
) -> list[list[float]]:
    """Return a city's next centroids, unchanged if converged. An empty zone is reseeded at the farthest restaurant."""
    zones = sorted(zones, key=lambda zone: zone.zone_id)
    if len(zones) < len(centroids):
        empty_index = min(
            set(range(len(centroids))) - {zone.zone_id - 1 for zone in zones}
        )
        _, *farthest_point = max(zone.farthest for zone in zones)
        return [*centroids[:empty_index], farthest_point, *centroids[empty_index + 1 :]]
    cost_reduction = sum(
        zone.size * math.dist(zone.mean, centroid) ** 2
        for zone, centroid in zip(zones, centroids)
    )
    converged = (
        cost_reduction
        <= _CONVERGENCE_TOLERANCE * sum(zone.cost for zone in zones) + _EPSILON
    )
    return centroids if converged else [zone.mean for zone in zones]


def _init_centroids(points: DataFrame, num_zones: int) -> Centroids:
    """Initialise centroids with greedy k-means++ (Arthur and Vassilvitskii 2007), collecting only the candidates.

    For each new centroid, sample a few restaurants with probability proportional to their current cost, and pick the
    one that lowers the city's total cost most. A city gets no more centroids once every position is already one.
    """
    centroids: Centroids = {}
    for zone in range(num_zones):
        cost = F.coalesce(_nearest_centroid(centroids)["cost"], F.lit(_MAX_COST))
        remaining_by_city = (
            points.withColumn("cost", cost).where("cost > 0").groupBy("city_id")
        )
        samples = (
            _weighted_sample(zone * _CANDIDATES_PER_CENTROID + i)
            for i in range(_CANDIDATES_PER_CENTROID)
        )
        candidates = dict(remaining_by_city.agg(F.array(*samples)).collect())
        total_costs = (
            F.sum(F.least("cost", _centroid_distances(candidates)[i]["cost"]))
            for i in range(_CANDIDATES_PER_CENTROID)
        )
        for city, costs in remaining_by_city.agg(
            F.array(*total_costs).cast("array<float>")
        ).collect():
            centroids.setdefault(city, []).append(min(zip(costs, candidates[city]))[1])
    return centroids


def _weighted_sample(seed: int) -> Column:
    """Return an aggregate that samples one position by taking the smallest exponential variate with rate `cost`."""
    uniform = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "restaurant_id", "latitude", "longitude"), 11
        )
        + 1
    ) / 2**53
    exponential = -F.log(uniform) / F.col("cost")
    return F.min(
        F.struct(exponential, F.array("latitude", "longitude").alias("position"))
    )["position"]
