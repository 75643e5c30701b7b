"""Record linkage beyond exact keys: distance audits, fuzzy name matching, clustering and menu similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.geo import haversine_m, is_valid_position
from feedhouse.functions.ids import add_prefix
from feedhouse.functions.numbers import to_whole_number
from feedhouse.functions.text import fold, normalize_name
from feedhouse.operators.components import connected_components
from feedhouse.operators.joins import skew_join
from feedhouse.operators.nearby import distance_order, nearest_name_matches
from feedhouse.operators.ranking import keep_first
from feedhouse.operators.similar_sets import similar_sets
from feedhouse.plans import matching
from feedhouse.plans.merging import PerPlatform, union_feeds
from feedhouse.platforms import PLATFORMS, PRIMARY, SECONDARY, Platform
from feedhouse.sources.scratch import materialize

SUSPICIOUS_DISTANCE_M = 500
NEAR_MISS_RADIUS_M = 50
NEAR_MISS_EDITS = 2
MIN_MENU_SIMILARITY = 0.5
MIN_MENU_SIZE = 5


def has_usable_position() -> Column:
    return is_valid_position(F.col("latitude"), F.col("longitude"))


def match_distance_audit(restaurants: DataFrame, mapping: DataFrame) -> DataFrame:
    """Flag matches between published restaurants that are in different cities or too far apart."""
    pairs = mapping
    for platform in PLATFORMS:
        locations = restaurants.where(F.col("feed") == platform.name).select(
            F.col("restaurant_id").alias(f"{platform.name}_id"),
            F.col("city_id").alias(f"{platform.name}_city"),
            F.when(has_usable_position(), F.struct("latitude", "longitude")).alias(
                platform.name
            ),
        )
        pairs = skew_join(pairs, locations, f"{platform.name}_id")
    coordinates = (
        F.col(f"{platform.name}.{axis}")
        for platform in PLATFORMS
        for axis in ("latitude", "longitude")
    )
    distances = pairs.select(
        *mapping.columns,
        (F.col("primary_city") == F.col("secondary_city")).alias("same_city"),
        haversine_m(*coordinates).alias("distance_m"),
    )
    is_too_far = F.coalesce(F.col("distance_m") > SUSPICIOUS_DISTANCE_M, F.lit(False))
    return distances.withColumn("doubtful", ~F.col("same_city") | is_too_far)


def near_miss_matches(
    restaurants: DataFrame,
    mapping: DataFrame,
    radius_m: float = NEAR_MISS_RADIUS_M,
    max_edits: int = NEAR_MISS_EDITS,
) -> DataFrame:
    """Fuzzy-match each unmatched secondary restaurant to a nearby primary one by lowest folded-name edit distance."""
    unmatched = matching.exclude_matched(
        restaurants.where(has_usable_position()), mapping
    )
    folded_name = fold(F.col("restaurant_name")).alias("name")
    points = materialize(
        unmatched.select(
            "feed",
            F.col("restaurant_id").alias("id"),
            folded_name,
            "latitude",
            "longitude",
        )
    )
    primary, secondary = (
        points.where((F.col("feed") == platform.name) & (F.col("name") != ""))
        for platform in PLATFORMS
    )
    pairs = nearest_name_matches(secondary, primary, radius_m, max_edits)
    best_matches = keep_first(pairs, ["probe_id"], ["name_edits", *distance_order()])
    return best_matches.withColumnsRenamed(
        {"probe_id": "secondary_id", "target_id": "primary_id"}
    )


def restaurant_clusters(listings: DataFrame) -> DataFrame:
    """Cluster ids connected by shared addresses or names, labeling each with its cluster's minimum id and size."""
    listings = materialize(
        listings.dropna(subset="restaurant_id").select(
            "feed", "row_no", "restaurant_id", "std_address", "std_name"
        )
    )
    # Linking each id to the minimum id per key yields the same connected components as linking all pairs.
    keys = matching.match_keys(listings).where("match_key != ''")
    key_stats = keys.groupBy(*matching.MATCH_KEY).agg(
        F.min("restaurant_id").alias("hub"), F.count("*").alias("uses")
    )
    edges = skew_join(keys, key_stats.where("uses > 1"), matching.MATCH_KEY).select(
        "restaurant_id", "hub"
    )
    components = connected_components(edges).toDF("restaurant_id", "cluster_id")

    members = (
        listings.select("restaurant_id")
        .distinct()
        .join(components, "restaurant_id", "left")
    )
    members = members.withColumn(
        "cluster_id", F.coalesce("cluster_id", "restaurant_id")
    )
    with_counts = skew_join(
        members, components.groupBy("cluster_id").count(), "cluster_id", "left"
    )
    return with_counts.selectExpr(
        "restaurant_id", "cluster_id", "coalesce(`count`, 0) + 1 AS cluster_size"
    )


def menu_items(dishes: PerPlatform) -> DataFrame:
    """Return the distinct (`feed`, `restaurant_id`, `dish_name`) rows from the cleaned menus."""

    def build_restaurant_id(platform: Platform) -> Column:
        return add_prefix(
            platform.prefix, to_whole_number("restaurant_id").cast("string")
        )

    dish_name = normalize_name("item_name").alias("dish_name")
    items = union_feeds(dishes, restaurant_id=build_restaurant_id).select(
        "feed", "restaurant_id", dish_name
    )
    return items.where("restaurant_id IS NOT NULL AND dish_name != ''").distinct()


def similar_menus(
    items: DataFrame,
    threshold: float = MIN_MENU_SIMILARITY,
    min_size: int = MIN_MENU_SIZE,
) -> DataFrame:
    """Return all primary/secondary menu pairs whose dish names have a Jaccard similarity of at least `threshold`."""
    sets = items.select(
        F.col("feed") == PRIMARY.name, "restaurant_id", "dish_name"
    ).toDF("is_left", "id", "item")
    pairs = similar_sets(sets, threshold, min_size)
    return pairs.toDF(
        f"{PRIMARY.name}_id", f"{SECONDARY.name}_id", "shared_dishes", "similarity"
    )
