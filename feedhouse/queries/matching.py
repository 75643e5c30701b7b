"""Entity resolution queries across the two platforms: exact matching, match audits and fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedhouse.plans import linkage, master, matching
from feedhouse.queries.crawl import build_views


def normalize_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized name and address used to match each served listing."""
    return build_views(spark, data_dir).listings.select(
        "feed", "row_no", "restaurant_id", "std_name", "std_address"
    )


def match_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match secondary restaurants to primary restaurants by address, falling back to name."""
    return matching.match_entities(build_views(spark, data_dir).match_keys)


def flag_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each served secondary listing with a duplicate flag."""
    return build_views(spark, data_dir, store_listings=True).match_flags


def unmatched_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published restaurants listed only on the secondary platform."""
    views = build_views(spark, data_dir, store_listings=True)
    return matching.unmatched_restaurants(views.published_listings, views.mapping)


def consolidate_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per restaurant, filling missing values from its other listings on both platforms."""
    views = build_views(spark, data_dir, store_listings=True)
    return master.consolidate_restaurants(
        views.listings, views.mapping, views.categories, views.districts
    )


def shared_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses and names found on both platforms, to show where malls and chains cause overmatching."""
    return matching.shared_match_keys(build_views(spark, data_dir).match_keys)


def match_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between matched listings and flag pairs that are suspiciously far apart."""
    views = build_views(spark, data_dir, store_listings=True)
    return linkage.match_distance_audit(views.published_listings, views.mapping)


def near_miss_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate matches for unmatched secondary restaurants by name similarity and proximity."""
    views = build_views(spark, data_dir, store_listings=True)
    return linkage.near_miss_matches(views.published_listings, views.mapping)


def restaurant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of listings linked by shared addresses or names."""
    return linkage.restaurant_clusters(build_views(spark, data_dir).listings)


def similar_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all primary and secondary restaurant pairs with a menu similarity of at least 0.5."""
    return linkage.similar_menus(
        linkage.menu_items(build_views(spark, data_dir).clean_dishes)
    )
