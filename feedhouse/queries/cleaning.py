"""Queries that clean each platform's feeds and union them without entity matching."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedhouse import schemas
from feedhouse.jobs import feeds
from feedhouse.operators import profiling
from feedhouse.operators.joins import union_all
from feedhouse.plans import cleaning, merging, warehouse
from feedhouse.platforms import PRIMARY, SECONDARY
from feedhouse.queries.crawl import AS_OF, build_cleaned_folder, build_views
from feedhouse.sources.folders import DeliveredCsvFolder, ParquetFolder


def clean_primary_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete primary listings with corrected districts, derived cities and parsed numeric columns."""
    return build_views(spark, data_dir).cleaned(PRIMARY.restaurants)


def clean_secondary_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domestic secondary listings with standardized place names, place ids and parsed numeric columns."""
    return build_views(spark, data_dir).cleaned(SECONDARY.restaurants)


def clean_primary_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary dishes with parsed prices."""
    return build_views(spark, data_dir).cleaned(PRIMARY.dishes)


def clean_secondary_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secondary dishes conformed to the primary schema, with parsed prices."""
    return build_views(spark, data_dir).cleaned(SECONDARY.dishes)


def clean_primary_reviews(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return primary reviews with namespaced user ids, parsed ratings, and relative times resolved against `as_of`."""
    return build_views(spark, data_dir, as_of).cleaned(PRIMARY.reviews)


def clean_secondary_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secondary reviews with namespaced user ids, parsed ratings and day/month/year dates."""
    return build_views(spark, data_dir).cleaned(SECONDARY.reviews)


def standardize_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized city and district names of each domestic secondary listing."""
    return build_views(spark, data_dir).placed_secondary.select(
        "row_no", "city_name", "district_name"
    )


def ids_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to the secondary platform's cities: the two served cities first, then the rest by listing count."""
    return cleaning.secondary_cities(build_views(spark, data_dir).placed_secondary)


def extend_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the known districts with new district names from the secondary feed."""
    views = build_views(spark, data_dir)
    return cleaning.secondary_districts(views.placed_secondary, views.known_districts)


def split_numeric_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the primary dishes' restaurant ids, and return both valid and rejected rows with their status."""
    splits = warehouse.split_numeric_keys(
        ParquetFolder(spark, data_dir).read(PRIMARY.dishes)
    )
    return union_all(splits).select(
        "row_no", "restaurant_id", "restaurant_number", "status"
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the primary reviews to CSV and read them back. Only missing-value tokens change."""
    reviews = ParquetFolder(spark, data_dir).read(schemas.PRIMARY_REVIEWS)
    return DeliveredCsvFolder.temporary(spark).write(schemas.PRIMARY_REVIEWS, reviews)


def merge_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both platforms' cleaned listings with namespaced ids."""
    return merging.merge_restaurants(build_views(spark, data_dir).clean_restaurants)


def merge_platform_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned listing's rating with a composite key of platform and restaurant ids."""
    return merging.merge_platform_ratings(build_views(spark, data_dir).placed)


def merge_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both platforms' cleaned dishes with namespaced ids."""
    return merging.merge_dishes(build_views(spark, data_dir).clean_dishes)


def merge_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both platforms' cleaned reviews with namespaced ids."""
    return merging.merge_reviews(build_views(spark, data_dir).clean_reviews)


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning and merge jobs, and return row and key counts for the six merged tables."""
    return profiling.key_counts(
        feeds.merge_feeds(
            build_cleaned_folder(spark, data_dir), ParquetFolder.temporary(spark)
        )
    )
