"""Union both platforms' cleaned feeds with namespaced ids, without matching, filtering or deduplication."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.functions.ids import composite_key, add_prefix
from feedhouse.functions.numbers import to_number, to_whole_number
from feedhouse.operators.joins import union_tagged
from feedhouse.operators.ranking import keep_first
from feedhouse.platforms import PLATFORMS, Platform
from feedhouse.sources.literal import create_literal_table

PerPlatform = Mapping[Platform, DataFrame]


def union_feeds(
    feeds: PerPlatform, **column_builders: Callable[[Platform], Column]
) -> DataFrame:
    """Apply `column_builders` to each platform's DataFrame and union the results, with the platform name in `feed`."""
    tables = {
        platform.name: df.withColumns(
            {name: builder(platform) for name, builder in column_builders.items()}
        )
        for platform, df in feeds.items()
    }
    return union_tagged(tables, "feed")


def restaurant_id(platform: Platform) -> Column:
    return add_prefix(platform.prefix, "restaurant_id")


def _dish_id(platform: Platform) -> Column:
    return add_prefix(platform.prefix, "dish_id")


def _rating_id(platform: Platform) -> Column:
    return add_prefix(platform.review_prefix, "rating_id")


def platform_codes(spark: SparkSession) -> DataFrame:
    """Build the platform lookup table, keyed by the codes used in the source feeds."""
    rows = [(platform.feed_code, platform.name) for platform in PLATFORMS]
    return create_literal_table(spark, schemas.MERGED_PLATFORM.ddl, rows)


def merge_restaurants(restaurants: PerPlatform) -> DataFrame:
    return union_feeds(restaurants, restaurant_id=restaurant_id).select(
        *schemas.MERGED_RESTAURANTS.columns
    )


def merge_platform_ratings(restaurants: PerPlatform) -> DataFrame:
    """Return each listing's rating with a composite key such as '0_B_7'."""
    ratings = union_feeds(restaurants, restaurant_id=restaurant_id)
    keyed_ratings = ratings.withColumn(
        "unique_id", composite_key("platform_id", "restaurant_id")
    )
    return keyed_ratings.select(*schemas.MERGED_RATINGS.columns)


def merge_dishes(dishes: PerPlatform) -> DataFrame:
    return union_feeds(dishes, dish_id=_dish_id, restaurant_id=restaurant_id).select(
        *schemas.MERGED_DISHES.columns
    )


def merge_reviews(reviews: PerPlatform) -> DataFrame:
    return union_feeds(
        reviews, rating_id=_rating_id, restaurant_id=restaurant_id
    ).select(*schemas.MERGED_REVIEWS.columns)


def merge_users(reviews: PerPlatform) -> DataFrame:
    """Return one row per user, taking the name and platform id from the user's first review."""
    reviewers = (
        union_feeds(reviews)
        .select(*schemas.MERGED_USERS.columns)
        .dropna(subset="user_id")
    )
    return keep_first(reviewers, ["user_id"], ["row_no"])


def merge_labels(labels: PerPlatform) -> DataFrame:
    """Union the raw sentiment labels, parsing numbers and namespacing review ids. Label ids may still collide."""
    return union_feeds(labels, rating_id=_rating_id).select(
        "feed",
        "row_no",
        to_whole_number("feedback_id").alias("feedback_label_id"),
        F.col("category").alias("label"),
        to_number("re_rating").alias("rating_label"),
        "rating_id",
    )
