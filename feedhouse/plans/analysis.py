"""Aggregate tables for the standard charts.

Inputs are published restaurants enriched with their city, district or food type name; use `with_name` to add one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import skew_join, union_tagged
from feedhouse.operators.quantiles import box_stats
from feedhouse.operators.ranking import suppress_dominant, top_k
from feedhouse.platforms import UNKNOWN

TOP_K = 10
# 'Unknown' is hidden from the food type chart when its count exceeds this multiple of the largest known type's.
UNKNOWN_DOMINANCE_FACTOR = 5


def with_name(restaurants: DataFrame, dimension: DataFrame, prefix: str) -> DataFrame:
    """Add `<prefix>_name` by left-joining the dimension on `<prefix>_id`."""
    return skew_join(
        restaurants,
        dimension.select(f"{prefix}_id", f"{prefix}_name"),
        f"{prefix}_id",
        "left",
    )


def comparable_rating() -> Column:
    """Round `mean_rating` for ranking. Its last digits depend on summation order and must not break ties."""
    return F.round("mean_rating", 6)


def city_stats(restaurants: DataFrame) -> DataFrame:
    return _size_and_rating(restaurants, "city_name")


def district_ratings(restaurants: DataFrame) -> DataFrame:
    return _size_and_rating(restaurants, "district_name")


def busiest_districts(restaurants: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(
        district_ratings(restaurants).drop("mean_rating"),
        [F.desc("restaurants"), "district_name"],
        k,
    )


def district_rating_extremes(restaurants: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top and bottom `k` districts by rating. There is no minimum size, and a district may be in both."""
    ratings = district_ratings(restaurants).drop("restaurants")
    sort_orders = {
        "best": comparable_rating().desc(),
        "worst": comparable_rating().asc(),
    }
    return union_tagged(
        {
            side: top_k(ratings, [order, "district_name"], k)
            for side, order in sort_orders.items()
        },
        "side",
    )


def top_food_types(restaurants: DataFrame, k: int = TOP_K) -> DataFrame:
    counts = _size_and_rating(restaurants, "food_type_name").drop("mean_rating")
    filtered = suppress_dominant(
        counts,
        F.col("food_type_name") == UNKNOWN,
        "restaurants",
        UNKNOWN_DOMINANCE_FACTOR,
    )
    return top_k(filtered, [F.desc("restaurants"), "food_type_name"], k)


def feedback_distribution(labels: DataFrame) -> DataFrame:
    """Count the accepted label records for each label."""
    return (
        labels.dropna(subset="label").groupBy("label").agg(F.count("*").alias("pairs"))
    )


def rating_distribution(restaurants: DataFrame) -> DataFrame:
    return box_stats(
        restaurants, "food_type_name", "restaurant_rating"
    ).withColumnRenamed("size", "restaurants")


def reviews_vs_rating(restaurants: DataFrame) -> DataFrame:
    """Count restaurants per review count and rating, for use in a scatter plot."""
    return restaurants.groupBy("review_count", "restaurant_rating").agg(
        F.count("*").alias("restaurants")
    )


def _size_and_rating(restaurants: DataFrame, group_col: str) -> DataFrame:
    grouped = restaurants.dropna(subset=group_col).groupBy(group_col)
    return grouped.agg(
        F.count("*").alias("restaurants"),
        F.avg("restaurant_rating").alias("mean_rating"),
    )
