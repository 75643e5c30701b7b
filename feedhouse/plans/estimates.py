"""Fast aggregations with a fixed cost per group, regardless of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import normalize_name
from feedhouse.operators.joins import skew_join, union_all
from feedhouse.operators.quantiles import QUARTILES
from feedhouse.plans.merging import PerPlatform, union_feeds

# A theta sketch of 2^14 hashes is exact for smaller groups and has a standard error of 0.8% for larger ones.
_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is about 1 / accuracy.
_QUANTILE_ACCURACY = 2000
FREQUENT_SHARE = 0.005


def approx_distinct_reviewers(reviews: PerPlatform) -> DataFrame:
    """Return the record count and approximate distinct user count per feed and raw restaurant id.

    The sketch keeps the smallest hashes of a group, so duplicates and row order do not affect the estimate.
    """
    # Add a prefix because the sketch ignores empty strings, which are valid user ids.
    user_key = F.concat(F.lit("u"), "user_id")
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(user_key, _SKETCH_BITS))
    grouped = (
        union_feeds(reviews)
        .dropna(subset="restaurant_id")
        .groupBy("feed", "restaurant_id")
    )
    return grouped.agg(F.count("*").alias("records"), estimate.alias("reviewers"))


def approx_price_quartiles(restaurants: DataFrame, dishes: DataFrame) -> DataFrame:
    """Return the number of priced dishes and their approximate price quartiles per food type."""
    priced_dishes = skew_join(
        dishes.where("price > 0"),
        restaurants.select("restaurant_id", "food_type_id"),
        "restaurant_id",
    )
    estimates = priced_dishes.groupBy("food_type_id").agg(
        F.count("*").alias("dishes"),
        F.percentile_approx(
            "price", list(QUARTILES.values()), _QUANTILE_ACCURACY
        ).alias("quartiles"),
    )
    quartiles = (
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return estimates.select("food_type_id", "dishes", *quartiles)


def frequent_dishes(
    dishes: PerPlatform, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return exact counts for names that make up at least `min_share` of all named dishes in the cleaned menus.

    Names repeat heavily, so map-side aggregation leaves little data to shuffle.
    """
    names = union_all(
        df.select(normalize_name("item_name").alias("dish_name"))
        for df in dishes.values()
    )
    counts = (
        names.where("dish_name != ''")
        .groupBy("dish_name")
        .agg(F.count("*").alias("records"))
    )
    return counts.where(
        F.col("records") / counts.agg(F.sum("records")).scalar() >= min_share
    )
