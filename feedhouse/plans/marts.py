"""Restaurant data marts built from the published warehouse.

Where possible, reviews and dishes are aggregated before joining the restaurant table to avoid skew: even a
restaurant with a third of all reviews enters the join as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.text import normalize_name
from feedhouse.operators.joins import (
    drop_orphans,
    flag_references,
    skew_join,
    union_all,
)
from feedhouse.operators.nearest import nearest_points
from feedhouse.operators.profiling import total
from feedhouse.operators.quantiles import exact_quantiles
from feedhouse.operators.ranking import top_k_per_group
from feedhouse.plans.analysis import TOP_K, comparable_rating
from feedhouse.plans.constraints import DEFAULT_FOOD_TYPE
from feedhouse.plans.linkage import has_usable_position
from feedhouse.plans.matching import primary_id_lookup
from feedhouse.platforms import PLATFORMS, PRIMARY, SECONDARY, UNKNOWN
from feedhouse.sources.literal import create_literal_table
from feedhouse.sources.scratch import materialize

LOW_SCORE = 2
MIN_REVIEWS_TO_RANK = 5
NUM_COMPETITORS = 5


def restaurant_scorecard(
    restaurants: DataFrame, dishes: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute menu size, median price and review metrics per restaurant. Missing counts are 0, other metrics null."""
    menu_sizes = dishes.groupBy("restaurant_id").agg(F.count("*").alias("dishes"))
    median_prices = exact_quantiles(
        dishes.where("price > 0"), "restaurant_id", "price", {"median_price": 0.5}
    )
    review_stats = reviews.groupBy("restaurant_id").agg(
        F.count("*").alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"),
        F.avg("rating").alias("mean_rating"),
        F.max("review_date").alias("last_review_date"),
    )
    scorecards = restaurants.selectExpr(
        "restaurant_id", "restaurant_name", "review_count AS stated_reviews"
    )
    for metrics in (menu_sizes, median_prices.drop("size"), review_stats):
        scorecards = scorecards.join(metrics, "restaurant_id", "left")
    return scorecards.fillna(0, ["dishes", "reviews", "reviewers"])


def restaurant_aspect_scores(
    restaurants: DataFrame, reviews: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the mean score per restaurant and aspect, using each review's first scored label for that aspect."""
    grouped_labels = labels.dropna(subset=["label", "rating_label"]).groupBy(
        "rating_id", "label"
    )
    scores = grouped_labels.agg(F.min_by("rating_label", "row_no").alias("score"))
    aspect_stats = (
        skew_join(scores, reviews.select("rating_id", "restaurant_id"), "rating_id")
        .groupBy("restaurant_id", "label")
        .agg(
            F.count("*").alias("reviews"),
            F.avg("score").alias("mean_score"),
            F.count_if(F.col("score") <= LOW_SCORE).alias("low_scores"),
        )
    )
    return drop_orphans(aspect_stats, restaurants, "restaurant_id")


def platform_rating_gap(
    platform_ratings: DataFrame, order_by: Sequence[str] = ("unique_id",)
) -> DataFrame:
    """Compare each platform's first rating, sorted by `order_by`, for restaurants rated on both platforms."""
    sort_key = F.struct(*order_by)
    is_platform = {
        platform: F.col("platform_id") == platform.warehouse_id
        for platform in PLATFORMS
    }
    ratings = (
        platform_ratings.dropna(subset=["restaurant_id", "restaurant_rating"])
        .groupBy("restaurant_id")
        .agg(
            F.min_by("restaurant_rating", F.when(is_platform[PRIMARY], sort_key)).alias(
                "primary_rating"
            ),
            F.min_by(
                "restaurant_rating", F.when(is_platform[SECONDARY], sort_key)
            ).alias("secondary_rating"),
            F.count_if(is_platform[SECONDARY]).alias("secondary_listings"),
        )
    )
    return ratings.dropna().withColumn(
        "gap", F.col("secondary_rating") - F.col("primary_rating")
    )


def cross_platform_prices(dishes: DataFrame) -> DataFrame:
    """Compare each platform's lowest price for dishes that a restaurant sells on both platforms."""
    valid_dishes = dishes.withColumn("dish_name", normalize_name("item_name")).where(
        "price > 0 AND dish_name != ''"
    )
    min_prices = valid_dishes.groupBy("restaurant_id", "dish_name").agg(
        *(
            F.min(F.when(F.col("feed") == platform.name, F.col("price"))).alias(
                f"{platform.name}_price"
            )
            for platform in PLATFORMS
        )
    )
    primary = F.col("primary_price")
    secondary = F.col("secondary_price")
    cheaper_platform = (
        F.when(primary < secondary, PRIMARY.name)
        .when(secondary < primary, SECONDARY.name)
        .otherwise("same")
    )
    return min_prices.dropna().withColumn("cheaper", cheaper_platform)


def top_restaurants_by_district(
    restaurants: DataFrame, reviews: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the `k` top-rated restaurants per non-null district, requiring `MIN_REVIEWS_TO_RANK` or more reviews."""
    ratings = reviews.groupBy("restaurant_id").agg(
        F.count("*").alias("reviews"), F.avg("rating").alias("mean_rating")
    )
    districts = restaurants.select("restaurant_id", "district_name").dropna()
    candidates = ratings.where(F.col("reviews") >= MIN_REVIEWS_TO_RANK).join(
        districts, "restaurant_id"
    )
    order_by = [comparable_rating().desc(), F.desc("reviews"), "restaurant_id"]
    top_restaurants = top_k_per_group(candidates, ["district_name"], order_by, k)
    return top_restaurants.select(
        "district_name", "rank", "restaurant_id", "reviews", "mean_rating"
    )


def monthly_review_trend(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review metrics by city and month, including the previous calendar month's review count."""
    dated_reviews = reviews.dropna(subset="review_date").withColumn(
        "month_start", F.trunc("review_date", "month")
    )
    monthly_stats = (
        skew_join(
            dated_reviews,
            restaurants.select("restaurant_id", "city_name"),
            "restaurant_id",
        )
        .groupBy("city_name", "month_start")
        .agg(
            F.count("*").alias("reviews"),
            F.count_distinct("user_id").alias("reviewers"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    # Each city has one row per calendar month, so window partitions stay small regardless of review volume.
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("city_name").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_stats.withColumn(
        "previous_reviews",
        F.coalesce(F.sum("reviews").over(prev_month_window), F.lit(0)),
    )


def distinct_places_rollup(restaurants: DataFrame, mapping: DataFrame) -> DataFrame:
    """Roll up listings and distinct places by district, city and overall, treating matched listings as duplicates."""
    flagged = flag_references(
        restaurants, primary_id_lookup(mapping), "restaurant_id", "is_duplicate"
    )
    place_rating = F.when(~F.col("is_duplicate"), F.col("restaurant_rating"))
    district_stats = (
        flagged.fillna({"district_name": UNKNOWN})
        .groupBy("city_name", "district_name")
        .agg(
            F.count("*").alias("listings"),
            F.count(place_rating).alias("places"),
            F.sum(place_rating).alias("sum"),
        )
    )
    # A rollup over empty input has no grand total, so always add a row of zeros.
    zero_row = create_literal_table(
        restaurants.sparkSession, "listings bigint, places bigint", [(0, 0)]
    )
    level = F.when(F.grouping("city_name") == 1, "all").when(
        F.grouping("district_name") == 1, "city"
    )
    rollup_df = (
        union_all([district_stats, zero_row])
        .rollup("city_name", "district_name")
        .agg(
            level.otherwise("district").alias("level"),
            total("listings").alias("listings"),
            total("places").alias("places"),
            F.try_divide(F.sum("sum"), F.sum("places")).alias("mean_rating"),
        )
    )
    report = rollup_df.where("listings > 0 OR level = 'all'").fillna(
        "", ["city_name", "district_name"]
    )
    return report.select(
        "level", "city_name", "district_name", "listings", "places", "mean_rating"
    )


def nearest_competitors(restaurants: DataFrame, k: int = NUM_COMPETITORS) -> DataFrame:
    """Find each restaurant's `k` nearest neighbors of the same food type, at any distance, with their rating gap.

    Restaurants without valid coordinates or a known food type are excluded.
    """
    eligible = restaurants.where(
        has_usable_position() & (F.col("food_type_id") != DEFAULT_FOOD_TYPE)
    )
    points = materialize(
        eligible.selectExpr(
            "restaurant_id AS id",
            "food_type_id AS group",
            "latitude",
            "longitude",
            "restaurant_rating",
        )
    )
    pairs = nearest_points(points, k)
    for role in ("probe", "target"):
        ratings = points.selectExpr(
            f"id AS {role}_id", f"restaurant_rating AS {role}_rating"
        )
        pairs = skew_join(pairs, ratings, f"{role}_id")
    return pairs.selectExpr(
        *("probe_id AS restaurant_id", "rank", "target_id AS competitor_id"),
        *("distance_m", "target_rating - probe_rating AS rating_gap"),
    )
