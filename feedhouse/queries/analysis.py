"""Statistics and summary tables over the published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.jobs.analysis import summarize_key_metrics, write_analyses
from feedhouse.plans import analysis, estimates, marts, warehouse
from feedhouse.plans.views import WarehouseViews
from feedhouse.platforms import PLATFORMS
from feedhouse.queries.crawl import build_views, create_workspace
from feedhouse.sources.folders import ParquetFolder
from feedhouse.sources.scratch import materialize


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables that the charts need, run the analysis job on them, and return its key metrics."""
    views = build_views(spark, data_dir, store_listings=True)
    warehouse_folder, report_folder = create_workspace(spark)
    warehouse_folder.write_all(
        {
            schemas.CITY: warehouse.build_cities(spark),
            schemas.DISTRICT: views.districts.dropna(),
            schemas.FINAL_FOOD_TYPE: views.food_types,
            schemas.FINAL_RESTAURANT: views.restaurants,
            schemas.FEEDBACK_LABEL: views.labels,
        }
    )
    write_analyses(warehouse_folder, report_folder)
    return summarize_key_metrics(report_folder)


def city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant count and mean rating per city, across both platforms."""
    return analysis.city_stats(build_views(spark, data_dir).published_listings)


def busiest_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten districts with the most restaurants."""
    return analysis.busiest_districts(build_views(spark, data_dir).published_listings)


def district_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant count and mean rating per district."""
    return analysis.district_ratings(build_views(spark, data_dir).published_listings)


def district_rating_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated and ten lowest-rated districts."""
    return analysis.district_rating_extremes(
        build_views(spark, data_dir).published_listings
    )


def top_food_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common food types, excluding 'Unknown' if it dominates the distribution."""
    return analysis.top_food_types(_with_food_type_names(build_views(spark, data_dir)))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box-plot statistics of restaurant ratings per food type."""
    return analysis.rating_distribution(
        _with_food_type_names(build_views(spark, data_dir))
    )


def _with_food_type_names(views: WarehouseViews) -> DataFrame:
    return analysis.with_name(views.typed_listings, views.food_types, "food_type")


def feedback_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each sentiment label on published reviews."""
    return analysis.feedback_distribution(build_views(spark, data_dir).labels)


def reviews_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data of restaurants' reported review counts against their ratings."""
    return analysis.reviews_vs_rating(build_views(spark, data_dir).published_listings)


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per restaurant with its menu size, median price and metrics for its collected reviews."""
    views = build_views(spark, data_dir, store_listings=True)
    dishes = materialize(views.unique_dishes.select("restaurant_id", "price"))
    return marts.restaurant_scorecard(views.published_listings, dishes, views.reviews)


def restaurant_aspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's score for every aspect mentioned in its reviews."""
    views = build_views(spark, data_dir, store_listings=True)
    return marts.restaurant_aspect_scores(
        views.published_listings, views.reviews, views.merged_labels
    )


def platform_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two platforms' ratings for each restaurant listed on both."""
    views = build_views(spark, data_dir, store_listings=True)
    # Skip the category join: additional category records would only duplicate primary ratings.
    listings = views.listings.withColumn("category_row_no", F.lit(0))
    return marts.platform_rating_gap(
        warehouse.rating_entries(listings, views.mapping), warehouse.RATING_ORDER
    )


def cross_platform_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices across platforms for the same dish at the same restaurant."""
    return marts.cross_platform_prices(
        build_views(spark, data_dir, store_listings=True).dishes
    )


def top_restaurants_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten restaurants per district, based on the reviews collected from both platforms."""
    views = build_views(spark, data_dir, store_listings=True)
    return marts.top_restaurants_by_district(views.published_listings, views.reviews)


def nearest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's five nearest competitors of the same food type, with the rating difference."""
    return marts.nearest_competitors(
        build_views(spark, data_dir, store_listings=True).typed_listings
    )


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, distinct user count and mean rating per city and month."""
    views = build_views(spark, data_dir, store_listings=True)
    return marts.monthly_review_trend(views.published_listings, views.reviews)


def distinct_places_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up restaurant counts by district, city and overall, deduplicated across platforms."""
    views = build_views(spark, data_dir, store_listings=True)
    return marts.distinct_places_rollup(views.published_listings, views.mapping)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per restaurant directly from the raw feeds."""
    raw_folder = ParquetFolder(spark, data_dir)
    return estimates.approx_distinct_reviewers(
        {platform: raw_folder.read(platform.reviews) for platform in PLATFORMS}
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dish price quartiles per food type."""
    views = build_views(spark, data_dir, store_listings=True)
    return estimates.approx_price_quartiles(views.typed_listings, views.unique_dishes)


def frequent_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dish names that account for at least 0.5% of all menu entries."""
    return estimates.frequent_dishes(build_views(spark, data_dir).clean_dishes)
