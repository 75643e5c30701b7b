"""Prediction and clustering queries, with models trained on the input feeds.

Each prediction query writes its holdout metrics as a table to `reports`, which defaults to a temporary folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedhouse import schemas
from feedhouse.concurrency import run_concurrently
from feedhouse.jobs.derived import report_quality
from feedhouse.learning import (
    aspects,
    complaints,
    fair_ratings,
    food_types,
    matcher,
    recommendations,
    sentiment,
    zones,
)
from feedhouse.learning.evaluation import QUALITY_DDL
from feedhouse.plans import linkage, matching
from feedhouse.queries.crawl import build_views
from feedhouse.sources.folders import ParquetFolder, TableFolder
from feedhouse.sources.literal import create_literal_table
from feedhouse.sources.scratch import materialize


def predict_review_aspects(
    spark: SparkSession, data_dir: str, reports: TableFolder | None = None
) -> DataFrame:
    """Predict the aspects each review mentions, using a model trained on the input labels."""
    views = build_views(spark, data_dir)
    result = aspects.predict_review_aspects(views.unique_reviews, views.merged_labels)
    return report_quality(
        "predict_review_aspects", result, reports or ParquetFolder.temporary(spark)
    )


def predict_review_sentiment(
    spark: SparkSession, data_dir: str, reports: TableFolder | None = None
) -> DataFrame:
    """Predict a sentiment score for each review, using a model trained on the labeled scores."""
    views = build_views(spark, data_dir)
    result = sentiment.predict_review_sentiment(
        views.unique_reviews, views.merged_labels
    )
    return report_quality(
        "predict_review_sentiment", result, reports or ParquetFolder.temporary(spark)
    )


def predict_food_types(
    spark: SparkSession, data_dir: str, reports: TableFolder | None = None
) -> DataFrame:
    """Predict each restaurant's food type, using a model trained on the names and menus of labeled restaurants."""
    views = build_views(spark, data_dir, store_listings=True)
    result = food_types.predict_food_types(views.typed_listings, views.unique_dishes)
    return report_quality(
        "predict_food_types", result, reports or ParquetFolder.temporary(spark)
    )


def recommend_restaurants(
    spark: SparkSession, data_dir: str, reports: TableFolder | None = None
) -> DataFrame:
    """Recommend ten new restaurants to each active user."""
    views = build_views(spark, data_dir, store_listings=True)
    result = recommendations.recommend_restaurants(
        views.published_listings, views.reviews
    )
    return report_quality(
        "recommend_restaurants", result, reports or ParquetFolder.temporary(spark)
    )


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four predictive models and compare each model's holdout score with its baseline."""
    views = build_views(spark, data_dir, store_listings=True)
    reviews = materialize(views.reviews)
    restaurants = materialize(
        views.typed_listings.select(
            "restaurant_id", "restaurant_name", "food_type_id", "row_no"
        )
    )
    results = run_concurrently(
        spark,
        partial(aspects.predict_review_aspects, reviews, views.merged_labels),
        partial(sentiment.predict_review_sentiment, reviews, views.merged_labels),
        partial(food_types.predict_food_types, restaurants, views.unique_dishes),
        partial(recommendations.recommend_restaurants, restaurants, reviews),
    )
    return create_literal_table(
        spark, QUALITY_DDL, [result.quality for result in results]
    )


def debiased_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed restaurant's rating, adjusted for reviewer bias."""
    return fair_ratings.debiased_ratings(build_views(spark, data_dir).reviews)


def dining_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each restaurant to one of eight geographic zones in its city."""
    return zones.assign_dining_zones(build_views(spark, data_dir).published_listings)


def learned_listing_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirm or reject exact matches and find missed ones, using a model of name, address, location and menu."""
    views = build_views(spark, data_dir, store_listings=True)
    return matcher.learned_matches(
        views.listings, linkage.menu_items(views.clean_dishes), views.mapping
    )


def match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of exact and learned matching against held-out manual checks."""
    views = build_views(spark, data_dir, store_listings=True)
    learned_matches = matcher.learned_matches(
        views.listings, linkage.menu_items(views.clean_dishes), views.mapping
    )
    mappings = {
        "exact": views.mapping,
        "learned": learned_matches.where("verdict != 'rejected'"),
    }
    return matching.match_accuracy(
        mappings, views.listings, views.raw.read(schemas.LISTING_CHECKS)
    )


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract complaint topics from low-rated reviews, with topic weights per restaurant."""
    return complaints.extract_complaint_topics(build_views(spark, data_dir).reviews)
