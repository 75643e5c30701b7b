"""Derive summary tables and predictions from a stored warehouse without reprocessing the raw feeds."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from feedhouse.concurrency import run_concurrently
from feedhouse.jobs.stored import StoredWarehouse
from feedhouse.learning import (
    aspects,
    complaints,
    fair_ratings,
    food_types,
    recommendations,
    sentiment,
    zones,
)
from feedhouse.learning.evaluation import QUALITY_DDL, Predictions
from feedhouse.plans import constraints, estimates, linkage, marts, matching, validation
from feedhouse.schemas import Table
from feedhouse.sources.folders import TableFolder
from feedhouse.sources.literal import create_literal_table

log = logging.getLogger(__name__)

DERIVED_TABLES: dict[str, Callable[[StoredWarehouse], DataFrame | Predictions]] = {
    "sequence_ids": lambda w: constraints.renumber_labels(w.labels),
    "restaurant_scorecard": lambda w: marts.restaurant_scorecard(
        w.restaurants, w.dishes, w.reviews
    ),
    "restaurant_aspect_scores": lambda w: marts.restaurant_aspect_scores(
        w.restaurants, w.reviews, w.labels
    ),
    "platform_rating_gap": lambda w: marts.platform_rating_gap(w.platform_ratings),
    "cross_platform_prices": lambda w: marts.cross_platform_prices(w.dishes),
    "top_restaurants_by_district": lambda w: marts.top_restaurants_by_district(
        w.restaurants, w.reviews
    ),
    "nearest_competitors": lambda w: marts.nearest_competitors(w.restaurants),
    "monthly_review_trend": lambda w: marts.monthly_review_trend(
        w.restaurants, w.reviews
    ),
    "distinct_places_rollup": lambda w: marts.distinct_places_rollup(
        w.restaurants, w.mapping
    ),
    "approx_price_quartiles": lambda w: estimates.approx_price_quartiles(
        w.restaurants, w.dishes
    ),
    "price_outliers": lambda w: validation.price_outliers(w.dishes),
    "unmatched_restaurants": lambda w: matching.unmatched_restaurants(
        w.restaurants, w.mapping
    ),
    "match_distance_audit": lambda w: linkage.match_distance_audit(
        w.restaurants, w.mapping
    ),
    "near_miss_matches": lambda w: linkage.near_miss_matches(w.restaurants, w.mapping),
    "debiased_ratings": lambda w: fair_ratings.debiased_ratings(w.reviews),
    "dining_zones": lambda w: zones.assign_dining_zones(w.restaurants),
    "review_complaint_topics": lambda w: complaints.extract_complaint_topics(w.reviews),
    "predict_review_aspects": lambda w: aspects.predict_review_aspects(
        w.reviews, w.labels
    ),
    "predict_review_sentiment": lambda w: sentiment.predict_review_sentiment(
        w.reviews, w.labels
    ),
    "predict_food_types": lambda w: food_types.predict_food_types(
        w.restaurants, w.dishes
    ),
    "recommend_restaurants": lambda w: recommendations.recommend_restaurants(
        w.restaurants, w.reviews
    ),
}


def write_derived(
    warehouse: TableFolder, table_names: Iterable[str], output: TableFolder
) -> None:
    """Publish the given tables, replacing earlier versions. Model holdout metrics are written to `<name>_quality`."""
    tables = StoredWarehouse(warehouse)

    def write_table(name: str, draft: TableFolder) -> None:
        result = DERIVED_TABLES[name](tables)
        if isinstance(result, Predictions):
            result = report_quality(name, result, draft)
        draft.save(Table.of(name, result.dtypes), result)

    with output.next_release() as draft:
        run_concurrently(
            output.spark,
            *(partial(write_table, name, draft) for name in set(table_names)),
        )


def report_quality(
    name: str, predictions: Predictions, reports: TableFolder
) -> DataFrame:
    """Write a model's holdout metrics to the `<name>_quality` table and return its predictions."""
    report = Table(f"{name}_quality", QUALITY_DDL)
    reports.write(
        report, create_literal_table(reports.spark, QUALITY_DDL, [predictions.quality])
    )
    log.info("The held-out quality of %s is in %s.", name, reports.path(report))
    return predictions.rows
