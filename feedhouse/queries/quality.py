"""Data quality profiles and audits for the raw feeds and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedhouse import schemas
from feedhouse.concurrency import run_concurrently
from feedhouse.jobs import stages
from feedhouse.operators import profiling
from feedhouse.operators.column_types import profile_types
from feedhouse.operators.joins import union_tagged
from feedhouse.plans import matching, merging, validation
from feedhouse.plans.views import WarehouseViews
from feedhouse.platforms import PLATFORMS
from feedhouse.queries.crawl import AS_OF, build_views
from feedhouse.sources.folders import ParquetFolder
from feedhouse.sources.scratch import materialize


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw rating, count or price string with its parsed numeric value."""
    return validation.profile_numeric_strings(
        ParquetFolder(spark, data_dir).read_all(validation.NUMERIC_COLUMNS)
    )


def duplicate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and conflicting natural keys in each raw feed."""
    return profiling.duplicate_key_profile(
        ParquetFolder(spark, data_dir).read_all(schemas.RAW_FEEDS)
    )


def feed_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's narrowest type, with counts by value type and the first record that forces it to text."""
    feeds = ParquetFolder(spark, data_dir).read_all(schemas.RAW_FEEDS)
    return union_tagged(
        {feed.name: profile_types(df, feed.columns[1:]) for feed, df in feeds.items()},
        "table_name",
    )


def sample_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw dishes or reviews that fail each check, with its total violation count."""
    raw_folder = ParquetFolder(spark, data_dir)
    dishes = {platform: raw_folder.read(platform.dishes) for platform in PLATFORMS}
    return validation.sample_violations(
        dishes, {platform: raw_folder.read(platform.reviews) for platform in PLATFORMS}
    )


def review_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each raw review time format, count the values that parse to a date, remain text or become null."""
    raw_folder = ParquetFolder(spark, data_dir)
    return validation.review_time_formats(
        {platform: raw_folder.read(platform.reviews) for platform in PLATFORMS}, AS_OF
    )


def listing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw listing was published and, if not, why it was dropped."""
    views = build_views(spark, data_dir, store_listings=True)
    return validation.listing_funnel(
        views.raw_listings, views.placed, views.listings, views.published_listings
    )


def orphan_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant ids whose dishes stage 5 drops, and whether each appears in the raw listings."""
    views = build_views(spark, data_dir, store_listings=True)
    return validation.orphan_dishes(
        views.unique_dishes, views.published_listings, views.raw_listings
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published dishes whose price differs by more than 10x from the median for that dish name."""
    return validation.price_outliers(
        build_views(spark, data_dir, store_listings=True).dishes
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the initial warehouse columns that contain nulls, which will cause rows to be dropped."""
    tables = build_views(spark, data_dir, store_listings=True).initial_tables
    return profiling.null_profile(
        {table: df for table, df in tables.items() if table != schemas.FOOD_TYPE}
    )


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 6 on the initial and published user and review tables, and return both validation results."""
    views = build_views(spark, data_dir)
    users = materialize(views.initial_users)
    reports = ParquetFolder.temporary(spark)
    initial_result, final_result = run_concurrently(
        spark,
        lambda: stages.validate_users(
            users, views.stacked_reviews, reports.subfolder("initial")
        ),
        lambda: stages.validate_users(
            users.dropna(), views.unique_reviews, reports.subfolder("final")
        ),
    )
    return union_tagged({"initial": initial_result, "final": final_result}, "snapshot")


def reference_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report authors of published reviews missing from the user table, and users with no published review."""
    views = build_views(spark, data_dir)
    return validation.reference_coverage(
        validation.user_usage(views.users, views.unique_reviews)
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan rows and unreferenced parents for each of the published warehouse's ten foreign keys."""
    return profiling.foreign_key_audit(
        build_views(spark, data_dir, store_listings=True).linked_tables,
        schemas.FOREIGN_KEYS,
    )


def remap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dishes and reviews whose restaurant id is remapped, and list the top ten replacements."""
    views = build_views(spark, data_dir)
    return matching.remap_report(_tables_before_remap(views), views.mapping)


def remap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dishes and reviews remapped by each entry in the restaurant mapping."""
    views = build_views(spark, data_dir)
    return matching.remap_counts(_tables_before_remap(views), views.mapping)


def verify_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mapped secondary ids in dishes and reviews before and after remapping. None should remain after."""
    views = build_views(spark, data_dir)
    snapshots = {
        "before": _tables_before_remap(views),
        "after": {
            schemas.DISH.name: views.initial_dishes,
            schemas.REVIEW.name: views.initial_reviews,
        },
    }
    checks = {
        name: matching.verify_remap(child_tables, views.mapping)
        for name, child_tables in snapshots.items()
    }
    combined_checks = union_tagged(checks, "snapshot")
    return combined_checks.select(
        "child_table", "snapshot", "secondary_ids", "leftover_ids", "examples"
    )


def _tables_before_remap(views: WarehouseViews) -> dict[str, DataFrame]:
    return {
        schemas.DISH.name: merging.merge_dishes(views.clean_dishes),
        schemas.REVIEW.name: views.stacked_reviews,
    }
