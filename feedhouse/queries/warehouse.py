"""Queries for the initial and published warehouse tables and the pipeline stages between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.concurrency import run_concurrently
from feedhouse.jobs import export, quarantine, stages
from feedhouse.jobs import reports as report
from feedhouse.jobs.feeds import CleanedFeeds, clean_feeds
from feedhouse.jobs.run import WarehouseRun
from feedhouse.operators import profiling
from feedhouse.operators.joins import union_all, union_tagged
from feedhouse.plans import constraints, matching, merging, validation, warehouse
from feedhouse.platforms import PRIMARY
from feedhouse.queries.crawl import (
    AS_OF,
    build_cleaned_folder,
    build_published_folder,
    build_views,
    create_workspace,
)
from feedhouse.sources.folders import CsvFolder, ParquetFolder, PlainCsvFolder
from feedhouse.sources.literal import create_empty_table


def run_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feeds, run all stages, publish thirteen CSV tables, and return their row counts."""
    run = WarehouseRun(
        build_cleaned_folder(spark, data_dir),
        ParquetFolder(spark, data_dir),
        CsvFolder.temporary(spark),
    )
    run.run()
    return run.summary()


def run_from_plain_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds as CSV without row numbers, build the warehouse from them, and return row-level lineage."""
    raw_folder = ParquetFolder(spark, data_dir)
    csv_folder = PlainCsvFolder.temporary(spark)
    output = CsvFolder.temporary(spark)
    passthrough_feeds = raw_folder.read_all(
        feed
        for feed in schemas.RAW_FEEDS
        if feed not in schemas.CLEANED_TABLES and raw_folder.has(feed)
    )
    run_concurrently(
        spark,
        lambda: clean_feeds(raw_folder, csv_folder, AS_OF),
        lambda: csv_folder.save_all(passthrough_feeds),
    )
    WarehouseRun(csv_folder, csv_folder, output).run()
    return validation.record_lineage(output.read_all(schemas.PUBLISHED_TABLES))


def export_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, export it using the database schema, and summarize the ten exported tables."""
    export_folder = CsvFolder.temporary(spark)
    export.export_warehouse(
        build_published_folder(ParquetFolder(spark, data_dir)), export_folder
    )
    return export.export_summary(export_folder)


def enforce_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, quarantine orphan rows and their dependents, and return the foreign key violations."""
    published_folder = build_published_folder(ParquetFolder(spark, data_dir))
    return quarantine.enforce_foreign_keys(
        published_folder, ParquetFolder.temporary(spark)
    )


def build_initial_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 and return row and key counts for its eleven tables."""
    return profiling.key_counts(
        _build_initial_folder(spark, data_dir).read_all(schemas.INITIAL_TABLES)
    )


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stages 1 and 2 and report the rows dropped from each table for nulls and duplicate keys."""
    output, reports = create_workspace(spark)
    stages.enforce_constraints(_build_initial_folder(spark, data_dir), output, reports)
    return reports.read(report.CLEANING)


def _build_initial_folder(spark: SparkSession, data_dir: str) -> ParquetFolder:
    output, reports = create_workspace(spark)
    feeds = CleanedFeeds.read(build_cleaned_folder(spark, data_dir))
    stages.build_initial_tables(
        feeds, build_views(spark, data_dir).categories, output, reports
    )
    return output


def reconcile_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 3 on the unioned, not yet remapped dishes and reviews, and flag the rows it remaps."""
    views = build_views(spark, data_dir)
    output, reports = create_workspace(spark)
    output.write(schemas.RESTAURANT_MAPPING, matching.match_entities(views.match_keys))
    child_tables = {
        schemas.DISH: merging.merge_dishes(views.clean_dishes),
        schemas.REVIEW: views.stacked_reviews,
    }
    reconciled_tables = stages.reconcile_references(
        child_tables, stages.load_mapping(output), output, reports
    )
    rows_by_table = {
        table.name: df.select(
            "feed", "row_no", F.col(table.key).alias("child_id"), "restaurant_id"
        )
        for table, df in reconciled_tables.items()
    }
    return union_tagged(rows_by_table, "child_table").withColumn(
        "changed", matching.was_remapped()
    )


def strip_float_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 4 on the initial dish table and return it with repaired ids."""
    return stages.repair_dish_ids(
        build_views(spark, data_dir).initial_dishes, *create_workspace(spark)
    )


def final_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 5 and return the published dishes: complete, deduplicated and referencing a published restaurant."""
    views = build_views(spark, data_dir, store_listings=True)
    return stages.drop_orphan_dishes(
        views.unique_dishes, views.published_listings, *create_workspace(spark)
    )


def build_feedback_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 7 and return every label, flagged as accepted or quarantined."""
    views = build_views(spark, data_dir)
    label_tables = stages.attach_labels(
        views.raw, views.complete_reviews, ParquetFolder.temporary(spark)
    )
    label_tables = label_tables or {
        schemas.FEEDBACK_LABEL: create_empty_table(spark, schemas.FEEDBACK_LABEL)
    }
    return union_all(
        df.withColumn("accepted", F.lit(table == schemas.FEEDBACK_LABEL))
        for table, df in label_tables.items()
    )


def sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted labels with sequential ids 1..n."""
    return constraints.renumber_labels(build_views(spark, data_dir).labels)


def build_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district table from both platforms' served listings, assigning ids in descending name order."""
    return build_views(spark, data_dir).districts


def build_food_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct food type (id, name) pairs in the category feed."""
    return warehouse.build_food_types(build_views(spark, data_dir).categories)


def build_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial restaurant table, with one row per served listing and category record."""
    views = build_views(spark, data_dir, store_listings=True)
    return warehouse.build_restaurants(
        views.listings, views.categories, views.districts
    )


def build_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial dish table, remapping matched restaurants to their primary id."""
    views = build_views(spark, data_dir)
    stages.report_malformed_dishes(
        views.clean_dishes[PRIMARY], ParquetFolder.temporary(spark)
    )
    return views.initial_dishes


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, taken from the user's first review."""
    return build_views(spark, data_dir).initial_users


def build_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial review table, remapping matched restaurants to their primary id."""
    return build_views(spark, data_dir).initial_reviews


def build_platform_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-platform rating table. Matched restaurants have ratings from both platforms."""
    return build_views(spark, data_dir, store_listings=True).initial_platform_ratings


def final_food_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published food type dimension: one name per id, plus an unknown member."""
    return build_views(spark, data_dir).food_types


def final_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published restaurants: complete, deduplicated and with a valid food type."""
    return build_views(spark, data_dir, store_listings=True).restaurants


def final_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published reviews: complete, deduplicated and with a parsed date."""
    return build_views(spark, data_dir).reviews
