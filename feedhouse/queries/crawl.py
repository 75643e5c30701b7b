"""Shared helpers that prepare the crawled data for the predefined queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from feedhouse.jobs.feeds import clean_feeds
from feedhouse.jobs.run import WarehouseRun
from feedhouse.plans.views import WarehouseViews
from feedhouse.sources.folders import ParquetFolder, TableFolder

# Crawl end time, used to resolve relative review times such as "3 days ago".
AS_OF = datetime(2025, 5, 1, 0, 10)


def build_views(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_listings: bool = False,
) -> WarehouseViews:
    return WarehouseViews(
        ParquetFolder(spark, data_dir), as_of, store_listings=store_listings
    )


def build_cleaned_folder(spark: SparkSession, data_dir: str) -> ParquetFolder:
    """Run the cleaning job and return its temporary output folder."""
    cleaned_folder = ParquetFolder.temporary(spark)
    clean_feeds(ParquetFolder(spark, data_dir), cleaned_folder, AS_OF)
    return cleaned_folder


def build_published_folder(raw: TableFolder) -> ParquetFolder:
    """Clean the feeds and build the full warehouse in a temporary folder."""
    cleaned_folder = ParquetFolder.temporary(raw.spark)
    published_folder = ParquetFolder.temporary(raw.spark)
    clean_feeds(raw, cleaned_folder, AS_OF)
    WarehouseRun(cleaned_folder, raw, published_folder).run()
    return published_folder


def create_workspace(spark: SparkSession) -> tuple[ParquetFolder, ParquetFolder]:
    """Create temporary folders for a job's output tables and reports."""
    output_folder = ParquetFolder.temporary(spark)
    return output_folder, output_folder.subfolder("reports")
