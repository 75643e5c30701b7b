"""Jobs that run before the warehouse build: clean the raw feeds, and union them without entity matching."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.concurrency import run_concurrently
from feedhouse.operators import profiling
from feedhouse.operators.joins import union_tagged
from feedhouse.plans import merging
from feedhouse.plans.merging import PerPlatform
from feedhouse.plans.views import WarehouseViews
from feedhouse.platforms import PLATFORMS
from feedhouse.schemas import Table
from feedhouse.sources.folders import TableFolder, TableSource


class CleanedFeeds(NamedTuple):
    restaurants: PerPlatform
    dishes: PerPlatform
    reviews: PerPlatform

    @classmethod
    def read(cls, cleaned: TableSource) -> CleanedFeeds:
        feeds = dict(
            zip(
                schemas.CLEANED_TABLES,
                cleaned.read_all(schemas.CLEANED_TABLES.values()).values(),
            )
        )
        return cls(
            restaurants={
                platform: feeds[platform.restaurants] for platform in PLATFORMS
            },
            dishes={platform: feeds[platform.dishes] for platform in PLATFORMS},
            reviews={platform: feeds[platform.reviews] for platform in PLATFORMS},
        )


def clean_feeds(
    raw: TableSource,
    output: TableFolder,
    as_of: datetime,
    rules: TableSource | None = None,
) -> None:
    """Publish the six cleaned tables in one release. Rule tables are read from `rules`, falling back to `raw`."""
    raw.require(*schemas.CLEANED_TABLES)
    views = WarehouseViews(raw, as_of, rules)

    def write_cleaned_feed(feed: Table, staging: TableFolder) -> None:
        staging.save(schemas.CLEANED_TABLES[feed], views.cleaned(feed))

    with output.next_release() as staging:
        run_concurrently(
            output.spark,
            *(
                partial(write_cleaned_feed, feed, staging)
                for feed in schemas.CLEANED_TABLES
            ),
        )


def cleaning_summary(raw: TableSource, cleaned: TableFolder) -> DataFrame:
    """Count each feed's rows before and after cleaning, and its remaining null cells and distinct restaurants."""
    # Cleaning preserves dish and review row counts, so only the small listing feeds need to be rescanned.
    raw_listing_counts = profiling.row_counts(
        raw.read_all(platform.restaurants for platform in PLATFORMS)
    )
    null_counts = {
        table.name: _null_cells(cleaned.read(table), table)
        for table in schemas.CLEANED_TABLES.values()
    }
    totals = profiling.totals_per_table(
        union_tagged(null_counts, "table_name"),
        schemas.CLEANED_TABLES,
        rows_out=F.count("null_cells"),
        null_cells=profiling.total("null_cells"),
        restaurants=F.count_distinct("restaurant_id"),
    )
    return totals.join(raw_listing_counts, "table_name", "left").selectExpr(
        "table_name",
        "coalesce(row_count, rows_out) AS rows_in",
        "rows_out",
        "null_cells",
        "restaurants",
    )


def _null_cells(df: DataFrame, table: Table) -> DataFrame:
    null_count_expr = " + ".join(f"int(`{column}` IS NULL)" for column in table.columns)
    return df.selectExpr("restaurant_id", f"{null_count_expr} AS null_cells")


def merge_feeds(cleaned: TableSource, output: TableFolder) -> dict[Table, DataFrame]:
    """Write the six merged tables and return them as stored."""
    cleaned.require(*schemas.CLEANED_TABLES.values())
    feeds = CleanedFeeds.read(cleaned)
    return output.write_all(
        {
            schemas.MERGED_PLATFORM: merging.platform_codes(output.spark),
            schemas.MERGED_RESTAURANTS: merging.merge_restaurants(feeds.restaurants),
            schemas.MERGED_RATINGS: merging.merge_platform_ratings(feeds.restaurants),
            schemas.MERGED_DISHES: merging.merge_dishes(feeds.dishes),
            schemas.MERGED_REVIEWS: merging.merge_reviews(feeds.reviews),
            schemas.MERGED_USERS: merging.merge_users(feeds.reviews),
        }
    )
