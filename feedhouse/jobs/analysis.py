"""Analysis job that computes the source table for each standard chart from the stored warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.jobs.stored import StoredWarehouse
from feedhouse.operators.joins import union_all
from feedhouse.plans import analysis
from feedhouse.schemas import Table
from feedhouse.sources.folders import TableFolder
from feedhouse.sources.scratch import materialize

CITY_STATS = Table(
    "city_stats", "city_name string, restaurants bigint, mean_rating double"
)
BUSIEST_DISTRICTS = Table(
    "busiest_districts", "rank int, district_name string, restaurants bigint"
)
DISTRICT_RATINGS = Table(
    "district_ratings", "district_name string, restaurants bigint, mean_rating double"
)
DISTRICT_EXTREMES = Table(
    "district_rating_extremes",
    "side string, rank int, district_name string, mean_rating double",
)
TOP_FOOD_TYPES = Table(
    "top_food_types", "rank int, food_type_name string, restaurants bigint"
)
FEEDBACK_DISTRIBUTION = Table("feedback_distribution", "label string, pairs bigint")
RATING_DISTRIBUTION = Table(
    "rating_distribution",
    "food_type_name string, restaurants bigint, q1 double, median double, q3 double, "
    "whisker_low double, whisker_high double, outliers bigint",
)
REVIEWS_VS_RATING = Table(
    "reviews_vs_rating",
    "review_count bigint, restaurant_rating double, restaurants bigint",
)


def write_analyses(warehouse: TableFolder, output: TableFolder) -> None:
    """Write the eight analysis tables without modifying the warehouse."""
    tables = StoredWarehouse(warehouse)
    restaurants = materialize(
        tables.restaurants.select(
            "city_name",
            "district_name",
            "food_type_name",
            "restaurant_rating",
            "review_count",
        )
    )
    output.write_all(
        {
            CITY_STATS: analysis.city_stats(restaurants),
            BUSIEST_DISTRICTS: analysis.busiest_districts(restaurants),
            DISTRICT_RATINGS: analysis.district_ratings(restaurants),
            DISTRICT_EXTREMES: analysis.district_rating_extremes(restaurants),
            TOP_FOOD_TYPES: analysis.top_food_types(restaurants),
            FEEDBACK_DISTRIBUTION: analysis.feedback_distribution(tables.labels),
            RATING_DISTRIBUTION: analysis.rating_distribution(restaurants),
            REVIEWS_VS_RATING: analysis.reviews_vs_rating(restaurants),
        }
    )


def summarize_key_metrics(results: TableFolder) -> DataFrame:
    """Return each chart's key metric in long format, with columns `chart`, `item` and `value`."""

    def read_metric(
        chart: Column | str, table: Table, item_column: str, value_column: str
    ) -> DataFrame:
        columns = F.lit(chart), F.col(item_column), F.col(value_column).cast("double")
        return results.read(table).select(*columns).toDF("chart", "item", "value")

    return union_all(
        [
            read_metric("city_restaurants", CITY_STATS, "city_name", "restaurants"),
            read_metric("city_rating", CITY_STATS, "city_name", "mean_rating"),
            read_metric(
                "busiest_district", BUSIEST_DISTRICTS, "district_name", "restaurants"
            ),
            read_metric(
                F.concat("side", F.lit("_district")),
                DISTRICT_EXTREMES,
                "district_name",
                "mean_rating",
            ),
            read_metric("food_type", TOP_FOOD_TYPES, "food_type_name", "restaurants"),
            read_metric("feedback_label", FEEDBACK_DISTRIBUTION, "label", "pairs"),
            read_metric(
                "median_rating", RATING_DISTRIBUTION, "food_type_name", "median"
            ),
        ]
    )
