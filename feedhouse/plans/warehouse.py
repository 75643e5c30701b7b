"""Build the initial warehouse tables. Nulls and duplicate keys remain until `constraints` removes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.functions.numbers import to_whole_number
from feedhouse.operators.joins import skew_join, union_all
from feedhouse.operators.numbering import ids_by_sort, number_rows
from feedhouse.operators.ranking import keep_first
from feedhouse.plans import matching, merging
from feedhouse.plans.merging import PerPlatform
from feedhouse.platforms import PLATFORMS, PRIMARY, SECONDARY, SERVED_CITIES
from feedhouse.sources.literal import create_literal_table

NO_FOOD_TYPE = 0

# The columns of the initial restaurant table that `rating_entries` reads.
RATED_COLUMNS = [
    "feed",
    "row_no",
    "category_row_no",
    "restaurant_id",
    "restaurant_rating",
]
# The columns of `rating_entries` that define the sort order of the platform rating table.
RATING_ORDER = ["secondary_id", "block", "row_no", "category_row_no"]


def build_cities(spark: SparkSession) -> DataFrame:
    return create_literal_table(
        spark,
        schemas.CITY.ddl,
        [(city_id, name) for name, city_id in SERVED_CITIES.items()],
    )


def build_platforms(spark: SparkSession) -> DataFrame:
    rows = [(platform.warehouse_id, platform.name) for platform in PLATFORMS]
    return create_literal_table(spark, schemas.PLATFORM.ddl, rows)


def build_districts(listings: DataFrame) -> DataFrame:
    """Assign an id to each district name on either platform, including null. Cleaning-stage ids are ignored."""
    return ids_by_sort(listings, "district_name", "district_id")


def with_district_ids(listings: DataFrame, districts: DataFrame) -> DataFrame:
    """Add each listing's district id. The join is null-safe because a null district name also has an id."""
    lookup = districts.withColumnRenamed("district_name", "_name")
    return listings.join(
        lookup, F.col("district_name").eqNullSafe(F.col("_name")), "left"
    ).drop("_name")


def build_food_types(categories: DataFrame) -> DataFrame:
    """Return each distinct food type id and name pair in the raw category feed, with its first row number."""
    grouped = categories.groupBy(
        _food_type_id(), F.col("merchant_category_name").alias("food_type_name")
    )
    return grouped.agg(F.min("row_no").alias("first_row_no")).select(
        *schemas.FOOD_TYPE.columns
    )


def first_categories(categories: DataFrame) -> DataFrame:
    """Return each restaurant's first category record, the only one used in the published table."""
    return keep_first(categories, ["restaurant_id"], ["row_no"])


def first_known_food_types(categories: DataFrame) -> DataFrame:
    """Return each restaurant's `food_type_id` from its first category record that has one."""
    records = categories.select(
        merging.restaurant_id(PRIMARY).alias("restaurant_id"), "row_no", _food_type_id()
    )
    with_food_type = records.where(F.col("food_type_id") != NO_FOOD_TYPE)
    return with_food_type.groupBy("restaurant_id").agg(
        F.min_by("food_type_id", "row_no").alias("food_type_id")
    )


def with_categories(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per listing and category record. Without a match, `category_row_no` and `food_type_id` are 0.

    Only the primary platform has categories, so secondary listings bypass the join.
    """
    category_rows = categories.select(
        merging.restaurant_id(PRIMARY).alias("restaurant_id"),
        F.col("row_no").alias("category_row_no"),
        _food_type_id(),
    )
    is_primary = F.col("feed") == PRIMARY.name
    joined = skew_join(
        listings.where(is_primary), category_rows, "restaurant_id", "left"
    )
    return union_all([joined, listings.where(~is_primary)]).fillna(
        {"category_row_no": 0, "food_type_id": NO_FOOD_TYPE}
    )


def _food_type_id() -> Column:
    return F.coalesce(
        to_whole_number("merchant_category_id"), F.lit(NO_FOOD_TYPE)
    ).alias("food_type_id")


def build_restaurants(
    listings: DataFrame, categories: DataFrame, districts: DataFrame
) -> DataFrame:
    """Add district and food type ids to the served listings. Both listings of a matched pair are retained."""
    return with_categories(with_district_ids(listings, districts), categories).select(
        *schemas.RESTAURANT.columns
    )


def check_restaurant_ids(dishes: DataFrame) -> DataFrame:
    """Add `restaurant_number` and a `status`: 'valid', 'missing', or 'malformed' if the id is not an integer."""
    parsed = dishes.withColumn("restaurant_number", to_whole_number("restaurant_id"))
    status = F.when(F.isnotnull("restaurant_number"), "valid").when(
        F.isnull("restaurant_id"), "missing"
    )
    return parsed.withColumn("status", status.otherwise("malformed"))


def split_numeric_keys(dishes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate restaurant ids and split the dishes into (valid, rejected) DataFrames."""
    validated = check_restaurant_ids(dishes)
    return validated.where(F.isnotnull("restaurant_number")), validated.where(
        F.isnull("restaurant_number")
    )


def build_dishes(dishes: PerPlatform, mapping: DataFrame) -> DataFrame:
    """Union both platforms' dishes and remap restaurant ids, dropping primary dishes without a valid restaurant id."""
    valid_dishes, _ = split_numeric_keys(dishes[PRIMARY])
    primary_dishes = valid_dishes.withColumn(
        "restaurant_id", F.col("restaurant_number").cast("string")
    )
    return matching.remap_restaurant_ids(
        merging.merge_dishes({**dishes, PRIMARY: primary_dishes}), mapping
    )


def build_users(reviews: PerPlatform) -> DataFrame:
    """Return one row per user, overwriting the feed's `platform_id` with the platform's warehouse id."""
    with_platform_ids = {
        platform: df.withColumn(
            "platform_id", F.lit(platform.warehouse_id).cast("bigint")
        )
        for platform, df in reviews.items()
    }
    return merging.merge_users(with_platform_ids)


def union_reviews(reviews: PerPlatform) -> DataFrame:
    """Union the cleaned reviews into the review table schema, without remapping restaurant ids."""
    return merging.merge_reviews(reviews).withColumnRenamed("review_text", "feedback")


def build_reviews(reviews: PerPlatform, mapping: DataFrame) -> DataFrame:
    return matching.remap_restaurant_ids(union_reviews(reviews), mapping)


def rating_entries(restaurants: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the platform rating rows with the `RATING_ORDER` sort columns, before ids are assigned.

    Primary listings sort first, then unmatched secondary listings. Each match then adds two rows under the primary id:
    the secondary platform's rating, and a duplicate of the primary platform's rating.
    """
    ratings = restaurants.select(*RATED_COLUMNS)
    primary, secondary = (
        ratings.where(F.col("feed") == platform.name).drop("feed")
        for platform in PLATFORMS
    )
    blocks = [
        (PRIMARY, primary),
        (SECONDARY, matching.exclude_matched(secondary, mapping)),
        (SECONDARY, _ratings_of_matches(mapping, secondary, "secondary_id")),
        (PRIMARY, _ratings_of_matches(mapping, primary, "primary_id")),
    ]
    return union_all(
        df.withColumns(
            {
                "block": F.lit(block_index),
                "platform_id": F.lit(platform.warehouse_id).cast("bigint"),
            }
        )
        for block_index, (platform, df) in enumerate(blocks)
    )


def _ratings_of_matches(
    mapping: DataFrame, listings: DataFrame, join_key: str
) -> DataFrame:
    first_ratings = listings.groupBy(F.col("restaurant_id").alias(join_key)).agg(
        F.min_by("restaurant_rating", "row_no").alias("restaurant_rating")
    )
    matched_ratings = skew_join(mapping, first_ratings, join_key)
    return matched_ratings.selectExpr(
        "secondary_id", "primary_id AS restaurant_id", "restaurant_rating"
    )


def build_platform_ratings(restaurants: DataFrame, mapping: DataFrame) -> DataFrame:
    ratings = number_rows(
        rating_entries(restaurants, mapping), RATING_ORDER, "unique_id"
    )
    return ratings.select(*schemas.PLATFORM_RATING.columns)
