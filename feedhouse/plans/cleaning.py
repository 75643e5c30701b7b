"""Per-platform cleaning of raw feeds: standardize place names, cast numeric columns and normalize dates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.concurrency import run_concurrently
from feedhouse.functions.dates import normalize_date, resolve_relative_date
from feedhouse.functions.ids import add_prefix
from feedhouse.functions.numbers import to_number, to_whole_number
from feedhouse.functions.places import expand_district_title
from feedhouse.functions.text import empty_to_null, normalize_name, strip
from feedhouse.operators.filtering import is_complete
from feedhouse.operators.joins import recode, skew_join
from feedhouse.operators.numbering import (
    extend_dimension,
    ids_by_first_seen,
    ids_by_frequency,
)
from feedhouse.platforms import PRIMARY, SERVED_CITIES, UNKNOWN, Platform

# Fallback city (Vietnamese for "other") for primary listings with an unknown district.
OTHER_CITY = "Khác"

# Maps the secondary platform's menu column names to their primary equivalents.
_SECONDARY_DISH_NAMES = {
    "dish_name": "item_name",
    "dish_type_id": "category_id",
    "dish_type_name": "category_name",
}


def standardize_primary_restaurants(
    raw_df: DataFrame, known_districts: DataFrame, place_rules: DataFrame
) -> DataFrame:
    """Drop incomplete primary listings, correct district names, look up their cities and cast numeric columns."""
    complete = raw_df.where(is_complete(schemas.PRIMARY_RESTAURANTS.columns))
    listings = complete.drop("city_id").withColumnRenamed(
        "district_mapped", "district_name"
    )
    corrected = recode(
        listings, "district_name", _select_rules(place_rules, "district_fix")
    ).dropna(subset="district_name")
    return _cast_numeric_columns(
        corrected.join(known_districts, "district_name", "left").fillna(
            {"city_name": OTHER_CITY}
        )
    )


def assign_primary_place_ids(standardized: DataFrame) -> DataFrame:
    """Assign city ids to primary listings in order of first appearance and select the cleaned schema."""
    cities = ids_by_first_seen(standardized, "city_name", "row_no", "city_id")
    return skew_join(standardized, cities, "city_name", "left").select(
        *schemas.CLEANED_TABLES[schemas.PRIMARY_RESTAURANTS].columns
    )


def standardize_secondary_restaurants(
    raw_df: DataFrame, place_rules: DataFrame
) -> DataFrame:
    """Drop foreign secondary listings, standardize free-text city and district names and cast numeric columns."""
    foreign_cities = _select_rules(place_rules, "foreign_city").select(
        F.col("raw_value").alias("city")
    )
    listings = raw_df.join(foreign_cities, "city", "left_anti").withColumns(
        {"city_name": strip("city"), "district_name": normalize_name("district_raw")}
    )
    listings = recode(listings, "city_name", _select_rules(place_rules, "city_alias"))
    expanded_district = expand_district_title("district_name", city="city_name")
    listings = recode(
        listings,
        "district_name",
        _select_rules(place_rules, "district_alias"),
        otherwise=expanded_district,
    )
    place_columns = {
        "city_name": F.when(F.isnull("city"), UNKNOWN).otherwise(
            empty_to_null("city_name")
        ),
        "district_name": F.when(F.isnull("district_raw"), UNKNOWN).otherwise(
            empty_to_null("district_name")
        ),
    }
    return _cast_numeric_columns(
        listings.withColumns(place_columns).drop("city", "district_raw")
    )


def secondary_cities(listings: DataFrame) -> DataFrame:
    """Build the secondary city dimension. Served cities keep their fixed ids; the rest are numbered by frequency."""
    return ids_by_frequency(
        listings,
        "city_name",
        "city_id",
        "listings",
        reserved=SERVED_CITIES,
        filler=UNKNOWN,
    )


def secondary_districts(listings: DataFrame, known_districts: DataFrame) -> DataFrame:
    """Extend the district dimension with the lowercased names found only on the secondary platform."""
    names = listings.select(F.lower("district_name").alias("district_name"))
    return extend_dimension(
        names, "district_name", known_districts, "district_id", "listings"
    )


def assign_secondary_place_ids(
    standardized: DataFrame, known_districts: DataFrame
) -> DataFrame:
    """Assign city and district ids (0 for null names) to secondary listings and select the cleaned schema."""
    cities, districts = run_concurrently(
        standardized.sparkSession,
        lambda: secondary_cities(standardized).select("city_name", "city_id"),
        lambda: secondary_districts(standardized, known_districts).selectExpr(
            "district_name AS lower_name", "district_id"
        ),
    )
    listings = skew_join(
        standardized.withColumn("lower_name", F.lower("district_name")),
        cities,
        "city_name",
        "left",
    )
    with_ids = skew_join(listings, districts, "lower_name", "left").fillna(
        0, ["city_id", "district_id"]
    )
    return with_ids.select(
        *schemas.CLEANED_TABLES[schemas.SECONDARY_RESTAURANTS].columns
    )


def conform_dishes(raw_df: DataFrame) -> DataFrame:
    """Rename either platform's raw menu columns to match the primary schema."""
    return raw_df.withColumnsRenamed(_SECONDARY_DISH_NAMES)


def clean_dishes(raw_df: DataFrame, platform: Platform) -> DataFrame:
    """Conform menus to the common schema and cast prices, preserving all rows and ids."""
    cleaned_columns = {
        "price": to_number("price"),
        "platform_id": F.lit(platform.feed_code),
    }
    return (
        conform_dishes(raw_df)
        .withColumns(cleaned_columns)
        .select(*schemas.CLEANED_TABLES[platform.dishes].columns)
    )


def clean_reviews(raw_df: DataFrame, platform: Platform, as_of: datetime) -> DataFrame:
    """Prefix user ids, cast ratings and format review times as day/month/year, preserving all rows."""
    cleaned_columns = {
        "user_id": add_prefix(platform.user_prefix, "user_id"),
        "rating": to_number("rating"),
        "review_time": clean_review_time(platform, as_of),
    }
    return raw_df.withColumns(cleaned_columns).select(
        *schemas.CLEANED_TABLES[platform.reviews].columns
    )


def clean_review_time(platform: Platform, as_of: datetime) -> Column:
    """Normalize `review_time`, resolving relative times like "3 days ago" (primary platform only) against `as_of`."""
    return (
        resolve_relative_date("review_time", as_of)
        if platform == PRIMARY
        else normalize_date("review_time")
    )


def _select_rules(place_rules: DataFrame, rule_kind: str) -> DataFrame:
    return place_rules.where(F.col("rule_kind") == rule_kind).select(
        "raw_value", "new_value"
    )


def _cast_numeric_columns(listings: DataFrame) -> DataFrame:
    numeric_columns = {
        name: to_number(name) for name in ("latitude", "longitude", "restaurant_rating")
    }
    review_count = F.coalesce(to_whole_number("review_count"), F.lit(0))
    return listings.withColumns({**numeric_columns, "review_count": review_count})
