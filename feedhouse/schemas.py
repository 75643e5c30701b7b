"""Schemas for every stored table, from the raw feeds to the published warehouse.

Raw feed values are stored as strings so that ids are never coerced to floats. `row_no` is a record's position in
its feed and is the sole criterion for deciding which record comes first.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, key, and the tie-breaker columns for duplicate keys."""

    name: str
    ddl: str
    key: str | None = None
    order: tuple[str, ...] = ()

    @classmethod
    def of(cls, name: str, dtypes: Iterable[tuple[str, str]]) -> Table:
        """Create a table definition from a DataFrame's `dtypes`."""
        return cls(
            name, ", ".join(f"{column} {data_type}" for column, data_type in dtypes)
        )

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast a DataFrame to this schema. The DataFrame must have at least these columns."""
        return [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.types.items()
        ]

    def require_columns(self, actual_columns: Collection[str], location: str) -> None:
        missing_columns = [
            column for column in self.columns if column not in actual_columns
        ]
        if missing_columns:
            raise ValueError(
                f"Table '{self.name}' at {location} lacks the columns {', '.join(missing_columns)}."
            )


@dataclass(frozen=True)
class ForeignKey:
    """A reference from `child` to `parent` through a column with the same name as the parent's key."""

    child: Table
    parent: Table


def _raw_feed_table(name: str, string_columns: str, key: str) -> Table:
    fields = ", ".join(f"{column} string" for column in string_columns.split())
    return Table(name, f"row_no bigint, {fields}", key, ("row_no",))


def with_fetch_time(feed: Table) -> Table:
    """Extend a raw feed's schema with the `fetched_at` crawl timestamp, for jobs that need it."""
    return replace(feed, ddl=f"{feed.ddl}, fetched_at timestamp_ntz")


# Raw feeds and rule tables

_RAW_LISTING = "restaurant_id restaurant_name latitude longitude address restaurant_rating review_count"
_RAW_REVIEW = "rating_id restaurant_id user_id user_name platform_id rating review_text review_time"
_RAW_LABEL = "feedback_id rating_id category re_rating"

PRIMARY_RESTAURANTS = _raw_feed_table(
    "primary_restaurants",
    f"{_RAW_LISTING} district_mapped city_id platform_id",
    "restaurant_id",
)
PRIMARY_CATEGORIES = _raw_feed_table(
    "primary_categories",
    "restaurant_id merchant_category_id merchant_category_name",
    "restaurant_id",
)
PRIMARY_DISHES = _raw_feed_table(
    "primary_dishes",
    "dish_id item_name restaurant_id category_id category_name price",
    "dish_id",
)
PRIMARY_REVIEWS = _raw_feed_table("primary_reviews", _RAW_REVIEW, "rating_id")
PRIMARY_LABELS = _raw_feed_table("primary_labels", _RAW_LABEL, "feedback_id")
SECONDARY_RESTAURANTS = _raw_feed_table(
    "secondary_restaurants",
    f"{_RAW_LISTING} city district_raw platform_id",
    "restaurant_id",
)
SECONDARY_DISHES = _raw_feed_table(
    "secondary_dishes",
    "dish_id dish_name restaurant_id dish_type_id dish_type_name price description",
    "dish_id",
)
SECONDARY_REVIEWS = _raw_feed_table("secondary_reviews", _RAW_REVIEW, "rating_id")
SECONDARY_LABELS = _raw_feed_table("secondary_labels", _RAW_LABEL, "feedback_id")

# These columns are dropped during cleaning, so they are optional in input CSV files.
UNUSED_RAW_COLUMNS = {
    PRIMARY_RESTAURANTS.name: "city_id",
    SECONDARY_DISHES.name: "description",
}

RAW_FEEDS = (
    PRIMARY_RESTAURANTS,
    PRIMARY_CATEGORIES,
    PRIMARY_DISHES,
    PRIMARY_REVIEWS,
    PRIMARY_LABELS,
    SECONDARY_RESTAURANTS,
    SECONDARY_DISHES,
    SECONDARY_REVIEWS,
    SECONDARY_LABELS,
)

# Results of manually looking up secondary listings on the primary platform.
LISTING_CHECKS = _raw_feed_table(
    "listing_checks", "restaurant_id verdict found_id", "restaurant_id"
)

KNOWN_DISTRICTS = Table(
    "known_districts", "district_name string, district_id bigint, city_name string"
)
PLACE_RULES = Table(
    "place_rules", "rule_kind string, raw_value string, new_value string"
)

INPUT_TABLES = (*RAW_FEEDS, KNOWN_DISTRICTS, PLACE_RULES)

# Cleaned feeds, keyed by raw feed

_LISTING_DDL = (
    "restaurant_id string, restaurant_name string, latitude double, longitude double, address string, "
    "restaurant_rating double, review_count bigint"
)
_DISH_DDL = "dish_id string, item_name string, restaurant_id string, category_id string, category_name string, price double"
_CLEAN_LISTING_DDL = (
    f"row_no bigint, {_LISTING_DDL}, platform_id string, "
    "district_name string, district_id bigint, city_name string, city_id bigint"
)
_CLEAN_REVIEW_DDL = (
    "row_no bigint, rating_id string, restaurant_id string, user_id string, user_name string, platform_id string, "
    "rating double, review_text string, review_time string"
)

CLEANED_TABLES = {
    PRIMARY_RESTAURANTS: replace(PRIMARY_RESTAURANTS, ddl=_CLEAN_LISTING_DDL),
    PRIMARY_DISHES: replace(PRIMARY_DISHES, ddl=f"row_no bigint, {_DISH_DDL}"),
    PRIMARY_REVIEWS: replace(PRIMARY_REVIEWS, ddl=_CLEAN_REVIEW_DDL),
    SECONDARY_RESTAURANTS: replace(SECONDARY_RESTAURANTS, ddl=_CLEAN_LISTING_DDL),
    SECONDARY_DISHES: replace(
        SECONDARY_DISHES, ddl=f"row_no bigint, {_DISH_DDL}, platform_id string"
    ),
    SECONDARY_REVIEWS: replace(SECONDARY_REVIEWS, ddl=_CLEAN_REVIEW_DDL),
}

# Union of both platforms, without entity matching

_LINEAGE_DDL = "feed string, row_no bigint"
_RATING_DDL = "rating_id string, restaurant_id string, user_id string, rating double"

MERGED_PLATFORM = Table(
    "platform", "platform_id string, platform_name string", "platform_id"
)
MERGED_RESTAURANTS = Table(
    "restaurants",
    f"{_LINEAGE_DDL}, {_LISTING_DDL}, city_id bigint, district_id bigint",
    "restaurant_id",
)
MERGED_RATINGS = Table(
    "platform_ratings",
    f"{_LINEAGE_DDL}, unique_id string, restaurant_id string, platform_id string, restaurant_rating double",
    "unique_id",
)
MERGED_DISHES = Table("dishes", f"{_LINEAGE_DDL}, {_DISH_DDL}", "dish_id")
MERGED_REVIEWS = Table(
    "reviews",
    f"{_LINEAGE_DDL}, {_RATING_DDL}, review_text string, review_time string",
    "rating_id",
)
MERGED_USERS = Table(
    "users",
    "user_id string, user_name string, platform_id string, row_no bigint",
    "user_id",
)

# Initial warehouse tables

CITY = Table("city", "city_id bigint, city_name string", "city_id")
PLATFORM = Table("platform", "platform_id bigint, platform_name string", "platform_id")
DISTRICT = Table("district", "district_id bigint, district_name string", "district_id")
FOOD_TYPE = Table(
    "food_type",
    "first_row_no bigint, food_type_id bigint, food_type_name string",
    "food_type_id",
    ("first_row_no",),
)
RESTAURANT = Table(
    "restaurant",
    f"{_LINEAGE_DDL}, category_row_no bigint, {_LISTING_DDL}, city_id bigint, district_id bigint, food_type_id bigint",
    "restaurant_id",
    ("row_no", "category_row_no"),
)
DISH = Table("dish", f"{_LINEAGE_DDL}, {_DISH_DDL}", "dish_id", ("row_no",))
USER = Table(
    "user",
    "user_id string, user_name string, platform_id bigint, row_no bigint",
    "user_id",
    ("row_no",),
)
REVIEW = Table(
    "review",
    f"{_LINEAGE_DDL}, {_RATING_DDL}, feedback string, review_time string",
    "rating_id",
    ("row_no",),
)
PLATFORM_RATING = Table(
    "platform_rating",
    "unique_id bigint, restaurant_id string, platform_id bigint, restaurant_rating double",
    "unique_id",
)
RESTAURANT_MAPPING = Table(
    "restaurant_mapping",
    "secondary_id string, primary_id string, matched_on string",
    "secondary_id",
)
MATCH_FLAG = Table(
    "match_flag",
    f"{_CLEAN_LISTING_DDL}, original_id string, std_name string, std_address string, "
    "is_duplicate boolean, primary_equivalent string",
    "row_no",
)

INITIAL_TABLES = (
    CITY,
    PLATFORM,
    DISTRICT,
    FOOD_TYPE,
    RESTAURANT,
    DISH,
    USER,
    REVIEW,
    PLATFORM_RATING,
    RESTAURANT_MAPPING,
    MATCH_FLAG,
)

# Published warehouse tables

_LABEL_DDL = (
    "feedback_label_id bigint, label string, rating_label double, rating_id string"
)

FINAL_FOOD_TYPE = Table(
    "food_type", "food_type_id bigint, food_type_name string", "food_type_id"
)
FINAL_RESTAURANT = Table(
    "restaurant",
    f"{_LISTING_DDL}, city_id bigint, district_id bigint, food_type_id bigint, {_LINEAGE_DDL}",
    "restaurant_id",
)
FINAL_DISH = Table("dish", f"{_DISH_DDL}, {_LINEAGE_DDL}", "dish_id")
FINAL_REVIEW = Table(
    "review",
    f"{_RATING_DDL}, feedback string, review_time string, review_date date, {_LINEAGE_DDL}",
    "rating_id",
)
FEEDBACK_LABEL = Table("feedback_label", f"{_LINEAGE_DDL}, {_LABEL_DDL}")
REJECTED_FEEDBACK_LABEL = replace(FEEDBACK_LABEL, name="rejected_feedback_label")

LABEL_TABLES = (FEEDBACK_LABEL, REJECTED_FEEDBACK_LABEL)
PUBLISHED_TABLES = (
    CITY,
    PLATFORM,
    DISTRICT,
    FINAL_FOOD_TYPE,
    FINAL_RESTAURANT,
    FINAL_DISH,
    USER,
    FINAL_REVIEW,
    PLATFORM_RATING,
    RESTAURANT_MAPPING,
    MATCH_FLAG,
    *LABEL_TABLES,
)

FOREIGN_KEYS = (
    ForeignKey(FINAL_RESTAURANT, CITY),
    ForeignKey(FINAL_RESTAURANT, DISTRICT),
    ForeignKey(FINAL_RESTAURANT, FINAL_FOOD_TYPE),
    ForeignKey(FINAL_DISH, FINAL_RESTAURANT),
    ForeignKey(USER, PLATFORM),
    ForeignKey(FINAL_REVIEW, FINAL_RESTAURANT),
    ForeignKey(FINAL_REVIEW, USER),
    ForeignKey(PLATFORM_RATING, FINAL_RESTAURANT),
    ForeignKey(PLATFORM_RATING, PLATFORM),
    ForeignKey(FEEDBACK_LABEL, FINAL_REVIEW),
)

# Export schemas for loading into a database, keyed by published table. The first column is the primary key.


def _define_export_table(name: str, ddl: str) -> Table:
    return Table(name, ddl, ddl.split()[0])


EXPORT_TABLES = {
    CITY: _define_export_table("City", CITY.ddl),
    DISTRICT: _define_export_table("District", DISTRICT.ddl),
    PLATFORM: _define_export_table("Platform", PLATFORM.ddl),
    FINAL_FOOD_TYPE: _define_export_table("Food_type", FINAL_FOOD_TYPE.ddl),
    FINAL_RESTAURANT: _define_export_table(
        "Restaurant",
        f"{_LISTING_DDL}, city_id bigint, district_id bigint, food_type_id bigint",
    ),
    FINAL_DISH: _define_export_table("Dish", _DISH_DDL),
    USER: _define_export_table(
        "User", "user_id string, user_name string, platform_id bigint"
    ),
    FINAL_REVIEW: _define_export_table(
        "Review", f"{_RATING_DDL}, feedback string, review_time string"
    ),
    PLATFORM_RATING: _define_export_table(
        "Temp", PLATFORM_RATING.ddl.replace("unique_id", "UniqueID")
    ),
    FEEDBACK_LABEL: _define_export_table("Feedback_label", _LABEL_DDL),
}
