"""Warehouse tables as views over the raw feeds, for queries that do not need a persisted warehouse."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame

from feedhouse import schemas
from feedhouse.concurrency import run_concurrently
from feedhouse.operators.filtering import drop_incomplete
from feedhouse.operators.joins import drop_orphans
from feedhouse.plans import cleaning, constraints, matching, merging, warehouse
from feedhouse.plans.merging import PerPlatform
from feedhouse.platforms import PLATFORMS, PRIMARY, SECONDARY
from feedhouse.schemas import Table
from feedhouse.sources.folders import TableSource
from feedhouse.sources.rules import read_rules
from feedhouse.sources.scratch import materialize


class WarehouseViews:
    """Composes the plans into views. Each view is built on first access, from only the feeds it depends on.

    With `store_listings`, the listing feeds are cleaned once and materialized, for plans that reuse them.
    """

    def __init__(
        self,
        raw: TableSource,
        as_of: datetime,
        rules: TableSource | None = None,
        store_listings: bool = False,
    ):
        self.raw = raw
        self.rules = rules or raw
        self.as_of = as_of
        self.store_listings = store_listings

    # Cleaned feeds

    @cached_property
    def known_districts(self) -> DataFrame:
        return read_rules(self.rules, schemas.KNOWN_DISTRICTS)

    @cached_property
    def place_rules(self) -> DataFrame:
        return read_rules(self.rules, schemas.PLACE_RULES)

    @cached_property
    def categories(self) -> DataFrame:
        return self.raw.read(schemas.PRIMARY_CATEGORIES)

    @cached_property
    def raw_listings(self) -> PerPlatform:
        return {platform: self.raw.read(platform.restaurants) for platform in PLATFORMS}

    @cached_property
    def placed_primary(self) -> DataFrame:
        listings = self.raw.read(PRIMARY.restaurants)
        return cleaning.standardize_primary_restaurants(
            listings, self.known_districts, self.place_rules
        )

    @cached_property
    def placed_secondary(self) -> DataFrame:
        return cleaning.standardize_secondary_restaurants(
            self.raw.read(SECONDARY.restaurants), self.place_rules
        )

    @cached_property
    def placed(self) -> PerPlatform:
        """Cleaned listings without the cleaning stage's place ids, which take extra passes and are rarely needed."""
        return {PRIMARY: self.placed_primary, SECONDARY: self.placed_secondary}

    def cleaned(self, feed: Table) -> DataFrame:
        """Return the cleaned version of one of the six restaurant, dish and review feeds."""
        if feed == PRIMARY.restaurants:
            return cleaning.assign_primary_place_ids(self.placed_primary)
        if feed == SECONDARY.restaurants:
            return cleaning.assign_secondary_place_ids(
                self.placed_secondary, self.known_districts
            )
        platform = PRIMARY if feed in (PRIMARY.dishes, PRIMARY.reviews) else SECONDARY
        if feed == platform.dishes:
            return cleaning.clean_dishes(self.raw.read(feed), platform)
        return cleaning.clean_reviews(self.raw.read(feed), platform, self.as_of)

    @cached_property
    def clean_restaurants(self) -> PerPlatform:
        cleaning_tasks = (
            partial(self.cleaned, platform.restaurants) for platform in PLATFORMS
        )
        return dict(zip(PLATFORMS, run_concurrently(self.raw.spark, *cleaning_tasks)))

    @cached_property
    def clean_dishes(self) -> PerPlatform:
        return {platform: self.cleaned(platform.dishes) for platform in PLATFORMS}

    @cached_property
    def clean_reviews(self) -> PerPlatform:
        return {platform: self.cleaned(platform.reviews) for platform in PLATFORMS}

    # Entity matching

    @cached_property
    def listings(self) -> DataFrame:
        served = matching.served_listings(self.placed)
        normalized_cols = matching.normalized_columns()
        # Address normalization is the most expensive step and only matching needs it, so it is not materialized.
        return (
            materialize(served.drop(*normalized_cols)).withColumns(normalized_cols)
            if self.store_listings
            else served
        )

    @cached_property
    def match_keys(self) -> DataFrame:
        return matching.match_keys(self.listings)

    @cached_property
    def mapping(self) -> DataFrame:
        """The restaurant id mapping, materialized because most plans reuse it and its size drives the join strategy."""
        return materialize(matching.match_entities(self.match_keys))

    # Initial warehouse tables

    @cached_property
    def districts(self) -> DataFrame:
        return warehouse.build_districts(self.listings)

    @cached_property
    def initial_dishes(self) -> DataFrame:
        return warehouse.build_dishes(self.clean_dishes, self.mapping)

    @cached_property
    def initial_users(self) -> DataFrame:
        return warehouse.build_users(self.clean_reviews)

    @cached_property
    def stacked_reviews(self) -> DataFrame:
        """The initial review table before restaurant ids are remapped, for plans that do not use those ids."""
        return warehouse.union_reviews(self.clean_reviews)

    @cached_property
    def initial_reviews(self) -> DataFrame:
        return matching.remap_restaurant_ids(self.stacked_reviews, self.mapping)

    @cached_property
    def initial_platform_ratings(self) -> DataFrame:
        ratings = warehouse.with_categories(self.listings, self.categories).select(
            *warehouse.RATED_COLUMNS
        )
        materialized_inputs = run_concurrently(
            self.raw.spark, lambda: materialize(ratings), lambda: self.mapping
        )
        return warehouse.build_platform_ratings(*materialized_inputs)

    @cached_property
    def match_flags(self) -> DataFrame:
        return matching.flag_matches(
            warehouse.with_district_ids(self.listings, self.districts), self.mapping
        )

    @cached_property
    def initial_tables(self) -> dict[Table, DataFrame]:
        return {
            schemas.CITY: warehouse.build_cities(self.raw.spark),
            schemas.PLATFORM: warehouse.build_platforms(self.raw.spark),
            schemas.DISTRICT: self.districts,
            schemas.FOOD_TYPE: warehouse.build_food_types(self.categories),
            schemas.RESTAURANT: warehouse.build_restaurants(
                self.listings, self.categories, self.districts
            ),
            schemas.DISH: self.initial_dishes,
            schemas.USER: self.initial_users,
            schemas.REVIEW: self.initial_reviews,
            schemas.PLATFORM_RATING: self.initial_platform_ratings,
            schemas.RESTAURANT_MAPPING: self.mapping,
            schemas.MATCH_FLAG: self.match_flags,
        }

    # Published warehouse tables

    @cached_property
    def food_types(self) -> DataFrame:
        return constraints.final_food_types(warehouse.build_food_types(self.categories))

    @cached_property
    def published_listings(self) -> DataFrame:
        """The published restaurants with city and district names, before district and food type ids are added."""
        return constraints.publishable_listings(self.listings)

    @cached_property
    def typed_listings(self) -> DataFrame:
        """`published_listings` with their final food type id."""
        categorized = warehouse.with_categories(
            self.published_listings, warehouse.first_categories(self.categories)
        )
        return constraints.fill_default_food_type(categorized)

    @cached_property
    def restaurants(self) -> DataFrame:
        with_districts = warehouse.with_district_ids(
            self.typed_listings, self.districts
        )
        return with_districts.select(*schemas.FINAL_RESTAURANT.columns)

    @cached_property
    def unique_dishes(self) -> DataFrame:
        """Complete dishes, deduplicated by normalized id. Some may not reference a published restaurant."""
        return constraints.enforce(
            constraints.strip_float_suffix(self.initial_dishes), schemas.DISH
        )

    @cached_property
    def dishes(self) -> DataFrame:
        valid_dishes = drop_orphans(
            self.unique_dishes, self.published_listings, "restaurant_id"
        )
        return valid_dishes.select(*schemas.FINAL_DISH.columns)

    @cached_property
    def users(self) -> DataFrame:
        return self.initial_users.dropna()

    @cached_property
    def complete_reviews(self) -> DataFrame:
        """Complete review records before deduplication. They have the same set of ids as the published reviews."""
        return drop_incomplete(self.stacked_reviews, schemas.REVIEW.columns)

    @cached_property
    def unique_reviews(self) -> DataFrame:
        """The published reviews before restaurant ids are remapped."""
        return constraints.enforce(self.stacked_reviews, schemas.REVIEW)

    @cached_property
    def reviews(self) -> DataFrame:
        return constraints.final_reviews(self.initial_reviews)

    @cached_property
    def merged_labels(self) -> DataFrame:
        return merging.merge_labels(
            {platform: self.raw.read(platform.labels) for platform in PLATFORMS}
        )

    @cached_property
    def labels(self) -> DataFrame:
        return drop_orphans(self.merged_labels, self.complete_reviews, "rating_id")

    @cached_property
    def linked_tables(self) -> dict[Table, DataFrame]:
        """Primary and foreign keys of the published tables. Those used in several relationships are materialized."""
        restaurant_keys = self.restaurants.select(
            "restaurant_id", "city_id", "district_id", "food_type_id"
        )
        review_keys = self.reviews.select("rating_id", "restaurant_id", "user_id")
        restaurants, reviews, users, ratings = run_concurrently(
            self.raw.spark,
            lambda: materialize(restaurant_keys),
            lambda: materialize(review_keys),
            lambda: materialize(self.users.select("user_id", "platform_id")),
            lambda: self.initial_platform_ratings,
        )
        return {
            schemas.CITY: warehouse.build_cities(self.raw.spark),
            schemas.PLATFORM: warehouse.build_platforms(self.raw.spark),
            schemas.DISTRICT: self.districts.dropna(),
            schemas.FINAL_FOOD_TYPE: self.food_types,
            schemas.FINAL_RESTAURANT: restaurants,
            schemas.FINAL_DISH: drop_orphans(
                self.unique_dishes, restaurants, "restaurant_id"
            ),
            schemas.USER: users,
            schemas.FINAL_REVIEW: reviews,
            schemas.PLATFORM_RATING: ratings.dropna(),
            schemas.FEEDBACK_LABEL: drop_orphans(
                self.merged_labels, reviews, "rating_id"
            ),
        }
