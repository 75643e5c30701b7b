"""Build one master record per restaurant from its listings on both platforms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import strip
from feedhouse.plans import constraints, matching, warehouse
from feedhouse.plans.linkage import has_usable_position
from feedhouse.platforms import PRIMARY


def consolidate_restaurants(
    listings: DataFrame, mapping: DataFrame, categories: DataFrame, districts: DataFrame
) -> DataFrame:
    """Merge served listings into master records, keyed by their matched primary id or their own id if unmatched.

    Survivorship rules: listings are ranked primary platform first, then by `row_no`. City and district come from the
    top-ranked listing. Other fields take the first valid value, or null: a non-blank name or address, in-range
    coordinates other than (0, 0), a non-null rating. The food type is the first known one in the category feed, or
    the default. `listing_ids` holds the sorted ids that were merged. Listings without an id are dropped.
    """
    with_listing_id = listings.dropna(subset="restaurant_id").withColumn(
        "listing_id", F.col("restaurant_id")
    )
    remapped = matching.remap_restaurant_ids(with_listing_id, mapping)
    sort_key = F.struct((F.col("feed") != PRIMARY.name).alias("is_secondary"), "row_no")

    def pick_first_valid(value: Column | str, is_valid: Column) -> Column:
        return F.min_by(value, F.when(is_valid, sort_key))

    merged = remapped.groupBy("restaurant_id").agg(
        *(
            pick_first_valid(name, strip(F.col(name)) != "").alias(name)
            for name in ("restaurant_name", "address")
        ),
        pick_first_valid(
            F.struct("latitude", "longitude"), has_usable_position()
        ).alias("position"),
        pick_first_valid("restaurant_rating", F.isnotnull("restaurant_rating")).alias(
            "restaurant_rating"
        ),
        F.min_by(F.struct("city_id", "district_name"), sort_key).alias("leading"),
        F.sort_array(F.collect_set("listing_id")).alias("listing_ids"),
    )
    # Join one-to-one after aggregating to avoid a many-to-many join between listings and category records.
    enriched = merged.select("*", "leading.*").join(
        warehouse.first_known_food_types(categories), "restaurant_id", "left"
    )
    enriched = constraints.fill_default_food_type(
        enriched.fillna({"food_type_id": warehouse.NO_FOOD_TYPE})
    )
    return warehouse.with_district_ids(enriched, districts).select(
        *(
            "restaurant_id",
            "restaurant_name",
            "address",
            "position.latitude",
            "position.longitude",
        ),
        *("restaurant_rating", "city_id", "district_id", "food_type_id", "listing_ids"),
    )
