"""Entity resolution: match restaurants across platforms and remap their dishes and reviews to the primary id.

Chains share names and malls share addresses, so match keys can be heavily skewed on both sides. The primary side is
therefore deduplicated to one target per key before the join, which prevents fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.functions.ids import add_prefix, strip_prefix
from feedhouse.functions.places import normalize_address
from feedhouse.functions.text import normalize_name
from feedhouse.operators.joins import (
    drop_orphans,
    flag_references,
    recode,
    skew_join,
    union_all,
    union_tagged,
)
from feedhouse.operators.profiling import total, totals_per_group
from feedhouse.operators.ranking import keep_first, top_k_per_group
from feedhouse.plans.merging import PerPlatform, restaurant_id, union_feeds
from feedhouse.platforms import (
    HO_CHI_MINH_CITY,
    HO_CHI_MINH_CITY_IN_FULL,
    PRIMARY,
    SECONDARY,
    SERVED_CITIES,
)
from feedhouse.sources.scratch import materialize

MATCH_KEY = ["kind", "match_key"]

_PRIMARY_CITY_NAMES = {HO_CHI_MINH_CITY_IN_FULL: HO_CHI_MINH_CITY}
_MAX_EXAMPLES = 5
_TOP_K_REPLACEMENTS = 10


def served_listings(restaurants: PerPlatform) -> DataFrame:
    """Return cleaned listings in served cities, with namespaced ids, warehouse city ids and normalized match keys."""
    standardized = {
        platform: (
            df.replace(_PRIMARY_CITY_NAMES, subset="city_name")
            if platform == PRIMARY
            else df
        )
        for platform, df in restaurants.items()
    }
    city = F.col("city_name")
    listings = (
        union_feeds(standardized, restaurant_id=restaurant_id)
        .where(city.isin(*SERVED_CITIES))
        .drop("district_id")
    )
    city_id = F.coalesce(
        *(F.when(city == name, id_) for name, id_ in SERVED_CITIES.items())
    ).cast("bigint")
    return listings.withColumns({"city_id": city_id, **normalized_columns()})


def normalized_columns() -> dict[str, Column]:
    return {
        "std_name": normalize_name("restaurant_name"),
        "std_address": normalize_address("address"),
    }


def match_keys(listings: DataFrame) -> DataFrame:
    """Unpivot each listing to one row per non-null key: `kind` is 'address' or 'name', `match_key` is its value."""
    keys = F.expr("stack(2, 'address', std_address, 'name', std_name)").alias(
        *MATCH_KEY
    )
    return listings.select("feed", "row_no", "restaurant_id", keys).dropna(
        subset="match_key"
    )


def match_targets(keys: DataFrame) -> DataFrame:
    """Return the first primary listing for each match key."""
    deduplicated = keep_first(
        keys.where(F.col("feed") == PRIMARY.name), MATCH_KEY, ["row_no"]
    )
    return deduplicated.select(*MATCH_KEY, F.col("restaurant_id").alias("primary_id"))


def candidate_matches(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Join secondary records to targets on the match key, yielding at most two candidates per record."""
    secondary = keys.where(F.col("feed") == SECONDARY.name).dropna(
        subset="restaurant_id"
    )
    matches = skew_join(secondary, targets, MATCH_KEY)
    return matches.selectExpr(
        "restaurant_id AS secondary_id", "primary_id", "kind AS matched_on", "row_no"
    )


def best_matches(candidates: DataFrame) -> DataFrame:
    """Select one match per secondary id, preferring address over name matches, then the lowest `row_no`."""
    return keep_first(
        candidates, ["secondary_id"], [F.col("matched_on") != "address", "row_no"]
    )


def match_entities(keys: DataFrame) -> DataFrame:
    """Build the restaurant mapping from each matched secondary id to its primary id."""
    return best_matches(candidate_matches(keys, match_targets(keys))).select(
        *schemas.RESTAURANT_MAPPING.columns
    )


def shared_match_keys(keys: DataFrame) -> DataFrame:
    """Return the match keys present on both platforms, with each platform's listing count."""
    counts = keys.groupBy(*MATCH_KEY).agg(
        F.count_if(F.col("feed") == PRIMARY.name).alias("primary_rows"),
        F.count_if(F.col("feed") == SECONDARY.name).alias("secondary_rows"),
    )
    return counts.where("primary_rows > 0 AND secondary_rows > 0")


def match_accuracy(
    mappings: Mapping[str, DataFrame], listings: DataFrame, manual_checks: DataFrame
) -> DataFrame:
    """Compute each named mapping's precision and recall on manually checked secondary restaurants in served cities.

    The ground truth is each restaurant's latest check that either names a primary listing or confirms there is none.
    """
    found_id = add_prefix(
        PRIMARY.prefix, F.when(F.col("verdict") == "found", F.col("found_id"))
    )
    conclusive = manual_checks.where(
        found_id.isNotNull() | (F.col("verdict") == "absent")
    )
    conclusive = conclusive.select(
        restaurant_id(SECONDARY).alias("restaurant_id"),
        found_id.alias("found_id"),
        "row_no",
    )
    ground_truth = drop_orphans(
        keep_first(conclusive, ["restaurant_id"], [F.desc("row_no")]),
        listings,
        "restaurant_id",
    )
    predictions = {
        name: ground_truth.join(primary_id_lookup(mapping), "restaurant_id", "left")
        for name, mapping in mappings.items()
    }
    counts = totals_per_group(
        union_tagged(predictions, "matcher"),
        ["matcher"],
        [(name,) for name in mappings],
        checked=F.count("restaurant_id"),
        on_both_platforms=F.count("found_id"),
        matched=F.count("primary_id"),
        correct=F.count_if(F.col("primary_id") == F.col("found_id")),
    )
    return counts.withColumns(
        {
            "precision": F.try_divide("correct", "matched"),
            "recall": F.try_divide("correct", "on_both_platforms"),
        }
    )


def primary_id_lookup(mapping: DataFrame) -> DataFrame:
    """Return the mapping as a lookup table keyed by `restaurant_id`."""
    return mapping.selectExpr("secondary_id AS restaurant_id", "primary_id")


def exclude_matched(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Drop the rows of secondary restaurants that have a primary match."""
    return skew_join(df, primary_id_lookup(mapping), "restaurant_id", "left_anti")


def unmatched_restaurants(restaurants: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the name, location and rating of secondary restaurants with no primary match."""
    unmatched = exclude_matched(
        restaurants.where(F.col("feed") == SECONDARY.name), mapping
    )
    return unmatched.select(
        "restaurant_id",
        "restaurant_name",
        "address",
        "city_name",
        "district_name",
        "restaurant_rating",
    )


def flag_matches(listings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the secondary listings with a duplicate flag. `listings` must include the warehouse district id."""
    secondary = listings.where(F.col("feed") == SECONDARY.name)
    match_columns = {
        "original_id": strip_prefix(SECONDARY.prefix, "restaurant_id"),
        "is_duplicate": F.col("primary_id").isNotNull(),
        "primary_equivalent": F.col("primary_id"),
    }
    flagged = skew_join(
        secondary, primary_id_lookup(mapping), "restaurant_id", "left"
    ).withColumns(match_columns)
    return flagged.select(*schemas.MATCH_FLAG.columns)


def remap_restaurant_ids(child_df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap the dishes or reviews of matched restaurants to the primary id.

    Only the secondary feed can be affected, so the much larger primary feed bypasses the join.
    """
    is_secondary = F.col("feed").eqNullSafe(SECONDARY.name)
    remapped = recode(
        child_df.where(is_secondary), "restaurant_id", primary_id_lookup(mapping)
    )
    return union_all([child_df.where(~is_secondary), remapped])


def was_remapped() -> Column:
    """Return whether a dish or review came from the secondary feed but now references a primary restaurant."""
    is_remapped = (F.col("feed") == SECONDARY.name) & F.col("restaurant_id").startswith(
        PRIMARY.prefix
    )
    return F.coalesce(is_remapped, F.lit(False))


def secondary_references(child_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that reference each secondary restaurant id, per child table."""
    ids = union_tagged(
        {name: df.select("restaurant_id") for name, df in child_tables.items()},
        "child_table",
    )
    secondary = ids.where(F.col("restaurant_id").startswith(SECONDARY.prefix))
    return secondary.groupBy(
        "child_table", F.col("restaurant_id").alias("secondary_id")
    ).agg(F.count("*").alias("rows_affected"))


def remap_counts(
    child_tables: Mapping[str, DataFrame], mapping: DataFrame
) -> DataFrame:
    """Count the rows affected by each mapping entry, per child table. Unused entries are omitted."""
    replacements = secondary_references(child_tables).join(mapping, "secondary_id")
    return replacements.select(
        "child_table", "secondary_id", "primary_id", "rows_affected"
    )


def remap_report(
    child_tables: Mapping[str, DataFrame], mapping: DataFrame
) -> DataFrame:
    """Report each child table's remap totals (rank 0) and its top ten replacements by rows affected."""
    replacements = remap_counts(child_tables, mapping).withColumn(
        "ids_replaced", F.lit(1).cast("bigint")
    )
    totals = totals_per_group(
        replacements,
        ["child_table"],
        [(name,) for name in child_tables],
        ids_replaced=total("ids_replaced"),
        rows_affected=total("rows_affected"),
    )
    top_replacements = top_k_per_group(
        replacements,
        ["child_table"],
        [F.desc("rows_affected"), "secondary_id"],
        _TOP_K_REPLACEMENTS,
    )
    report = union_all([totals.withColumn("rank", F.lit(0)), top_replacements])
    return report.select(
        "child_table",
        "rank",
        "secondary_id",
        "primary_id",
        "ids_replaced",
        "rows_affected",
    )


def verify_remap(
    child_tables: Mapping[str, DataFrame], mapping: DataFrame
) -> DataFrame:
    """Count each child table's secondary ids and those that should have been remapped, with examples."""
    ids = materialize(
        flag_references(
            secondary_references(child_tables), mapping, "secondary_id", "is_leftover"
        )
    )
    examples = top_k_per_group(
        ids.where("is_leftover"), ["child_table"], ["secondary_id"], _MAX_EXAMPLES
    )
    return totals_per_group(
        union_all([ids, examples.selectExpr("child_table", "secondary_id AS example")]),
        ["child_table"],
        [(name,) for name in child_tables],
        secondary_ids=F.count("secondary_id"),
        leftover_ids=F.count_if("is_leftover"),
        examples=F.array_join(F.sort_array(F.collect_list("example")), ","),
    )
