"""Enforce not-null, unique key and foreign key constraints on warehouse tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.functions.dates import day_first_date
from feedhouse.functions.ids import drop_float_suffix, has_float_suffix
from feedhouse.operators import profiling
from feedhouse.operators.filtering import drop_incomplete, is_complete
from feedhouse.operators.joins import (
    flag_references,
    force_shuffle_join,
    repair_foreign_key,
    union_all,
    union_tagged,
)
from feedhouse.operators.numbering import number_rows
from feedhouse.operators.profiling import total
from feedhouse.operators.ranking import keep_first
from feedhouse.operators.repeats import MAX_LISTED_KEYS, Thinned, drop_repeats, key_code
from feedhouse.operators.sieve import repeated_keys, sift, unknown_keys
from feedhouse.plans.warehouse import NO_FOOD_TYPE
from feedhouse.platforms import PRIMARY, UNKNOWN
from feedhouse.schemas import Table
from feedhouse.sources.literal import create_literal_table
from feedhouse.sources.scratch import materialize

DEFAULT_FOOD_TYPE = 1

_DISH_ID_COLUMNS = ("dish_id", "category_id")
# Large tables whose duplicate keys are listed individually in the profile. Their rows are ordered by `row_no`.
_LISTED_TABLES = (schemas.DISH, schemas.REVIEW)


def enforce(df: DataFrame, table: Table, is_unique: bool = False) -> DataFrame:
    """Drop incomplete rows, then deduplicate by key, so the first complete record for each key is kept."""
    complete = drop_incomplete(df, _required_columns(table))
    return (
        complete
        if is_unique
        else keep_first(complete, [table.key], table.order or table.columns)
    )


def enforce_stored_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Apply `enforce` to a table that is cheap to rescan. For rows with a unique key, only the key is shuffled."""
    possible_duplicates, unique_rows = sift(df, repeated_keys(df, table.key))
    return union_all(
        [
            enforce(unique_rows, table, is_unique=True),
            enforce(possible_duplicates, table),
        ]
    )


def can_enforce_with_profile(table: Table, num_duplicate_keys: int) -> bool:
    """Return whether `enforce_with_profile` supports this table and number of duplicate keys."""
    return table in _LISTED_TABLES and num_duplicate_keys <= MAX_LISTED_KEYS


def enforce_with_profile(df: DataFrame, table: Table, profile: DataFrame) -> Thinned:
    """Apply `enforce` in one scan without shuffling rows. The result is valid only if verified exact after writing."""
    duplicate_keys = profile.where(F.col("table_name") == table.name).dropna(
        subset="first"
    )
    return drop_repeats(
        enforce(df, table, is_unique=True),
        _profile_key(table),
        "row_no",
        duplicate_keys,
    )


def _profile_key(table: Table) -> Column:
    """Serialize the key as a non-null string, reserving null for keys excluded from the count."""
    return F.struct(profiling.key_text(table)).cast("string")


def _required_columns(table: Table) -> list[str]:
    # Keep food types with a null name because restaurants reference them.
    return [] if table == schemas.FOOD_TYPE else table.columns


def profile_constraints(
    tables: Mapping[Table, DataFrame], unique_tables: Collection[Table] = ()
) -> DataFrame:
    """Count `rows` per table and set of `null_columns`, plus `repeated_keys` and `repeats` among complete rows.

    This single pass feeds `dropped_row_counts`, `null_counts` and `enforce_with_profile`. It shuffles only keys and
    row numbers, and skips even those for `unique_tables`. Each duplicate dish or review key gets a separate output
    row with its `code` and its `first` row number.
    """

    def select_profile_columns(table: Table, df: DataFrame) -> DataFrame:
        required = _required_columns(table)
        null_checks_sql = (
            ", ".join(
                f"if(`{column}` IS NULL, '{column}', NULL)" for column in required
            )
            or "NULL"
        )
        return df.select(
            F.expr(f"concat_ws(',', {null_checks_sql})").alias("null_columns"),
            F.when(
                F.lit(table not in unique_tables) & is_complete(required),
                _profile_key(table),
            ).alias("key"),
            (
                F.col("row_no")
                if table in _LISTED_TABLES
                else F.lit(None).cast("bigint")
            ).alias("row_no"),
        )

    unioned = union_tagged(
        {table.name: select_profile_columns(table, df) for table, df in tables.items()},
        "table_name",
    )
    per_key = unioned.groupBy("table_name", "null_columns", "key")
    per_key = per_key.agg(F.count("*").alias("count"), F.min("row_no").alias("row_no"))
    duplicate_count = F.when(F.isnotnull("key"), F.col("count") - 1)
    first_row_no = F.when(duplicate_count > 0, F.col("row_no"))
    encoded_key = F.when(first_row_no.isNotNull(), key_code(F.col("key")))
    return per_key.groupBy(
        "table_name",
        "null_columns",
        encoded_key.alias("code"),
        first_row_no.alias("first"),
    ).agg(
        F.sum("count").alias("rows"),
        F.count_if(duplicate_count > 0).alias("repeated_keys"),
        total(duplicate_count).alias("repeats"),
    )


def dropped_row_counts(profile: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Count the rows that `enforce` drops from each table, by reason."""
    null_rows = total(F.when(F.col("null_columns") != "", F.col("rows")))
    return profiling.totals_per_table(
        profile,
        tables,
        original_rows=total("rows"),
        null_rows=null_rows,
        repeated_keys=total("repeated_keys"),
        duplicate_rows=total("repeats"),
        final_rows=total("rows") - null_rows - total("repeats"),
    )


def null_counts(profile: DataFrame) -> DataFrame:
    """Return the null count and table row count for each required column that contains nulls."""
    pattern_counts = profile.groupBy("table_name", "null_columns").agg(
        F.sum("rows").alias("rows")
    )
    with_totals = pattern_counts.withColumn(
        "table_rows", F.sum("rows").over(Window.partitionBy("table_name"))
    )
    exploded = with_totals.withColumn(
        "column_name", F.explode(F.split("null_columns", ","))
    ).where("column_name != ''")
    return exploded.groupBy("table_name", "column_name", "table_rows").agg(
        F.sum("rows").alias("null_count")
    )


def fix_unknown_food_type(food_types: DataFrame) -> DataFrame:
    """Ensure that the food type dimension contains the default id and not id 0.

    Rows with id 0 are remapped to the default id and named 'Unknown', or dropped if an existing food type has that
    id. If neither id is present, a default row is inserted.
    """
    is_unknown = F.col("food_type_id") == NO_FOOD_TYPE
    fallback = create_literal_table(
        food_types.sparkSession, schemas.FOOD_TYPE.ddl, [(None, NO_FOOD_TYPE, None)]
    )
    # Priority for the default id: existing food types, then rows with id 0, then the fallback row.
    priority = F.when(~is_unknown, 1).when(F.isnotnull("first_row_no"), 2).otherwise(3)
    candidates = union_all([food_types, fallback]).withColumns(
        {
            "claim": priority,
            "food_type_id": F.when(is_unknown, DEFAULT_FOOD_TYPE).otherwise(
                F.col("food_type_id")
            ),
            "food_type_name": F.when(is_unknown, UNKNOWN).otherwise(
                F.col("food_type_name")
            ),
        }
    )
    top_priority = (
        candidates.where(F.col("food_type_id") == DEFAULT_FOOD_TYPE)
        .agg(F.min("claim"))
        .scalar()
    )
    return candidates.where(F.col("claim") <= top_priority).drop("claim")


def final_food_types(food_types: DataFrame) -> DataFrame:
    return enforce(fix_unknown_food_type(food_types), schemas.FOOD_TYPE).select(
        *schemas.FINAL_FOOD_TYPE.columns
    )


def fill_default_food_type(restaurants: DataFrame) -> DataFrame:
    """Assign the default food type to restaurants without one. All other ids from the category feed are valid."""
    food_type = F.col("food_type_id")
    filled_food_type = F.when(food_type == NO_FOOD_TYPE, DEFAULT_FOOD_TYPE).otherwise(
        food_type
    )
    return restaurants.withColumn("food_type_id", filled_food_type)


def repair_food_types(restaurants: DataFrame, food_types: DataFrame) -> DataFrame:
    """Replace food type ids that are missing from the repaired dimension with the default."""
    return repair_foreign_key(
        restaurants, food_types, "food_type_id", DEFAULT_FOOD_TYPE
    )


def complete_listings(listings: DataFrame) -> DataFrame:
    """Return the served listings with no missing values in the columns used by the restaurant table."""
    return drop_incomplete(
        listings,
        [column for column in listings.columns if column in schemas.RESTAURANT.columns],
    )


def publishable_listings(listings: DataFrame) -> DataFrame:
    """Return the served listings that `enforce` keeps in the restaurant table.

    District and food type ids are never null, so this filter can run before they are looked up.
    """
    # The id determines the feed, but including `feed` in the key lets a later filter prune the other platform's scan.
    return keep_first(
        complete_listings(listings), ["feed", "restaurant_id"], ["row_no"]
    )


def with_review_date(reviews: DataFrame) -> DataFrame:
    """Parse `review_time` into `review_date`, which is null for invalid dates."""
    return reviews.withColumn("review_date", day_first_date("review_time"))


def final_reviews(reviews: DataFrame) -> DataFrame:
    return with_review_date(enforce(reviews, schemas.REVIEW)).select(
        *schemas.FINAL_REVIEW.columns
    )


def strip_float_suffix(dishes: DataFrame) -> DataFrame:
    """Strip the float suffix from dish ids and, if present, menu category ids."""
    return dishes.withColumns(
        {name: drop_float_suffix(name) for name in _dish_id_columns(dishes)}
    )


def float_suffix_counts(dishes: DataFrame) -> list[Column]:
    """Return one aggregate per id column that counts the values `strip_float_suffix` changes."""
    return [
        F.count_if(has_float_suffix(name)).alias(name)
        for name in _dish_id_columns(dishes)
    ]


def _dish_id_columns(dishes: DataFrame) -> list[str]:
    return [name for name in _DISH_ID_COLUMNS if name in dishes.columns]


def flag_accepted_labels(labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add an `accepted` flag to merged labels, true when the referenced review exists in `reviews`."""
    return flag_references(labels, reviews, "rating_id", "accepted")


def flag_accepted_stored_labels(labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Apply `flag_accepted_labels` to tables that are cheap to rescan, shuffling only possibly orphaned labels."""
    missing_keys = materialize(unknown_keys(labels, reviews, "rating_id"))
    possible_orphans, valid_labels = sift(labels, missing_keys)
    # The same filter selects the same keys on both sides, so every false positive still finds its review.
    candidate_reviews, _ = sift(reviews.select("rating_id"), missing_keys)
    flagged = materialize(
        flag_accepted_labels(possible_orphans, force_shuffle_join(candidate_reviews))
    )
    return union_all([valid_labels.withColumn("accepted", F.lit(True)), flagged])


def renumber_labels(labels: DataFrame) -> DataFrame:
    """Replace the non-unique source label ids with surrogate keys from `number_labels`."""
    projected = labels.select("feed", "row_no", "label", "rating_label", "rating_id")
    return number_labels(projected, "feedback_label_id").select(
        "feedback_label_id", *projected.columns
    )


def number_labels(labels: DataFrame, output_col: str) -> DataFrame:
    """Number the labels 1..n, primary feed first, then by `row_no`."""
    return number_rows(labels, [F.col("feed") != PRIMARY.name, "row_no"], output_col)
