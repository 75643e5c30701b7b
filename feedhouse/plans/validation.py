"""Read-only data quality checks for the raw feeds and the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.functions.ids import has_float_suffix
from feedhouse.functions.numbers import to_number, to_whole_number
from feedhouse.functions.text import normalize_name
from feedhouse.operators.joins import (
    flag_references,
    skew_join,
    union_all,
    union_tagged,
)
from feedhouse.operators.profiling import first_examples, total
from feedhouse.operators.quantiles import exact_quantiles
from feedhouse.plans.cleaning import clean_review_time, conform_dishes
from feedhouse.plans.constraints import complete_listings, with_review_date
from feedhouse.plans.merging import PerPlatform, restaurant_id, union_feeds
from feedhouse.platforms import PLATFORMS, PRIMARY
from feedhouse.schemas import Table
from feedhouse.sources.scratch import materialize

MAX_EXAMPLES = 5
IMPLAUSIBLE_PRICE_FACTOR = 10

# The columns of each raw feed that are expected to be numeric.
NUMERIC_COLUMNS = {
    table: columns
    for platform in PLATFORMS
    for table, columns in (
        (platform.restaurants, ["restaurant_rating", "review_count"]),
        (platform.dishes, ["price"]),
        (platform.reviews, ["rating"]),
    )
}


def user_usage(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count user rows, review rows, and user rows with a null or empty name for each user id.

    Aggregating a union of both tables instead of joining them avoids skew from very active accounts.
    """
    user_rows = users.select(
        "user_id", F.coalesce(F.length("user_name"), F.lit(-1)).alias("name_length")
    )
    review_rows = reviews.select("user_id").dropna()
    name_length = F.col("name_length")
    return (
        union_all([user_rows, review_rows])
        .groupBy("user_id")
        .agg(
            F.count(name_length).alias("users"),
            F.count_if(name_length < 0).alias("null_names"),
            F.count_if(name_length == 0).alias("empty_names"),
            F.count_if(name_length.isNull()).alias("reviews"),
        )
    )


def user_validation_summary(usage: DataFrame) -> DataFrame:
    """Return a one-row summary of whether the users can be imported. Users without reviews do not fail validation."""
    counts = usage.agg(
        *(
            total(column).alias(column)
            for column in ("users", "null_names", "empty_names")
        ),
        F.count_if(F.col("reviews") > 0).alias("review_users"),
        F.count_if(F.col("users") == 0).alias("missing_users"),
        total(F.when(F.col("reviews") == 0, F.col("users"))).alias("unused_users"),
    )
    return counts.withColumn(
        "passed", F.expr("null_names = 0 AND empty_names = 0 AND missing_users = 0")
    )


def user_violation_examples(usage: DataFrame) -> DataFrame:
    """Return the first `MAX_EXAMPLES` user ids that fail each check in `user_validation_summary`."""
    checks = {
        "null_name": F.col("null_names") > 0,
        "empty_name": F.col("empty_names") > 0,
        "missing_user": F.col("users") == 0,
    }
    failures = _failed_checks(
        usage, {name: (condition, "user_id") for name, condition in checks.items()}
    )
    return first_examples(
        failures.select("check_name", "user_id"),
        ["check_name"],
        ["user_id"],
        MAX_EXAMPLES,
    )


def reference_coverage(usage: DataFrame) -> DataFrame:
    """Return user ids that appear only in reviews ('missing') or have no reviews ('unused')."""
    problem = F.when(F.col("users") == 0, "missing").when(
        F.col("reviews") == 0, "unused"
    )
    return usage.select("user_id", problem.alias("problem"), "reviews").dropna(
        subset="problem"
    )


def profile_numeric_strings(feeds: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each distinct raw string in the feeds' numeric columns, with its parsed values and row count."""
    unpivoted = {
        table.name: df.unpivot([], NUMERIC_COLUMNS[table], "column_name", "raw_value")
        for table, df in feeds.items()
    }
    group_keys = ["table_name", "column_name", "raw_value"]
    counts = (
        union_tagged(unpivoted, "table_name")
        .dropna(subset="raw_value")
        .groupBy(*group_keys)
        .count()
    )
    raw_value = F.col("raw_value")
    return counts.select(
        *group_keys,
        to_number(raw_value).alias("number"),
        to_whole_number(raw_value).alias("whole_number"),
        F.col("count").alias("row_count"),
    )


def sample_violations(dishes: PerPlatform, reviews: PerPlatform) -> DataFrame:
    """Return the first `MAX_EXAMPLES` failing raw records per check and table, with the total violation count."""
    name_checks = {
        "null_user_name": (F.isnull("user_name"), "user_id"),
        "empty_user_name": (F.col("user_name") == "", "user_id"),
    }
    failures = {
        platform.reviews.name: _failed_checks(df, name_checks)
        for platform, df in reviews.items()
    }
    for platform, df in dishes.items():
        checks = {"float_dish_id": (has_float_suffix("dish_id"), "dish_id")}
        if platform == PRIMARY:
            checks["malformed_restaurant_id"] = (
                to_whole_number("restaurant_id").isNull(),
                "restaurant_id",
            )
        failures[platform.dishes.name] = _failed_checks(df, checks)
    projected = {
        name: df.select("check_name", "row_no", "evidence")
        for name, df in failures.items()
    }
    examples = first_examples(
        union_tagged(projected, "table_name"),
        ["check_name", "table_name"],
        ["row_no"],
        MAX_EXAMPLES,
    )
    return examples.select(
        "check_name", "table_name", "rank", "row_no", "evidence", "violations"
    )


def _failed_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column, str]]
) -> DataFrame:
    """Return each row once per failed check. `checks` maps a check name to (failure condition, evidence column)."""
    violations = (
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("check_name"), F.col(evidence_col).alias("evidence")
            ),
        )
        for name, (condition, evidence_col) in checks.items()
    )
    return df.select("*", F.inline(F.array(*violations))).dropna(subset="check_name")


def daily_menu_quality(dishes: PerPlatform) -> DataFrame:
    """Count raw menu records with each defect, per feed and crawl date. Also supports streaming DataFrames."""
    records = union_feeds(
        {platform: conform_dishes(df) for platform, df in dishes.items()}
    )
    return records.groupBy(
        "feed", F.col("fetched_at").cast("date").alias("fetch_date")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(to_whole_number("restaurant_id").isNull()).alias(
            "bad_restaurant_ids"
        ),
        F.count_if(has_float_suffix("dish_id")).alias("float_dish_ids"),
        F.count_if(to_number("price").isNull()).alias("bad_prices"),
        F.count_if(F.coalesce("item_name", F.lit("")) == "").alias("missing_names"),
    )


def review_time_formats(raw_reviews: PerPlatform, as_of: datetime) -> DataFrame:
    """Count cleaning outcomes per feed and review time pattern, with each run of digits masked as '9'.

    `dated` records parse to a valid date, `undated` records keep their text but have no date, and `lost` records
    become null, which excludes the review from the warehouse.
    """
    with_patterns = {
        platform: df.withColumn("shape", F.regexp_replace("review_time", "[0-9]+", "9"))
        for platform, df in raw_reviews.items()
    }
    parsed = with_review_date(
        union_feeds(
            with_patterns,
            review_time=lambda platform: clean_review_time(platform, as_of),
        )
    )
    return parsed.groupBy("feed", "shape").agg(
        F.count("*").alias("records"),
        F.count("review_date").alias("dated"),
        (F.count("review_time") - F.count("review_date")).alias("undated"),
        (F.count("*") - F.count("review_time")).alias("lost"),
    )


def listing_funnel(
    raw: PerPlatform, cleaned: PerPlatform, served: DataFrame, published: DataFrame
) -> DataFrame:
    """Report whether each raw listing record was published or which step dropped it."""
    steps = {
        "dropped_in_cleaning": union_feeds(raw, restaurant_id=restaurant_id),
        "outside_served_cities": union_feeds(cleaned, restaurant_id=restaurant_id),
        "incomplete": served,
        "repeated": complete_listings(served),
        "published": published,
    }
    record_key = ["feed", "row_no", "restaurant_id"]
    step_rows = union_all(
        df.select(*record_key, F.lit(step).alias("step"))
        for step, df in enumerate(steps.values())
    )
    return step_rows.groupBy(*record_key).agg(
        F.lit(list(steps))[F.max("step")].alias("outcome")
    )


def record_lineage(published: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the source feed and record of each published restaurant, dish, user, review and label."""
    feed = F.coalesce(
        *(
            F.when(F.col("platform_id") == platform.warehouse_id, platform.name)
            for platform in PLATFORMS
        )
    )
    dfs = {**published, schemas.USER: published[schemas.USER].withColumn("feed", feed)}
    tables = (
        schemas.FINAL_RESTAURANT,
        schemas.FINAL_DISH,
        schemas.USER,
        schemas.FINAL_REVIEW,
        schemas.FEEDBACK_LABEL,
    )
    dfs_by_name = {
        table.name: dfs[table].withColumn("record_id", F.col(table.key or "rating_id"))
        for table in tables
    }
    lineage = union_tagged(dfs_by_name, "table_name")
    return lineage.selectExpr(
        "table_name", "feed", "row_no AS record_no", "record_id", "restaurant_id"
    )


def orphan_dishes(
    dishes: DataFrame, restaurants: DataFrame, raw_listings: PerPlatform
) -> DataFrame:
    """Count orphan dishes per restaurant id missing from the warehouse, and flag whether that id was ever crawled."""
    dish_counts = dishes.groupBy("restaurant_id").agg(F.count("*").alias("dishes"))
    orphans = dish_counts.join(restaurants, "restaurant_id", "left_anti")
    return flag_references(
        orphans,
        union_feeds(raw_listings, restaurant_id=restaurant_id),
        "restaurant_id",
        "was_listed",
    )


def price_outliers(
    dishes: DataFrame, factor: float = IMPLAUSIBLE_PRICE_FACTOR
) -> DataFrame:
    """Return dishes priced over `factor` times above or below the median for their name, e.g. '35.000' parsed as 35.

    There is no minimum group size. `namesakes` is the number of priced dishes used to compute the median.
    """
    prices = dishes.where("price > 0").select(
        "dish_id", normalize_name("item_name").alias("dish_name"), "price"
    )
    prices = materialize(prices.where("dish_name != ''"))
    medians = exact_quantiles(prices, "dish_name", "price", {"median_price": 0.5})
    price = F.col("price")
    median = F.col("median_price")
    outliers = skew_join(prices, medians, "dish_name").where(
        (price > median * factor) | (price * factor < median)
    )
    return outliers.select(
        "dish_id",
        "dish_name",
        "price",
        "median_price",
        F.col("size").alias("namesakes"),
    )
