"""The seven stages that build the warehouse from cleaned feeds. `jobs.run` chains them; each can also run standalone.

Each stage writes its tables to `output`, which may also be its input folder, and its report tables to `reports`.
Metrics observed during a write are collected after its last shuffle, where Spark counts a retried task only once.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.concurrency import run_concurrently
from feedhouse.jobs import reports as report
from feedhouse.jobs.feeds import CleanedFeeds
from feedhouse.operators.joins import flag_references, force_shuffle_join, union_all
from feedhouse.operators.ranking import keep_first
from feedhouse.operators.sieve import sift, unknown_keys
from feedhouse.plans import constraints, matching, merging, validation, warehouse
from feedhouse.platforms import PLATFORMS, PRIMARY
from feedhouse.schemas import Table
from feedhouse.sources.folders import ParquetFolder, TableFolder, TableSource
from feedhouse.sources.literal import create_empty_table, create_literal_table
from feedhouse.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize

log = logging.getLogger(__name__)

# Tables that stage 1 always writes with unique keys.
DEDUPLICATED_TABLES = (
    schemas.CITY,
    schemas.PLATFORM,
    schemas.DISTRICT,
    schemas.USER,
    schemas.PLATFORM_RATING,
    schemas.RESTAURANT_MAPPING,
    schemas.MATCH_FLAG,
)


def build_initial_tables(
    feeds: CleanedFeeds,
    categories: DataFrame,
    output: TableFolder,
    reports: TableFolder,
) -> None:
    """Stage 1: match the restaurants and write the initial version of all eleven tables.

    Dish ids with a float suffix are counted during the write, for the stage 4 report.
    """
    spark = output.spark

    def write_restaurants_and_ratings(
        listings: DataFrame, districts: DataFrame, mapping: DataFrame
    ) -> None:
        restaurants = output.write(
            schemas.RESTAURANT,
            warehouse.build_restaurants(listings, categories, districts),
        )
        output.save(
            schemas.PLATFORM_RATING,
            warehouse.build_platform_ratings(restaurants, mapping),
        )

    def write_dishes(mapping: DataFrame) -> None:
        dishes = warehouse.build_dishes(feeds.dishes, mapping)
        observation = Observation()
        output.save(
            schemas.DISH,
            dishes.observe(observation, *constraints.float_suffix_counts(dishes)),
        )
        report_repaired_ids(observation.get, reports)

    def write_matched_tables() -> None:
        listings = materialize(
            matching.served_listings(feeds.restaurants), options=COMPACT_PARQUET_OPTIONS
        )
        mapping, districts = run_concurrently(
            spark,
            lambda: output.write(
                schemas.RESTAURANT_MAPPING,
                matching.match_entities(matching.match_keys(listings)),
            ),
            lambda: output.write(schemas.DISTRICT, warehouse.build_districts(listings)),
        )
        flags = matching.flag_matches(
            warehouse.with_district_ids(listings, districts), mapping
        )
        run_concurrently(
            spark,
            lambda: write_restaurants_and_ratings(listings, districts, mapping),
            lambda: write_dishes(mapping),
            lambda: output.save(schemas.MATCH_FLAG, flags),
            lambda: output.save(
                schemas.REVIEW, warehouse.build_reviews(feeds.reviews, mapping)
            ),
        )

    run_concurrently(
        spark,
        write_matched_tables,
        lambda: output.save(schemas.CITY, warehouse.build_cities(spark)),
        lambda: output.save(schemas.PLATFORM, warehouse.build_platforms(spark)),
        lambda: output.save(schemas.FOOD_TYPE, warehouse.build_food_types(categories)),
        lambda: output.save(schemas.USER, warehouse.build_users(feeds.reviews)),
        lambda: report_malformed_dishes(feeds.dishes[PRIMARY], reports),
    )


def report_malformed_dishes(primary_dishes: DataFrame, reports: TableFolder) -> None:
    """Report the full rows excluded from the dish table because their restaurant id is not numeric."""
    _, malformed = warehouse.split_numeric_keys(primary_dishes)
    dropped_count = reports.write(report.MALFORMED_DISHES, malformed).count()
    log.info(
        "Dropped %d dishes without a usable restaurant id; see %s.",
        dropped_count,
        reports.root,
    )


def enforce_constraints(
    source: TableFolder,
    output: TableFolder,
    reports: TableFolder,
    unique_tables: Collection[Table] = (),
) -> None:
    """Stage 2: drop incomplete rows from the eleven tables, deduplicate by key, and repair the food types.

    Each table is scanned twice: once for both reports and once for the write. Tables in `unique_tables` are not
    shuffled, and for dishes and reviews usually only the keys are. Dish ids are repaired before deduplication;
    otherwise '5' and '5.0' would both be retained and collide later.
    """
    tables = source.read_all(schemas.INITIAL_TABLES)
    tables[schemas.DISH] = constraints.strip_float_suffix(tables[schemas.DISH])
    tables[schemas.FOOD_TYPE] = constraints.fix_unknown_food_type(
        tables[schemas.FOOD_TYPE]
    )
    enforced = {
        table: constraints.enforce(df, table, table in unique_tables)
        for table, df in tables.items()
    }
    food_types = enforced.pop(schemas.FOOD_TYPE)
    restaurants = enforced.pop(schemas.RESTAURANT)

    def write_other_tables(profile: DataFrame, dropped_counts: DataFrame) -> None:
        table_stats = {row.table_name: row for row in dropped_counts.collect()}
        deduplicated = {
            table: constraints.enforce_with_profile(tables[table], table, profile)
            for table in enforced
            if constraints.can_enforce_with_profile(
                table, table_stats[table.name].repeated_keys
            )
        }
        with output.next_release() as staging:
            staging.save_all(
                enforced
                | {table: result.rows for table, result in deduplicated.items()}
            )
            for table, result in deduplicated.items():
                if not result.is_exact(
                    table_stats[table.name].repeated_keys,
                    table_stats[table.name].duplicate_rows,
                ):
                    staging.save(
                        table,
                        constraints.enforce_stored_constraints(tables[table], table),
                    )

    def write_reports_and_other_tables() -> None:
        profile = materialize(constraints.profile_constraints(tables, unique_tables))
        dropped_counts = constraints.dropped_row_counts(profile, tables)
        report_tables = {
            report.CLEANING: dropped_counts,
            report.NULLS: constraints.null_counts(profile),
        }
        run_concurrently(
            output.spark,
            lambda: reports.save_all(report_tables),
            lambda: write_other_tables(profile, dropped_counts),
        )

    def write_food_types_and_restaurants() -> None:
        stored = output.write(schemas.FOOD_TYPE, food_types)
        output.save(
            schemas.RESTAURANT, constraints.repair_food_types(restaurants, stored)
        )

    run_concurrently(
        output.spark, write_food_types_and_restaurants, write_reports_and_other_tables
    )


def load_mapping(folder: TableFolder) -> DataFrame:
    """Load the folder's restaurant mapping, or return an empty mapping if there is none.

    The mapping may have been edited manually, so pairs are deduplicated and rows with a null id are dropped.
    A secondary id that maps to multiple primary ids raises ValueError.
    """
    if not folder.has(schemas.RESTAURANT_MAPPING):
        log.warning(
            "%s holds no restaurant mapping; no reference will change.", folder.root
        )
        return create_empty_table(folder.spark, schemas.RESTAURANT_MAPPING)
    id_columns = ["secondary_id", "primary_id"]
    entries = folder.read(schemas.RESTAURANT_MAPPING).dropna(subset=id_columns)
    mapping = materialize(
        entries.groupBy(*id_columns).agg(F.min("matched_on").alias("matched_on"))
    )
    if conflict := mapping.groupBy("secondary_id").count().where("count > 1").first():
        raise ValueError(
            f"The mapping in {folder.root} gives {conflict.secondary_id} several equivalents."
        )
    return mapping


def reconcile_references(
    children: Mapping[Table, DataFrame],
    mapping: DataFrame,
    output: TableFolder,
    reports: TableFolder,
) -> dict[Table, DataFrame]:
    """Stage 3: remap secondary restaurant ids in the dish and review tables, and return the tables as stored."""
    report_replacements(children, mapping, reports)
    stored = output.write_all(
        {
            table: matching.remap_restaurant_ids(df, mapping)
            for table, df in children.items()
        }
    )
    verify_references(stored, mapping, reports)
    return stored


def report_replacements(
    children: Mapping[Table, DataFrame], mapping: DataFrame, reports: TableFolder
) -> None:
    """Report the ids that the mapping will replace in tables that have not been remapped yet."""
    reports.save(
        report.REPLACEMENTS,
        matching.remap_report(_key_by_table_name(children), mapping),
    )


def verify_references(
    children: Mapping[Table, DataFrame], mapping: DataFrame, reports: TableFolder
) -> None:
    """Raise ValueError if a remapped table still references a mapped secondary id."""
    remap_checks = reports.write(
        report.LEFTOVERS, matching.verify_remap(_key_by_table_name(children), mapping)
    )
    failure = remap_checks.where("leftover_ids > 0").first()
    if failure:
        raise ValueError(
            f"'{failure.child_table}' still uses {failure.leftover_ids} mapped ids: {failure.examples}"
        )


def _key_by_table_name(tables: Mapping[Table, DataFrame]) -> dict[str, DataFrame]:
    return {table.name: df for table, df in tables.items()}


def repair_dish_ids(
    dishes: DataFrame, output: TableFolder, reports: TableFolder
) -> DataFrame:
    """Stage 4: rewrite the dish table with the '.0' suffix stripped from its ids, preserving the input schema."""
    observation = Observation()
    observed = dishes.observe(observation, *constraints.float_suffix_counts(dishes))
    stored = output.write(
        Table.of(schemas.DISH.name, dishes.dtypes),
        constraints.strip_float_suffix(observed),
    )
    report_repaired_ids(observation.get, reports)
    return stored


def repair_published_dishes(
    tables: TableFolder, output: TableFolder, reports: TableFolder
) -> None:
    """Run stages 4 and 5 on a published warehouse, keeping the first dish for each repaired id."""
    tables.require(schemas.FINAL_DISH, schemas.FINAL_RESTAURANT)
    repaired = repair_dish_ids(
        tables.read(schemas.FINAL_DISH), ParquetFolder.temporary(tables.spark), reports
    )
    deduplicated = keep_first(repaired, [schemas.DISH.key], schemas.DISH.order)
    drop_orphan_dishes(
        deduplicated, tables.read(schemas.FINAL_RESTAURANT), output, reports
    )


def report_repaired_ids(counts: Mapping[str, int], reports: TableFolder) -> None:
    log.info("Repaired dish ids: %s", dict(counts))
    reports.save(
        report.REPAIRED_IDS,
        create_literal_table(reports.spark, report.REPAIRED_IDS.ddl, counts.items()),
    )


def drop_orphan_dishes(
    dishes: DataFrame,
    restaurants: DataFrame,
    output: TableFolder,
    reports: TableFolder,
    are_stored: bool = False,
) -> DataFrame:
    """Stage 5: write the dish table, dropping dishes that reference an unknown restaurant.

    Set `are_stored` if both inputs are materialized: keys are then compared first, and only possible orphans are shuffled.
    """
    observation = Observation()
    if are_stored:
        orphan_candidates, valid_dishes = sift(
            dishes, unknown_keys(dishes, restaurants, "restaurant_id")
        )
        flagged_candidates = flag_references(
            orphan_candidates, force_shuffle_join(restaurants), "restaurant_id", "known"
        )
        flagged = union_all(
            [valid_dishes.withColumn("known", F.lit(True)), flagged_candidates]
        )
    else:
        flagged = flag_references(dishes, restaurants, "restaurant_id", "known")
    observed = flagged.observe(
        observation,
        F.count("*").alias("before"),
        F.count_if("known").alias("remaining"),
    )
    stored = output.write(schemas.FINAL_DISH, observed.where("known"))
    rows_in = observation.get["before"]
    rows_out = observation.get["remaining"]
    log.info(
        "Of %d dishes, %d have no restaurant and %d remain.",
        rows_in,
        rows_in - rows_out,
        rows_out,
    )
    metrics = create_literal_table(
        output.spark,
        report.ORPHAN_DISHES.ddl,
        [(rows_in, rows_in - rows_out, rows_out)],
    )
    reports.save(report.ORPHAN_DISHES, metrics)
    return stored


def validate_users(
    users: DataFrame, reviews: DataFrame, reports: TableFolder
) -> DataFrame:
    """Stage 6: validate user names and references, and return a one-row summary. Failures are logged, not raised."""
    usage = materialize(validation.user_usage(users, reviews))
    report_tables = {
        report.VALIDATION: validation.user_validation_summary(usage),
        report.VALIDATION_EXAMPLES: validation.user_violation_examples(usage),
    }
    summary = reports.write_all(report_tables)[report.VALIDATION]
    result = summary.first()
    if not result.passed:
        log.warning(
            "User validation failed: %s. See %s.",
            result.asDict(),
            reports.path(report.VALIDATION_EXAMPLES),
        )
    return summary


def attach_labels(
    raw: TableSource, reviews: DataFrame, output: TableFolder
) -> dict[Table, DataFrame]:
    """Stage 7: write the labels that reference a published review, and quarantine the rest.

    If either label feed is missing, the stage is skipped: it writes nothing and returns no tables.
    """
    missing_feeds = [
        platform.labels.name for platform in PLATFORMS if not raw.has(platform.labels)
    ]
    if missing_feeds:
        log.warning(
            "Skipping the labels: %s lacks %s.", raw, " and ".join(missing_feeds)
        )
        return {}
    feeds = [platform.labels for platform in PLATFORMS]
    raw.require(*feeds)
    labels = merging.merge_labels(dict(zip(PLATFORMS, raw.read_all(feeds).values())))
    flagged = constraints.flag_accepted_stored_labels(labels, reviews)
    accepted = flagged.where("accepted")
    rejected = flagged.where("NOT accepted")
    return output.write_all(
        {schemas.FEEDBACK_LABEL: accepted, schemas.REJECTED_FEEDBACK_LABEL: rejected}
    )
