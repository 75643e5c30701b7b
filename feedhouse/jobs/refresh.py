"""Incrementally merge new batches into the published review table without a full rebuild."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.operators.filtering import drop_incomplete
from feedhouse.operators.joins import semi_join, union_all
from feedhouse.operators.ranking import keep_first
from feedhouse.plans import constraints, matching
from feedhouse.platforms import PLATFORMS, SECONDARY
from feedhouse.schemas import Table
from feedhouse.sources.scratch import materialize
from feedhouse.sources.versioned import VersionedTable

# `revision` identifies the batch that last wrote the row; `listed_under` is the feed's original restaurant id.
MATCH_KEYS = Table(
    "match_keys",
    "feed string, row_no bigint, restaurant_id string, kind string, match_key string, revision bigint",
)
STORED_MAPPING = replace(
    schemas.RESTAURANT_MAPPING, ddl=f"{schemas.RESTAURANT_MAPPING.ddl}, revision bigint"
)
STORED_REVIEW = replace(
    schemas.FINAL_REVIEW,
    ddl=f"{schemas.FINAL_REVIEW.ddl}, listed_under string, revision bigint",
)


class ReviewStore:
    """The review table and restaurant mapping, always equivalent to a full rebuild from all batches so far.

    Each batch rematches only the restaurants that share a match key with its listings, and writes only its own reviews
    and the stored reviews whose restaurant mapping changed. The affected key sets are materialized so that Spark knows
    their size: when they are small, the history is filtered during the scan without a shuffle.

    The reviews are written last, which commits the batch. Until then, readers see the previous version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._keys = VersionedTable(spark, folder, MATCH_KEYS, _first_record_per_key)
        self._mapping = VersionedTable(
            spark, folder, STORED_MAPPING, _get_latest_matches
        )
        self._reviews = VersionedTable(
            spark, folder, STORED_REVIEW, _deduplicate_reviews
        )

    def merge(self, listings: DataFrame, reviews: DataFrame) -> int:
        """Merge served listings and unioned reviews whose ids are not yet remapped, and return the new version."""
        committed_version = self._reviews.next_version() - 1
        version = self._keys.next_version()
        revision_column = {"revision": F.lit(version)}
        self._keys.upsert(
            matching.match_keys(listings).withColumns(revision_column), version
        )
        matches = materialize(
            _recompute_affected_matches(self._keys.unmerged(), committed_version)
        )
        self._mapping.upsert(matches.withColumns(revision_column), version)

        previous_matches = _get_latest_matches(
            semi_join(
                self._mapping.unmerged(committed_version), matches, ["secondary_id"]
            )
        )
        remapped = matches.join(
            previous_matches, ["secondary_id", "primary_id"], "left_anti"
        )
        remapped = materialize(remapped.selectExpr("secondary_id AS listed_under"))
        # This may include superseded records, which is safe: deduplication drops them again when the table is merged.
        stale_reviews = semi_join(
            self._reviews.unmerged().where(F.col("feed") == SECONDARY.name),
            remapped,
            ["listed_under"],
        )
        complete_reviews = constraints.with_review_date(
            drop_incomplete(reviews, schemas.REVIEW.columns)
        )
        changes = union_all(
            [
                complete_reviews.withColumn("listed_under", F.col("restaurant_id")),
                stale_reviews,
            ]
        )
        changes = changes.withColumns(
            {"restaurant_id": F.col("listed_under"), **revision_column}
        )
        self._reviews.upsert(
            matching.remap_restaurant_ids(changes, self._mapping_for(changes)), version
        )
        return version

    def reviews(self, version: int | None = None) -> DataFrame:
        return self._reviews.read(version).select(*schemas.FINAL_REVIEW.columns)

    def mapping(self) -> DataFrame:
        return self._mapping.read(self._reviews.next_version() - 1).drop("revision")

    def changes_since(self, version: int) -> DataFrame:
        """Return the current reviews with a `change` column: 'inserted', 'updated' or 'unchanged' since `version`."""
        # row_no identifies the source record for all other columns, so comparing these two detects every change.
        previous = self.reviews(version).select(
            "rating_id", F.struct("row_no", "restaurant_id").alias("before")
        )
        change_type = (
            F.when(F.isnull("before"), "inserted")
            .when(F.col("before") == F.struct("row_no", "restaurant_id"), "unchanged")
            .otherwise("updated")
        )
        return (
            self.reviews()
            .join(previous, "rating_id", "left")
            .withColumn("change", change_type)
            .drop("before")
        )

    def _mapping_for(self, reviews: DataFrame) -> DataFrame:
        referenced_ids = (
            reviews.where(F.col("feed") == SECONDARY.name)
            .selectExpr("restaurant_id AS secondary_id")
            .distinct()
        )
        entries = semi_join(
            self._mapping.unmerged(), materialize(referenced_ids), ["secondary_id"]
        )
        return materialize(_get_latest_matches(entries))


def _recompute_affected_matches(keys: DataFrame, revision: int) -> DataFrame:
    """Rematch secondary restaurants that have listings newer than `revision` or share a key with a newer primary listing.

    Listings are append-only, so matches are never deleted.
    """
    primary, secondary = (
        keys.where(F.col("feed") == platform.name) for platform in PLATFORMS
    )
    is_new = F.col("revision") > revision
    new_targets = materialize(
        primary.where(is_new).select(*matching.MATCH_KEY).distinct()
    )
    affected = union_all(
        [secondary.where(is_new), semi_join(secondary, new_targets, matching.MATCH_KEY)]
    )
    affected = materialize(affected.select("restaurant_id").distinct())
    affected_keys = materialize(semi_join(secondary, affected, ["restaurant_id"]))
    targets = matching.match_targets(
        semi_join(primary, affected_keys, matching.MATCH_KEY)
    )
    return matching.best_matches(matching.candidate_matches(affected_keys, targets))


def _first_record_per_key(keys: DataFrame) -> DataFrame:
    aggregations = F.min("row_no").alias("row_no"), F.max("revision").alias("revision")
    return keys.groupBy("feed", "restaurant_id", *matching.MATCH_KEY).agg(*aggregations)


def _get_latest_matches(mapping: DataFrame) -> DataFrame:
    return keep_first(mapping, ["secondary_id"], [F.desc("revision")])


def _deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    # rating_id determines feed, but partitioning by both lets Spark push feed filters through the window to the scan.
    return keep_first(reviews, ["feed", "rating_id"], ["row_no", F.desc("revision")])
