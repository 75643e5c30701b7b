"""Incrementally maintained SCD Type 2 history of each listing's name, address, rating and review count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.numbers import to_number, to_whole_number
from feedhouse.operators.joins import semi_join
from feedhouse.operators.ranking import keep_first
from feedhouse.operators.versions import validity_periods
from feedhouse.plans.merging import PerPlatform, restaurant_id, union_feeds
from feedhouse.schemas import Table
from feedhouse.sources.scratch import materialize
from feedhouse.sources.versioned import VersionedTable

_TRACKED_COLUMNS_DDL = "restaurant_name string, address string, restaurant_rating double, review_count bigint"

# `revision` identifies the batch that wrote the row.
FETCHES = Table(
    "listing_fetches",
    f"restaurant_id string, fetched_at timestamp_ntz, row_no bigint, {_TRACKED_COLUMNS_DDL}, revision bigint",
)
VERSIONS = Table(
    "listing_history",
    f"restaurant_id string, version int, {_TRACKED_COLUMNS_DDL}, valid_from timestamp_ntz, valid_to timestamp_ntz, revision bigint",
)


class ListingHistory:
    """Listing versions and their validity periods, independent of batch arrival order.

    A late-arriving fetch can split a version, and rebuilding the period after it requires fetches that originally showed
    no change. All fetches are therefore retained, and each batch recomputes the versions of its listings. Versions are
    written last, so an interrupted merge leaves the history unchanged and is completed by the next merge.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._fetches = VersionedTable(spark, folder, FETCHES, _deduplicate_fetches)
        self._versions = VersionedTable(spark, folder, VERSIONS, _get_latest_revisions)

    def merge(self, listings: PerPlatform) -> None:
        """Idempotently merge raw listings with their `fetched_at` timestamps. Rows without an id are dropped."""
        revision = self._fetches.next_version()
        numeric_columns = {
            "restaurant_rating": to_number("restaurant_rating"),
            "review_count": to_whole_number("review_count"),
        }
        batch = union_feeds(listings, restaurant_id=restaurant_id).dropna(
            subset="restaurant_id"
        )
        self._fetches.upsert(
            batch.withColumns({**numeric_columns, "revision": F.lit(revision)}),
            revision,
        )

        stored = self._fetches.unmerged()
        affected_ids = (
            stored.where(F.col("revision") >= self._versions.next_version())
            .select("restaurant_id")
            .distinct()
        )
        fetches = _deduplicate_fetches(
            semi_join(stored, materialize(affected_ids), ["restaurant_id"])
        )
        versions = validity_periods(
            fetches.drop("row_no", "revision"), "restaurant_id", "fetched_at"
        )
        self._versions.upsert(
            versions.withColumn("revision", F.lit(revision)), revision
        )

    def read(self) -> DataFrame:
        return self._versions.read().drop("revision")


def _deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    return keep_first(
        fetches, ["restaurant_id", "fetched_at"], [F.desc("row_no"), F.desc("revision")]
    )


def _get_latest_revisions(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("restaurant_id").agg(F.max("revision").alias("revision"))
    return semi_join(versions, latest, ["restaurant_id", "revision"])
