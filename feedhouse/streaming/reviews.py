"""Streaming jobs that maintain the review table and daily ratings from the two review feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.concurrency import run_concurrently
from feedhouse.operators.filtering import drop_incomplete, is_complete
from feedhouse.operators.ranking import keep_first
from feedhouse.plans import cleaning, constraints, matching, warehouse
from feedhouse.platforms import PLATFORMS
from feedhouse.schemas import Table
from feedhouse.sources.versioned import VersionedTable
from feedhouse.streaming.base import LandingFolder, StreamingJob

INGEST_REPORT = Table(
    "ingest_report", "batch_id bigint, records bigint, dropped_for_nulls bigint"
)
DAILY_RATINGS = Table(
    "daily_ratings", "feed string, review_date date, reviews bigint, rating_sum double"
)

_DEDUP_KEYS = ["feed", "rating_id", "rating", "review_date"]


def read_review_stream(landing: LandingFolder, as_of: datetime) -> DataFrame:
    """Clean and union both review feeds into a stream with the review schema. Restaurant IDs are not yet remapped."""
    return warehouse.union_reviews(
        {
            platform: cleaning.clean_reviews(
                landing.stream(platform.reviews), platform, as_of
            )
            for platform in PLATFORMS
        }
    )


class ReviewIngest(StreamingJob):
    """Maintain the published review table, keeping each review's earliest complete record even if it arrives late."""

    def __init__(
        self, landing: LandingFolder, output: str, mapping: DataFrame, as_of: datetime
    ):
        super().__init__(landing, output)
        self._mapping = mapping
        self._as_of = as_of
        self._reviews = VersionedTable(
            self.spark, output, schemas.FINAL_REVIEW, _deduplicate_reviews
        )
        self._report = VersionedTable(self.spark, output, INGEST_REPORT)

    def result(self) -> DataFrame:
        return self._reviews.read()

    def report(self) -> DataFrame:
        """Return per-batch counts of records received and records dropped for nulls."""
        return self._report.read()

    def _stream(self) -> DataFrame:
        return read_review_stream(self.landing, self._as_of)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = is_complete(schemas.REVIEW.columns)
        reviews = constraints.with_review_date(
            matching.remap_restaurant_ids(batch_df.where(is_valid), self._mapping)
        )
        counts = batch_df.agg(F.lit(batch_id), F.count("*"), F.count_if(~is_valid))
        run_concurrently(
            self.spark,
            lambda: self._reviews.upsert(reviews, batch_id),
            lambda: self._report.upsert(counts.toDF(*INGEST_REPORT.columns), batch_id),
        )


def _deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    return keep_first(reviews, ["rating_id"], ["row_no"])


class DailyRatings(StreamingJob):
    """Aggregate review count and mean rating per platform and day. A refetched review counts again only if changed."""

    output_mode = "update"

    def __init__(self, landing: LandingFolder, output: str, as_of: datetime):
        super().__init__(landing, output)
        self._as_of = as_of
        self._days = VersionedTable(
            self.spark, output, DAILY_RATINGS, _sum_daily_ratings
        )

    def result(self) -> DataFrame:
        return self._days.read().selectExpr(
            "feed", "review_date", "reviews", "rating_sum / reviews AS mean_rating"
        )

    def _stream(self) -> DataFrame:
        """Emit the running count (`sightings`) of each review in the batch, plus a -1 row per occurrence in the batch.

        These rows sum to the review's count in earlier batches, which is zero for a new review.
        dropDuplicates would shuffle all duplicates of a review to one task; partial aggregation combines them first.
        """
        ratings = drop_incomplete(
            constraints.with_review_date(read_review_stream(self.landing, self._as_of)),
            _DEDUP_KEYS,
        )
        running_counts = ratings.groupBy(*_DEDUP_KEYS).agg(
            F.count("*").alias("sightings")
        )
        return running_counts.union(ratings.select(*_DEDUP_KEYS, F.lit(-1)))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_reviews = (
            batch_df.groupBy(*_DEDUP_KEYS)
            .agg(F.sum("sightings").alias("seen_before"))
            .where("seen_before = 0")
        )
        self._days.upsert(
            new_reviews.selectExpr(
                "feed", "review_date", "1L AS reviews", "rating AS rating_sum"
            ),
            batch_id,
        )


def _sum_daily_ratings(days: DataFrame) -> DataFrame:
    totals = (F.sum(column).alias(column) for column in ("reviews", "rating_sum"))
    return days.groupBy("feed", "review_date").agg(*totals)
