"""Ingest sentiment labels once their review is available, regardless of arrival order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.concurrency import run_concurrently
from feedhouse.operators.filtering import drop_incomplete
from feedhouse.operators.joins import drop_orphans, union_all, union_tagged
from feedhouse.plans import constraints, merging
from feedhouse.platforms import PLATFORMS
from feedhouse.schemas import Table
from feedhouse.sources.folders import ParquetFolder
from feedhouse.sources.scratch import materialize
from feedhouse.sources.versioned import VersionedTable
from feedhouse.streaming.base import LandingFolder, StreamingJob
from feedhouse.streaming.reviews import read_review_stream

# `waiting` is 1 for a new pending label and -1 for its retraction. The two rows cancel out when segments are merged.
PENDING_LABELS = Table(
    "early_feedback_label", f"{schemas.FEEDBACK_LABEL.ddl}, waiting int"
)


class LabelAdmission(StreamingJob):
    """Appends each label to the label table once, in the first batch where both it and a complete review exist.

    An unbounded stream-stream join would keep every label in state indefinitely, with all labels of a review in
    one partition. This job keeps one small state entry per review id instead. Labels that arrive before their review
    are buffered in a pending table and removed in the batch where that review first appears.
    """

    output_mode = "update"

    def __init__(self, landing: LandingFolder, output: str, as_of: datetime):
        super().__init__(landing, output)
        self._as_of = as_of
        self._admitted = VersionedTable(self.spark, output, schemas.FEEDBACK_LABEL)
        self._early = VersionedTable(
            self.spark, output, PENDING_LABELS, _merge_pending_labels
        )

    def result(self) -> DataFrame:
        return self._admitted.read()

    def quarantine_waiting(self) -> DataFrame:
        """Write labels with no matching review to the quarantine table. A later run can still accept them."""
        return ParquetFolder(self.spark, self.output).write(
            schemas.REJECTED_FEEDBACK_LABEL, self._early.read()
        )

    def _stream(self) -> DataFrame:
        """Emit the batch's labels, plus a `ready` row for each of its review ids with both a label and a review."""
        labels = merging.merge_labels(
            {platform: self.landing.stream(platform.labels) for platform in PLATFORMS}
        )
        reviews = drop_incomplete(
            read_review_stream(self.landing, self._as_of), schemas.REVIEW.columns
        )
        events = union_tagged(
            {
                "label": labels.select("rating_id"),
                "review": reviews.select("rating_id"),
            },
            "side",
        )
        has_label, has_review = (
            F.bool_or(F.col("side") == side) for side in ("label", "review")
        )
        match_status = events.groupBy("rating_id").agg(
            (has_label & has_review).alias("ready")
        )
        return union_all([labels, match_status.where("ready")])

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        ready_ids = materialize(batch_df.where("ready").select("rating_id"))
        labels = constraints.flag_accepted_labels(
            batch_df.where("ready IS NULL"), ready_ids
        ).withColumn("waiting", F.lit(1))
        resolved = materialize(
            _merge_pending_labels(
                drop_orphans(self._early.unmerged(batch_id - 1), ready_ids, "rating_id")
            )
        )
        retractions = resolved.withColumn("waiting", -F.col("waiting"))
        run_concurrently(
            self.spark,
            lambda: self._admitted.upsert(
                union_all([labels.where("accepted"), resolved]), batch_id
            ),
            lambda: self._early.upsert(
                union_all([labels.where("NOT accepted"), retractions]), batch_id
            ),
        )


def _merge_pending_labels(early: DataFrame) -> DataFrame:
    return (
        early.groupBy(*schemas.FEEDBACK_LABEL.columns)
        .agg(F.sum("waiting").alias("waiting"))
        .where("waiting != 0")
    )
