"""Restaurant ratings adjusted for per-user rating bias."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.concurrency import run_concurrently
from feedhouse.operators.joins import skew_join
from feedhouse.sources.scratch import materialize

NUM_ITERATIONS = 10
# Shrinks each offset toward 0, equivalent to adding this many average reviews.
DAMPING = 5
BROADCAST_BYTES = 100 * 2**20

_BYTES_PER_OFFSET = 64
# Within one plan, Spark reuses the review shuffles across iterations, but long plans are slow to optimise
# and to recompute after a failure.
_ITERATIONS_PER_CHECKPOINT = 3


def debiased_ratings(
    reviews: DataFrame,
    num_iterations: int = NUM_ITERATIONS,
    damping: float = DAMPING,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Fit rating = global mean + restaurant offset + user offset by alternating least squares.

    Return one row per restaurant with its number of `reviews`, the unadjusted `mean_rating`, and `adjusted_rating`
    (the global mean plus the restaurant's offset).
    """
    per_pair = reviews.groupBy("restaurant_id", "user_id")
    pairs = materialize(
        per_pair.agg(F.count("*").alias("reviews"), F.sum("rating").alias("stars"))
    )
    global_mean, join_restaurant_offsets, join_user_offsets = run_concurrently(
        reviews.sparkSession,
        lambda: pairs.agg(F.try_divide(F.sum("stars"), F.sum("reviews"))).first()[0]
        or 0.0,
        lambda: _choose_offset_join(pairs, "restaurant_id", "user_id", broadcast_bytes),
        lambda: _choose_offset_join(pairs, "user_id", "restaurant_id", broadcast_bytes),
    )
    offset = F.sum(
        F.col("stars") - F.col("reviews") * (F.col("offset") + global_mean)
    ) / (F.sum("reviews") + damping)

    def fit_offsets(group_key: str, with_other_offsets: DataFrame) -> DataFrame:
        return with_other_offsets.groupBy(group_key).agg(offset.alias("offset"))

    restaurant_offsets = checkpoint = fit_offsets(
        "restaurant_id", pairs.withColumn("offset", F.lit(0.0))
    )
    for iteration in range(1, num_iterations):
        user_offsets = fit_offsets(
            "user_id", join_restaurant_offsets(restaurant_offsets)
        )
        restaurant_offsets = fit_offsets(
            "restaurant_id", join_user_offsets(user_offsets)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            restaurant_offsets = checkpoint = materialize(
                restaurant_offsets, replacing=checkpoint
            )

    totals = pairs.groupBy("restaurant_id").agg(
        F.sum("reviews").alias("reviews"), F.sum("stars").alias("stars")
    )
    return totals.join(restaurant_offsets, "restaurant_id").select(
        "restaurant_id",
        "reviews",
        (F.col("stars") / F.col("reviews")).alias("mean_rating"),
        (F.col("offset") + global_mean).alias("adjusted_rating"),
    )


def _choose_offset_join(
    pairs: DataFrame, join_key: str, group_key: str, broadcast_bytes: int
) -> Callable[[DataFrame], DataFrame]:
    """Estimate the size of the offsets once and return a function that joins them to `pairs` in each iteration.

    Offsets that fit in `broadcast_bytes` are broadcast. In that case the pairs are range-partitioned by `group_key`,
    so that most of the following aggregation happens map-side, before the shuffle.
    """
    estimated_bytes = (
        pairs.select(join_key)
        .distinct()
        .agg(F.sum(F.octet_length(join_key) + _BYTES_PER_OFFSET))
        .first()[0]
        or 0
    )
    if estimated_bytes > broadcast_bytes:
        return lambda offsets: skew_join(pairs, offsets, join_key)
    range_partitioned = materialize(pairs.repartitionByRange(group_key, join_key))
    return lambda offsets: range_partitioned.join(F.broadcast(offsets), join_key)
