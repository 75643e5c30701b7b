"""Restaurant recommendations for active users, based on review history.

Pairwise restaurant similarity would be quadratic in a heavy user's visit count. Instead, users and restaurants are
clustered by label propagation (Raghavan et al. 2007), where each iteration is linear in the number of visits.
Every table here grows with the number of users or restaurants, so none is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.concurrency import run_concurrently
from feedhouse.learning.evaluation import (
    Predictions,
    EvaluationResult,
    is_held_out,
    measure,
)
from feedhouse.operators.joins import (
    drop_orphans,
    force_shuffle_join,
    shuffle_join,
    union_all,
)
from feedhouse.operators.numbering import number_rows
from feedhouse.operators.ranking import top_k_per_group
from feedhouse.sources.scratch import materialize

TOP_K = 10
MIN_ACTIVE_USER_VISITS = 3

_VISIT_KEY = ["user_id", "restaurant_id"]
_NUM_ITERATIONS = 2


def recommend_restaurants(
    restaurants: DataFrame, reviews: DataFrame, k: int = TOP_K
) -> Predictions:
    """Recommend `k` unvisited restaurants per active user, as `user_id`, `rank` and `restaurant_id`.

    The most popular restaurants in the user's cluster rank first. Remaining slots are filled by global popularity,
    so a user gets fewer than `k` only if no unvisited restaurants remain.
    """
    visits = reviews.groupBy(*_VISIT_KEY).agg(
        is_held_out(F.min("row_no")).alias("held_out")
    )
    visits = materialize(
        drop_orphans(visits, force_shuffle_join(restaurants), "restaurant_id")
    )
    training = visits.where("NOT held_out").select(*_VISIT_KEY)
    active_users = (
        training.groupBy("user_id")
        .agg(F.count("*").alias("visits"))
        .where(F.col("visits") >= MIN_ACTIVE_USER_VISITS)
    )
    active_users = materialize(active_users)

    global_ranking = number_rows(
        training.groupBy("restaurant_id").count(),
        [F.desc("count"), "restaurant_id"],
        "place",
    )
    cluster_recs, popular_recs = run_concurrently(
        reviews.sparkSession,
        lambda: _recommend_from_clusters(training, active_users, global_ranking, k),
        lambda: _recommend_popular(training, active_users, global_ranking, k),
    )
    # Each user has few candidates, so a single shuffle by user can serve both deduplication and ranking.
    candidates = union_all([cluster_recs, popular_recs]).repartition("user_id")
    deduplicated = candidates.groupBy(*_VISIT_KEY, "place").agg(
        F.max("fans").alias("fans")
    )
    ranked = top_k_per_group(deduplicated, ["user_id"], _ranking_order(), k)
    recommendations = materialize(ranked.select("user_id", "rank", "restaurant_id"))
    held_out = drop_orphans(
        visits.where("held_out"), force_shuffle_join(active_users), "user_id"
    )
    return Predictions(
        recommendations, _evaluate_hit_rates(held_out, recommendations, popular_recs)
    )


def _ranking_order() -> list[Column]:
    return [F.desc_nulls_last("fans"), F.asc("place")]


def _recommend_from_clusters(
    visits: DataFrame, users: DataFrame, global_ranking: DataFrame, k: int
) -> DataFrame:
    """Return each user's top `k` unvisited restaurants by in-cluster visitors (`fans`), then global rank (`place`)."""
    user_clusters = _cluster_users(visits)
    visitor_counts = (
        shuffle_join(visits, user_clusters, "user_id")
        .groupBy("group", "restaurant_id")
        .agg(F.count("*").alias("fans"))
    )
    ranking = number_rows(
        shuffle_join(visitor_counts, global_ranking, "restaurant_id"),
        ["group", *_ranking_order()],
        "position",
    )
    start_positions = ranking.groupBy("group").agg(F.min("position").alias("top"))
    members = materialize(
        shuffle_join(
            users.join(force_shuffle_join(user_clusters), "user_id"),
            start_positions,
            "group",
        )
    )
    return _top_k_unvisited(visits, members, ranking, k).select(
        *_VISIT_KEY, "fans", "place"
    )


def _cluster_users(visits: DataFrame) -> DataFrame:
    """Assign each user a `group` by propagating labels from users to restaurants and back by plurality vote."""

    def top_label(votes_col: str) -> Column:
        return F.min(F.struct(-F.col(votes_col), "group")).group.alias("group")

    # Down-weight popular restaurants, which say little about taste. Integer weights keep the sums order-independent.
    vote_weight = (1e6 / F.sqrt(F.sum("count"))).cast("bigint").alias("say")
    user_labels = visits.groupBy("user_id").agg(
        F.min(F.xxhash64("restaurant_id")).alias("group")
    )
    for _ in range(_NUM_ITERATIONS):
        visitor_counts = (
            shuffle_join(visits, user_labels, "user_id")
            .groupBy("restaurant_id", "group")
            .count()
        )
        restaurant_labels = visitor_counts.groupBy("restaurant_id").agg(
            top_label("count"), vote_weight
        )
        votes = (
            shuffle_join(visits, restaurant_labels, "restaurant_id")
            .groupBy("user_id", "group")
            .agg(F.sum("say").alias("say"))
        )
        user_labels = materialize(
            votes.groupBy("user_id").agg(top_label("say")), replacing=user_labels
        )
    return user_labels


def _recommend_popular(
    visits: DataFrame, users: DataFrame, global_ranking: DataFrame, k: int
) -> DataFrame:
    """Return the `k` most popular restaurants each user has not visited, with their global rank (`place`)."""
    single_group_users = users.withColumns(
        {"group": F.lit(0), "top": F.lit(1).cast("bigint")}
    )
    ranking = global_ranking.withColumns(
        {"group": F.lit(0), "position": F.col("place")}
    )
    return materialize(
        _top_k_unvisited(visits, single_group_users, ranking, k).select(
            *_VISIT_KEY, "place"
        )
    )


def _top_k_unvisited(
    visits: DataFrame, users: DataFrame, ranking: DataFrame, k: int
) -> DataFrame:
    """Return each user's first `k` unvisited rows in the ranking of their `group`, whose `position` starts at `top`.

    These rows are within `k` positions of the top or of a visited restaurant, and no deeper than the user's visit count
    plus `k`. This bounds the lookups per visit, even for a user who has visited almost every restaurant.
    """
    position = F.col("position")
    key_cols = ["user_id", "group", "position"]
    visited = shuffle_join(
        shuffle_join(visits, users, "user_id"), ranking, ["group", "restaurant_id"]
    )
    visited = visited.where(position < F.col("top") + F.col("visits") + k).select(
        *key_cols
    )
    anchors = visited.union(
        users.withColumn("position", F.col("top") - 1).select(*key_cols)
    )
    candidates = anchors.withColumn(
        "position", F.explode(F.sequence(position + 1, position + k))
    )
    per_position = union_all(
        [candidates, visited.withColumn("taken", F.lit(True))]
    ).groupBy(*key_cols)
    unvisited = (
        per_position.agg(F.bool_or("taken").alias("taken"))
        .where("taken IS NULL")
        .select(*key_cols)
    )
    top_unvisited = top_k_per_group(unvisited, ["user_id"], ["position"], k)
    return shuffle_join(top_unvisited, ranking, ["group", "position"])


def _evaluate_hit_rates(
    held_out: DataFrame, model_recs: DataFrame, popular_recs: DataFrame
) -> EvaluationResult:
    """Compute the fraction of holdout users whose recommendations include one of their held-out restaurants."""
    for hit_col, recs in (("by_model", model_recs), ("by_popularity", popular_recs)):
        held_out = held_out.join(
            force_shuffle_join(recs.select(*_VISIT_KEY, F.lit(1).alias(hit_col))),
            _VISIT_KEY,
            "left",
        )
    user_hits = (
        held_out.fillna(0)
        .groupBy("user_id")
        .max("by_model", "by_popularity")
        .toDF("user_id", "hit", "popular_hit")
    )
    return measure(
        "recommendations", "hit_rate", user_hits, F.avg("hit"), F.avg("popular_hit")
    )
