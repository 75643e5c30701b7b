"""Extract collocations from the phrase counts produced by `phrases.count_phrases`."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import skew_join
from feedhouse.operators.ranking import top_k_per_group
from feedhouse.sources.scratch import materialize

# The score of a phrase whose parts occur only within that phrase.
MAX_SCORE = 1_000_000


def score_collocations(counts: DataFrame, subsumption_percent: int = 80) -> DataFrame:
    """Score the association strength of multi-word phrases, excluding those subsumed by a longer phrase.

    Each split point divides a phrase into two parts with a `left_count` and a `right_count`. `score` is the exact floor
    of their Dice coefficient times `MAX_SCORE`, taken at the lowest-scoring split (the first on ties). `left_extension`
    and `right_extension` are the highest counts among phrases that add one word on that side, or 0 if none was counted.
    A phrase is dropped if either reaches `subsumption_percent` of its own count; longer extensions cannot be more
    frequent than these. `n_words` is the word count of the `group`. The result is empty if no phrase qualifies.
    """
    phrases = counts.where("length > 1")
    length = F.col("length")
    splits = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
    for side, n_words in (("left", F.col("cut")), ("right", F.col("cut") - length)):
        part_counts = counts.selectExpr(
            "group", "phrase AS part", f"count AS {side}_count"
        )
        splits = skew_join(
            splits.withColumn("part", _slice_phrase(n_words)),
            part_counts,
            ["group", "part"],
        )
    combined_count = F.col("left_count").cast("decimal(19, 0)") + F.col("right_count")
    score = F.call_function(
        "div", F.col("count").cast("decimal(19, 0)") * (2 * MAX_SCORE), combined_count
    )
    weakest_split = F.min(
        F.struct(score.alias("score"), "cut", "left_count", "right_count")
    ).alias("weakest")
    scored = splits.groupBy("group", "phrase", "count").agg(weakest_split)

    extensions = ("left_extension", "right_extension")
    candidates = scored.join(
        _max_extension_counts(counts), ["group", "phrase"], "left"
    ).fillna(0, list(extensions))
    extension_count = F.greatest(*extensions).cast("decimal(19, 0)")
    count = F.col("count").cast("decimal(19, 0)")
    group_sizes = counts.where("length = 0").selectExpr("group", "count AS n_words")
    return skew_join(
        candidates.where(100 * extension_count < subsumption_percent * count),
        group_sizes,
        "group",
    ).select(
        "group",
        "phrase",
        "count",
        "weakest.left_count",
        "weakest.right_count",
        "n_words",
        "weakest.score",
        *extensions,
    )


def select_top_collocations(scored: DataFrame, k: int) -> DataFrame:
    """Return the top `k` per group with a 1-based `rank`, ordered by descending score and count, then phrase bytes."""
    order = [F.desc("score"), F.desc("count"), "phrase"]
    scored = materialize(scored)
    # Spark prunes before the shuffle only for small k. A salted two-stage top-k sorts at most ~sqrt(k * rows) per task.
    salted = scored.withColumn(
        "salt", F.pmod(F.xxhash64("phrase"), math.isqrt(scored.count() // k) + 1)
    )
    partial_top_k = top_k_per_group(salted, ["group", "salt"], order, k).drop(
        "salt", "rank"
    )
    return top_k_per_group(partial_top_k, ["group"], order, k)


def _slice_phrase(n_words: Column) -> Column:
    """Return the first `n_words` words of `phrase`, counting from the end instead if `n_words` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n_words)


def _max_extension_counts(counts: DataFrame) -> DataFrame:
    subphrases = F.array(
        _slice_phrase(1 - F.col("length")), _slice_phrase(F.col("length") - 1)
    )
    extensions = counts.where("length > 2").select(
        "group", "count", F.posexplode(subphrases).alias("side", "phrase")
    )
    return extensions.groupBy("group", "phrase").agg(
        F.max(F.when(F.col("side") == 0, F.col("count"))).alias("left_extension"),
        F.max(F.when(F.col("side") == 1, F.col("count"))).alias("right_extension"),
    )
