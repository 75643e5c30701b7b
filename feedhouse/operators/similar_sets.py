"""An exact Jaccard similarity join between two collections of sets.

The join avoids all-pairs comparison and never collects a whole set into one row. Four steps reduce the work
without introducing false negatives:

1. Identical sets are deduplicated to a single representative.
2. Similar sets must share some of their rarest items (prefix filtering, Chaudhuri et al. 2006), so items that appear
   in nearly every set generate no candidate pairs.
3. If m + 1 shared items are hashed into m bins, two land in the same bin. Sets therefore become candidates only when
   they share two rare items in one bin, which is far less likely by chance than sharing a single item.
4. Small bitmaps give a lower bound on the number of differing items (Sandes et al. 2020) and prune most false
   positives inside the join. The overlap of the remaining pairs is counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.operators.joins import skew_join
from feedhouse.operators.ranking import keep_first
from feedhouse.sources.scratch import materialize

_BITMAP_WORDS = 4
_RARITY_LEVELS_PER_DOUBLING = 8
# Prevents floating-point error from rounding up a bound that should be an exact integer.
_FLOAT_TOLERANCE = 1e-6


def similar_sets(items: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return all left/right pairs of sets with at least `min_size` items each and Jaccard similarity >= `threshold`.

    `items` has one row per set and item: `is_left`, a set `id` that is unique across both sides, and `item`. The result
    has `left_id`, `right_id`, the number of `shared` items and the `similarity`.
    """
    if (
        not 0 < threshold <= 1
        or 2 * threshold / (1 + threshold) * min_size <= 1 + _FLOAT_TOLERANCE
    ):
        raise ValueError(
            "threshold and min_size must together imply at least two shared items."
        )
    items = materialize(items)
    sets = materialize(_summarize_sets(items).where(F.col("size") >= min_size))
    representatives = keep_first(sets, ["content"], ["id"])
    members = materialize(
        _with_rarity(
            skew_join(items, representatives.select("id", "content", "size"), "id")
        )
    )

    signatures = skew_join(
        _signatures(members, threshold, min_size), representatives, "content"
    )
    pairs = _count_shared(_candidate_pairs(signatures, threshold), members)
    similarity = F.col("shared") / (F.col("sizes") - F.col("shared"))
    pairs = pairs.withColumn("similarity", similarity).where(
        F.col("similarity") >= threshold
    )
    for side in ("left", "right"):
        pairs = skew_join(
            pairs,
            sets.selectExpr(f"content AS {side}_content", f"id AS {side}_id"),
            f"{side}_content",
        )
    return pairs.select("left_id", "right_id", "shared", "similarity")


def _summarize_sets(items: DataFrame) -> DataFrame:
    """Compute each set's size, bitmap and 128-bit `content` digest, which identical sets on the same side share."""
    bit_index = F.pmod(F.xxhash64("item"), F.lit(64 * _BITMAP_WORDS))
    hashed = items.withColumn("bit", bit_index)
    words = (
        F.expr(f"bit_xor(if(bit DIV 64 = {word}, shiftleft(1L, int(bit)), 0))")
        for word in range(_BITMAP_WORDS)
    )
    digest_parts = (
        F.bit_xor(F.xxhash64(F.lit(seed), "is_left", "item")) for seed in range(2)
    )
    return hashed.groupBy("is_left", "id").agg(
        F.count("*").alias("size"),
        F.unhex(
            F.concat(*(F.lpad(F.hex(part), 16, "0") for part in digest_parts))
        ).alias("content"),
        F.array(*words).alias("bitmap"),
    )


def _with_rarity(members: DataFrame) -> DataFrame:
    """Add each item's frequency `level`, a log-scale bucket of the number of sets that contain it."""
    level = F.floor(F.log2(F.count("*")) * _RARITY_LEVELS_PER_DOUBLING).alias("level")
    return skew_join(members, members.groupBy("item").agg(level), "item").drop("id")


def _min_overlap(total_size: Column, threshold: float) -> Column:
    """Return the minimum overlap two sets need to reach `threshold`, given the sum of their sizes."""
    return F.ceil(total_size * (threshold / (1 + threshold)) - _FLOAT_TOLERANCE)


def _size_class(size: Column) -> Column:
    return F.length(F.bin(size)) - 1


def _signatures(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Hash pairs of rare items into signatures, such that any two similar sets share at least one.

    Both sets must use the same number of bins, so the bin count is derived from the smaller set's size class. Each set
    emits signatures for its own class and every class a smaller match could be in. The bin count grows with the class,
    so each bin holds only a few items even for very large sets.
    """
    size = F.col("size")
    size_class = F.col("size_class")
    rarer_count = F.sum("count").over(
        Window.partitionBy("content").orderBy("level")
    ) - F.col("count")
    levels = (
        members.groupBy("content", "level")
        .count()
        .select("content", "level", rarer_count.alias("rarer"))
    )

    min_match_size = F.greatest(
        F.ceil(size * threshold - _FLOAT_TOLERANCE), F.lit(min_size)
    )
    class_min_size = F.pow(F.lit(2), size_class)
    num_bins = F.greatest(F.floor(class_min_size * (threshold / 2)), F.lit(1))
    prefix_length = (
        size
        - _min_overlap(size + F.greatest(class_min_size, min_match_size), threshold)
        + num_bins
        + 1
    )
    binned = (
        skew_join(members, levels, ["content", "level"])
        .withColumn(
            "size_class",
            F.explode(F.sequence(_size_class(min_match_size), _size_class(size))),
        )
        .where(F.col("rarer") < prefix_length)
        .groupBy("content", "size_class", F.pmod(F.hash("item"), num_bins))
        .agg(F.collect_list(F.xxhash64("item")).alias("bin"))
    )
    item_pairs = (
        binned.withColumn("first", F.explode("bin"))
        .withColumn("second", F.explode("bin"))
        .where("first < second")
    )
    return item_pairs.select(
        "content",
        "size_class",
        F.xxhash64("size_class", "first", "second").alias("signature"),
    )


def _candidate_pairs(signatures: DataFrame, threshold: float) -> DataFrame:
    def prefix_columns(prefix: str, df: DataFrame) -> DataFrame:
        renamed = (
            f"{column} AS {prefix}_{column}"
            for column in ("content", "size", "size_class", "bitmap")
        )
        return df.selectExpr("signature", *renamed)

    signatures = materialize(signatures.drop("id"))
    left = prefix_columns("left", signatures.where("is_left"))
    right = prefix_columns("right", signatures.where("NOT is_left"))
    total_size = F.col("left_size") + F.col("right_size")
    smaller_size = F.least("left_size", "right_size")
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(left_bitmap[{w}] ^ right_bitmap[{w}])"
            for w in range(_BITMAP_WORDS)
        )
    )
    min_overlap = _min_overlap(total_size, threshold)
    can_match = (smaller_size >= min_overlap) & (
        hamming_distance <= total_size - min_overlap * 2
    )
    candidates = skew_join(left, right, "signature").where(
        can_match & (_size_class(smaller_size) == F.col("left_size_class"))
    )
    return candidates.select(
        "left_content", "right_content", total_size.alias("sizes")
    ).distinct()


def _count_shared(candidates: DataFrame, members: DataFrame) -> DataFrame:
    left = members.where("is_left").selectExpr("content AS left_content", "item")
    right = members.where("NOT is_left").selectExpr("content AS right_content", "item")
    shared_items = skew_join(
        skew_join(candidates, left, "left_content"),
        right,
        ["right_content", "item"],
        "left_semi",
    )
    return shared_items.groupBy(*candidates.columns).agg(F.count("*").alias("shared"))
