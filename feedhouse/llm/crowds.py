"""Prune hot LSH buckets caused by templated pages, without losing any matching pair.

Pages built from the same template share bands and have similar sketches, even though their unique text keeps them
below the similarity threshold. Shingle document frequencies separate the boilerplate from the rest, and each pair of
documents falls into one of two cases:

- They share only common shingles. Their overlap is then bounded by either document's number of common shingles, and
  this exact bound leaves most members of a hot bucket with no candidate match.
- They share a rare shingle. The few documents containing it form a new bucket. A pair only needs to appear in the
  bucket of its rarest shared shingle, where the overlap is bounded by the shingles that are at least as frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.sketches import SimilarityConfig, shingle_hashes
from feedhouse.llm.tables import lookup
from feedhouse.llm.words import split_batches
from feedhouse.operators.joins import skew_join
from feedhouse.sources.scratch import materialize

# Document count above which a bucket is hot and a shingle is common. Affects performance only.
HOT_BUCKET_THRESHOLD = 64


def max_match_size(overlap: Column, config: SimilarityConfig) -> Column:
    """Return the maximum shingle count of a matching document, given that the pair shares at most `overlap`."""
    return F.floor(overlap * float(1 + 1 / config.threshold) * (1 + 1e-12)) - F.col(
        "n_shingles"
    )


def prune_hot_buckets(
    members: DataFrame,
    hot_buckets: DataFrame,
    documents: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Prune and rebucket the `members` of `hot_buckets` so every similar pair still shares a bucket but few others do.

    `members` has `node`, `party`, `n_shingles`, `bucket` and `largest_partner`. `hot_buckets` has each bucket's largest
    `party` as `core`, and `documents` has the `party` and `text` of each node.
    """
    flagged = materialize(
        lookup(members, hot_buckets.select("bucket", "core"), "bucket", "left")
    )
    hot_members = flagged.where("core IS NOT NULL").drop("largest_partner")
    bounds = materialize(
        _compute_size_bounds(
            documents.join(hot_members.select("node").distinct(), "node"), config
        )
    )
    common_bounds = hot_members.join(
        bounds.where("bucket IS NULL").select("node", "largest_partner"), "node"
    )
    subsets = (
        flagged.where("core IS NULL"),
        _apply_length_filter(common_bounds),
        bounds.where("bucket IS NOT NULL"),
    )
    cold_members, common_candidates, rare_candidates = (
        subset.select(*members.columns) for subset in subsets
    )
    return materialize(
        cold_members.union(common_candidates).union(rare_candidates), replacing=flagged
    )


def _compute_size_bounds(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's `largest_partner` per rare-shingle bucket, with a null bucket for common shingles."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hash_arrays = [
                hashes.view("int64")
                for hashes in shingle_hashes(batch["text"], config.shingle_words)
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(hash_arrays, pa.list_(pa.int64()))
            )

    doc_columns = ["node", "party", "n_shingles"]
    schema = "node bigint, party bigint, n_shingles bigint, shingles array<bigint>"
    shingle_sets = documents.select(*doc_columns, "text").mapInArrow(
        extract_shingles, schema
    )
    postings = shingle_sets.select(*doc_columns, F.explode("shingles").alias("shingle"))

    # Shingles found in the same documents, e.g. from one passage, share a bucket. Those in only one `party` get none.
    shingle_stats = postings.groupBy("shingle").agg(
        F.least(F.count("*"), F.lit(HOT_BUCKET_THRESHOLD + 1)).alias("holders"),
        F.when(
            F.count("*") <= HOT_BUCKET_THRESHOLD, F.bit_xor(F.xxhash64("node"))
        ).alias("bucket"),
        (F.min("party") < F.max("party")).alias("is_shared"),
    )
    shared_postings = lookup(
        postings,
        materialize(shingle_stats.where("is_shared").drop("is_shared")),
        "shingle",
    )
    max_overlap = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("holders"))
    )
    bounds = shared_postings.groupBy(*doc_columns, "holders", "bucket").count()
    bounds = bounds.select(
        *doc_columns,
        "bucket",
        max_match_size(max_overlap, config).alias("largest_partner"),
    )
    return bounds.where(
        F.col("largest_partner")
        >= F.floor(F.col("n_shingles") * float(config.threshold))
    )


def _apply_length_filter(members: DataFrame) -> DataFrame:
    """Keep members that have a candidate match in their bucket, with each within the other's size bound.

    Members of the `core` group need a candidate outside it. The check is a running maximum over the sizes in a bucket,
    so the window holds one row per size rather than per member.
    """
    in_core = F.col("party") == F.col("core")
    limit = F.col("largest_partner")
    bounds = members.select(
        "bucket",
        F.col("n_shingles").alias("size"),
        limit.alias("limit"),
        in_core.alias("in_core"),
    )
    sizes = bounds.unionByName(
        members.select("bucket", limit.alias("size")), allowMissingColumns=True
    )
    size_window = Window.partitionBy("bucket").orderBy("size")
    max_limits = sizes.groupBy("bucket", "size").agg(
        F.max(F.max("limit")).over(size_window).alias("by_any"),
        F.max(F.max(F.when(~F.col("in_core"), F.col("limit"))))
        .over(size_window)
        .alias("by_outsiders"),
    )
    joined = skew_join(
        members,
        max_limits.withColumnRenamed("size", "largest_partner"),
        ["bucket", "largest_partner"],
    )
    return joined.where(
        F.col("n_shingles")
        <= F.when(in_core, F.col("by_outsiders")).otherwise(F.col("by_any"))
    )
