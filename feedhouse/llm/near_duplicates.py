"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and exact Jaccard verifies them.

Grouping only requires connectivity, so LSH buckets are never expanded into all pairs:

1. Deduplicate documents by shingle set, keeping the smallest key. Each representative gets a unique `node` id, so
   duplicate document ids cannot fan out later joins.
2. Compare each document with one hub, the most central document it shares a bucket with. This resolves a group of
   near-identical documents in linear time and yields preliminary clusters (the `party` column).
3. In hot buckets that still contain many clusters, such as templated pages, `crowds` prunes pairs using an exact bound.
4. Split the remaining multi-cluster buckets into blocks of bounded size. Each pair of blocks (a tile) is compared by
   sketch, and only documents in a candidate pair are shuffled again with their text. Blocks of a bucket's largest
   cluster are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.arrays import to_matrix, to_padded_matrix
from feedhouse.llm.crowds import HOT_BUCKET_THRESHOLD, max_match_size, prune_hot_buckets
from feedhouse.llm.sketches import PROFILE_COLUMNS, SimilarityConfig
from feedhouse.llm.tables import document_key, lookup, repartition_small_input
from feedhouse.llm.words import sanitized_text, split_batches
from feedhouse.operators.components import connected_components
from feedhouse.operators.joins import recode, skew_join
from feedhouse.operators.ranking import keep_first
from feedhouse.sources.scratch import materialize

_TILE_KEY = ["bucket", "low_block", "high_block"]

# Minimum weight of a document, in shingles, so that the number of documents per block is also bounded.
_MIN_WEIGHT = 256


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shingles_per_block: int = 2**17,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each row.

    Documents match if the Jaccard similarity of their shingle sets is at least `threshold`. There are no false
    positives. The false negative rate is about 1 in 100,000 at the threshold and far lower for more similar pairs.
    `shingles_per_block` controls task size and does not affect the result.

    A text with fewer than `shingle_words` words is a single shingle. Null or blank texts have no shingles and never
    match. Rows with a null id never match either; they have no component and are kept. Duplicate rows get the same
    result. Different texts with the same id are separate documents and are not matched on id. Texts are never
    truncated, and empty input returns no rows.
    """
    doc_id = F.col("key.doc_id")
    component_id = F.col("first.doc_id")
    return _assign_duplicate_groups(
        docs, shingle_words, threshold, shingles_per_block
    ).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shingles_per_block: int = 2**17,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each group found by `find_near_duplicates`.

    All rows with a null id are kept. No columns are added or modified.
    """
    groups = _assign_duplicate_groups(
        docs, shingle_words, threshold, shingles_per_block
    ).where("key.doc_id IS NOT NULL")
    key_counts = groups.groupBy(
        "key", (F.col("key") == F.col("first")).alias("kept")
    ).count()
    duplicate_keys = materialize(
        key_counts.where("NOT kept OR count > 1").drop("count")
    )
    flagged = lookup(
        docs.select(document_key().alias("key"), F.struct("*").alias("doc")),
        duplicate_keys,
        "key",
        "left",
    )
    deduped = flagged.where("kept IS NULL")
    if not duplicate_keys.where("kept").isEmpty():
        deduped = deduped.union(
            keep_first(
                flagged.where("kept"),
                ["key"],
                [F.xxhash64(F.col("doc").cast("string"))],
            )
        )
    return deduped.select("doc.*")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: float, shingles_per_block: int
) -> DataFrame:
    """Return each row's document `key`, its `n_shingles`, and the smallest key in its group as `first`."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
        )
    similarity = SimilarityConfig(shingle_words, Fraction(str(threshold)))
    texts = docs.select(document_key().alias("key"), sanitized_text())
    profiles = materialize(_build_profiles(repartition_small_input(texts), similarity))
    is_matchable = F.col("key.doc_id").isNotNull() & (F.col("n_shingles") > 0)
    nodes = keep_first(profiles.where(is_matchable), ["digest"], ["key"])
    # Materialize the generated ids before use so that task retries cannot change them.
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    candidates = materialize(_find_candidate_nodes(nodes, texts))
    hub_edges = materialize(_find_hub_edges(candidates, similarity))
    clusters = candidates.join(hub_edges, "node", "left").withColumn(
        "party", F.coalesce("hub", "node")
    )
    roots = connected_components(
        hub_edges.union(_find_remaining_edges(clusters, similarity, shingles_per_block))
    )

    group_keys = nodes.join(_get_component_keys(candidates, roots), "node", "left")
    group_keys = group_keys.select("digest", F.coalesce("first", "key").alias("first"))
    members = profiles.select(
        "key", "n_shingles", F.when(is_matchable, F.col("digest")).alias("digest")
    )
    return (
        skew_join(members, group_keys, "digest", "left")
        .withColumn("first", F.coalesce("first", "key"))
        .drop("digest")
    )


def _get_component_keys(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each `node` to the smallest key in its connected component, returned as `first`."""
    labeled = recode(
        candidates.select("node", "key", F.col("node").alias("root")), "root", roots
    )
    return skew_join(
        labeled, labeled.groupBy("root").agg(F.min("key").alias("first")), "root"
    ).select("node", "first")


def _build_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"key": batch["key"], **similarity.profile(batch["text"])}
            )

    return texts.mapInArrow(
        profile_batches,
        f"key {texts.schema['key'].dataType.simpleString()}, {PROFILE_COLUMNS}",
    )


def _find_candidate_nodes(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the profile and text of nodes with `shared` buckets. `centrality` is the total size of those buckets."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().where("count > 1")
    candidates = skew_join(members, bucket_sizes, "bucket").groupBy("node")
    candidates = candidates.agg(
        F.collect_list("bucket").alias("shared"), F.sum("count").alias("centrality")
    )
    candidates = materialize(candidates.join(nodes.drop("digest"), "node"))
    candidate_texts = lookup(texts, candidates.select("key", "node"), "key").drop("key")
    return candidates.join(keep_first(candidate_texts, ["node"], ["node"]), "node")


def _find_hub_edges(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the (`node`, `hub`) edges verified to meet the similarity threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["text"], batch["hub_text"])
            is_match = [
                similarity.holds(*(similarity.shingles(text.as_py()) for text in pair))
                for pair in pairs
            ]
            yield batch.select(["node", "hub"]).filter(pa.array(is_match, pa.bool_()))

    members = candidates.select(
        "node", "centrality", F.explode("shared").alias("bucket")
    )
    bucket_hubs = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("best")
    )
    node_hubs = (
        skew_join(members, bucket_hubs, "bucket")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("hub"))
    )
    features = candidates.select("node", "sketch", "text")
    pairs = node_hubs.where("hub != node").join(features, "node")
    pairs = skew_join(pairs, features.toDF("hub", "hub_sketch", "hub_text"), "hub")
    bit_diffs = F.zip_with(
        "sketch", "hub_sketch", lambda left, right: F.bit_count(left.bitwiseXOR(right))
    )
    hamming_distance = F.aggregate(bit_diffs, F.lit(0), lambda acc, x: acc + x)
    candidate_pairs = pairs.where(hamming_distance <= similarity.max_sketch_distance())
    return candidate_pairs.select("node", "hub", "text", "hub_text").mapInArrow(
        verify_pairs, "node bigint, hub bigint"
    )


def _find_remaining_edges(
    clusters: DataFrame, similarity: SimilarityConfig, shingles_per_block: int
) -> DataFrame:
    """Return enough edges to connect all matching documents that share a bucket but belong to different clusters."""
    max_distance = similarity.max_sketch_distance()

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in _iter_candidate_pairs(batch, max_distance):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(split_batches(batches)):
            yield _find_spanning_edges(batch, similarity, max_distance)

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)

    tiles = _assign_tiles(clusters, similarity, shingles_per_block)
    candidates = partition_by_tile(tiles).mapInArrow(filter_candidates, tiles.schema)
    with_texts = skew_join(candidates, clusters.select("node", "text"), "node")
    return partition_by_tile(with_texts).mapInArrow(
        find_edges, "node bigint, partner bigint"
    )


def _find_unresolved_buckets(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Return multi-cluster buckets with their largest cluster (`core`) and their core and non-core block counts."""
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
    cluster_weights = members.groupBy("bucket", "party").agg(
        F.sum(weight).alias("weight")
    )
    buckets = cluster_weights.groupBy("bucket").agg(
        F.count("*").alias("parties"),
        F.max(F.struct("weight", "party"))["party"].alias("core"),
        F.ceil(F.max("weight") / shingles_per_block).alias("core_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / shingles_per_block).alias(
            "outer_blocks"
        ),
    )
    return materialize(buckets.where("parties > 1"))


def _assign_tiles(
    clusters: DataFrame, similarity: SimilarityConfig, shingles_per_block: int
) -> DataFrame:
    """Replicate each member of a multi-cluster bucket once per block that its own block must be compared with."""
    size_limit = max_match_size(F.col("n_shingles"), similarity).alias(
        "largest_partner"
    )
    members = clusters.select(
        "node", "party", "n_shingles", size_limit, F.explode("shared").alias("bucket")
    )
    unresolved_buckets = _find_unresolved_buckets(members, shingles_per_block)
    if not (
        hot_buckets := unresolved_buckets.where(F.col("parties") > HOT_BUCKET_THRESHOLD)
    ).isEmpty():
        members = prune_hot_buckets(members, hot_buckets, clusters, similarity)
        unresolved_buckets = _find_unresolved_buckets(members, shingles_per_block)

    # Blocks of the largest cluster (`core`) are numbered after all other blocks.
    in_core = F.col("party") == F.col("core")
    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")
    node_hash = F.xxhash64("node")
    assigned = skew_join(members, unresolved_buckets, "bucket").select(
        *("node", "party", "bucket", "largest_partner"),
        F.when(in_core, outer_blocks + F.pmod(node_hash, core_blocks))
        .otherwise(F.pmod(node_hash, outer_blocks))
        .alias("block"),
        F.when(in_core, outer_blocks)
        .otherwise(outer_blocks + core_blocks)
        .alias("blocks_to_meet"),
    )
    band_index = F.greatest(
        F.array_position("buckets", F.col("bucket")).cast("int") - 1, F.lit(0)
    )
    earlier_buckets = F.slice("buckets", 1, band_index)
    enriched = assigned.join(
        clusters.select("node", "n_shingles", "sketch", "buckets"), "node"
    ).withColumn("earlier", F.transform(earlier_buckets, lambda bucket: F.hash(bucket)))
    return enriched.withColumn(
        "met", F.explode(F.sequence(F.lit(0), F.col("blocks_to_meet") - 1))
    ).select(
        "bucket",
        F.least("block", "met").alias("low_block"),
        F.greatest("block", "met").alias("high_block"),
        *(
            "block",
            "node",
            "party",
            "n_shingles",
            "largest_partner",
            "sketch",
            "earlier",
        ),
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans multiple batches. Most tiles have only a few rows."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_start = _tile_starts(combined)[-1]
        pending = [combined[last_start:]]
        if last_start:
            yield combined[:last_start]
    yield from pending


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each row's tile."""
    key_changed = np.any(
        [batch[name].to_numpy() != np.roll(batch[name], 1) for name in _TILE_KEY],
        axis=0,
    )
    return np.maximum.accumulate(np.where(key_changed, np.arange(len(batch)), 0))


def _iter_candidate_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield chunks of candidate row pairs within each tile. A pair is emitted only for the first band it shares."""
    cluster_ids, blocks, sizes = (
        batch[name].to_numpy() for name in ("party", "block", "n_shingles")
    )
    is_diagonal = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    sketches = to_matrix(batch["sketch"]).view(np.uint64)
    size_limits = batch["largest_partner"].to_numpy()
    # Pad rows that have fewer earlier bands with a value unique to the row, so that padding never matches.
    earlier_buckets = to_padded_matrix(
        batch["earlier"], padding=2**32 + np.arange(len(batch))
    )

    starts = _tile_starts(batch)
    indices = np.arange(len(batch))
    offset = 1
    while len(indices := indices[indices - offset >= starts[indices]]):
        left, right = pairs = np.stack([indices - offset, indices])
        eligible = (cluster_ids[left] != cluster_ids[right]) & (
            is_diagonal[left] | (blocks[left] != blocks[right])
        )
        left, right = pairs = pairs[
            :,
            eligible
            & (sizes[left] <= size_limits[right])
            & (sizes[right] <= size_limits[left]),
        ]
        left, right = pairs = pairs[
            :,
            np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
            <= max_distance,
        ]
        yield pairs[:, (earlier_buckets[left] != earlier_buckets[right]).all(axis=1)]
        offset += 1


def _find_spanning_edges(
    batch: pa.RecordBatch, similarity: SimilarityConfig, max_distance: int
) -> pa.RecordBatch:
    """Verify candidate pairs on their full shingle sets, skipping pairs that are already connected."""
    node_ids = batch["node"].to_numpy()
    components = batch["party"].to_numpy().copy()
    edges = []
    get_shingles = cache(lambda row: similarity.shingles(batch["text"][row].as_py()))
    for pairs in _iter_candidate_pairs(batch, max_distance):
        for left, right in pairs.T[
            components[pairs[0]] != components[pairs[1]]
        ].tolist():
            if components[left] != components[right] and similarity.holds(
                get_shingles(left), get_shingles(right)
            ):
                components[components == components[right]] = components[left]
                edges.append((node_ids[left], node_ids[right]))
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "partner"]
    )
