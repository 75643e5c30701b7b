"""Probabilistic matching of listings by name, address, position and menu.

Most listings have never been manually reviewed, so the weights are learned without labels, by expectation
maximisation (EM) as in the record linkage model of Fellegi and Sunter (1969). That model treats address and position
as independent evidence, which would merge all tenants of a mall. This one uses two latent variables instead: same
business (from name and menu) and same location (from address and position). A match requires both.

Each comparison is bucketized into a few agreement levels. Spark counts the pairs per combination of levels, and the
model is fitted on just those few hundred counts.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.concurrency import run_concurrently
from feedhouse.functions.geo import haversine_m
from feedhouse.functions.text import fold
from feedhouse.operators.joins import skew_join, union_all
from feedhouse.operators.nearby import nearest_name_matches
from feedhouse.operators.ranking import keep_first
from feedhouse.plans.linkage import NEAR_MISS_EDITS, has_usable_position
from feedhouse.platforms import PRIMARY, SECONDARY
from feedhouse.sources.scratch import materialize

_PAIR_COLUMNS = ["secondary_id", "primary_id"]
_POSITION_COLUMNS = ["latitude", "longitude"]
_NEIGHBOURHOOD_M = 250
_MENU_SKETCH_SIZE = 4

# Boundaries between the agreement levels of each comparison, ordered from no agreement to full agreement.
_LEVEL_THRESHOLDS = {
    "name_similarity": (0.2, 0.5, 0.9),
    "menu_similarity": (0.1, 0.3, 0.6),
    "address_similarity": (0.3, 0.6, 0.9),
    "distance_m": (2000, 500, 100),
}
# For each relation between two listings: which of the comparisons above should agree.
_RELATIONS = {
    "same": (1, 1, 1, 1),
    "branch": (1, 1, 0, 0),
    "neighbour": (0, 0, 1, 1),
    "unrelated": (0, 0, 0, 0),
}
# Pseudocounts per level for expected disagreement (row 0) and expected agreement (row 1). They also initialise EM.
_PRIOR_COUNTS = np.array([[6, 2.5, 1, 0.5], [0.5, 1, 2.5, 6]])
_EM_ITERATIONS = 100


def learned_matches(
    listings: DataFrame, menu_items: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Score the exact matches in `mapping` and the best alternative candidate for each secondary restaurant.

    `verdict` is 'confirmed' or 'rejected' for an exact match, and 'found' for a likely pair that exact matching
    missed. `probability` is the match probability, and `relation` is the most likely of 'same', 'branch',
    'neighbour' and 'unrelated'. The four comparison columns are null where either side is missing the data.
    """
    # Cluster items by restaurant. Otherwise each dish would be shuffled with its own sketch, far larger than its name.
    clustered_items = menu_items.hint(
        "rebalance", F.col("restaurant_id")
    ).sortWithinPartitions("restaurant_id")
    items = materialize(clustered_items)
    profiles = materialize(_build_profiles(listings, items))
    candidates = _generate_candidate_pairs(profiles)
    exact_matches = mapping.select(*_PAIR_COLUMNS, "matched_on")
    pairs = materialize(
        union_all([candidates, exact_matches])
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.max("matched_on").alias("matched_on"))
    )
    pattern = F.array(
        *(
            _bucketize(F.col(name), thresholds)
            for name, thresholds in _LEVEL_THRESHOLDS.items()
        )
    )
    features = materialize(_compute_pair_features(pairs, profiles, items)).withColumn(
        "pattern", pattern
    )

    pattern_counts = {
        tuple(levels): count
        for levels, count in sorted(features.groupBy("pattern").count().collect())
    }
    posteriors = {
        ",".join(map(str, levels)): {
            "probability": probs[0],
            "relation": list(_RELATIONS)[probs.argmax()],
        }
        for levels, probs in zip(
            pattern_counts, _fit_relation_probabilities(pattern_counts)
        )
    }
    by_pattern = F.from_json(
        F.lit(json.dumps(posteriors)),
        "map<string, struct<probability: double, relation: string>>",
    )
    scored = features.withColumn("belief", by_pattern[F.array_join("pattern", ",")])
    return _classify_matches(scored.select("*", "belief.*").drop("pattern", "belief"))


def _build_profiles(listings: DataFrame, items: DataFrame) -> DataFrame:
    """Deduplicate by restaurant id, preferring the first record with a position, and add a MinHash menu sketch."""
    flagged = listings.dropna(subset="restaurant_id").withColumn(
        "located", has_usable_position().eqNullSafe(True)
    )
    deduplicated = keep_first(flagged, ["restaurant_id"], [F.desc("located"), "row_no"])
    # Each LSH band has two MinHashes, so two menus share its key with probability Jaccard similarity squared.
    min_hashes = [
        F.min(F.xxhash64(F.lit(seed), "dish_name"))
        for seed in range(2 * _MENU_SKETCH_SIZE)
    ]
    band_keys = F.array(
        *(F.xxhash64(*band) for band in zip(min_hashes[::2], min_hashes[1::2]))
    )
    menus = items.groupBy("restaurant_id").agg(
        F.count("*").alias("dishes"), band_keys.alias("menu_keys")
    )
    return deduplicated.join(menus, "restaurant_id", "left").select(
        "feed",
        F.col("restaurant_id").alias("id"),
        *(
            F.nullif(fold(F.col(f"std_{field}")), F.lit("")).alias(field)
            for field in ("name", "address")
        ),
        *(
            F.when(F.col("located"), F.col(axis)).alias(axis)
            for axis in ("latitude", "longitude")
        ),
        "dishes",
        "menu_keys",
    )


def _split_by_feed(df: DataFrame) -> dict[str, DataFrame]:
    """Map each pair id column to the rows of the corresponding feed."""
    return {
        id_col: df.where(F.col("feed") == platform.name)
        for id_col, platform in zip(_PAIR_COLUMNS, (SECONDARY, PRIMARY))
    }


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Pair secondary restaurants with primary ones that are nearby and similarly named, or share a blocking key.

    Chains and malls produce large blocks. Comparing all pairs in a block would be quadratic, so each key yields only
    the primary restaurant with the lowest id and the nearest one in the neighbourhood.
    """
    secondary, primary = _split_by_feed(profiles).values()
    primary_keys = _build_blocking_keys(primary)
    secondary_keys = _build_blocking_keys(secondary)
    blocks = materialize(
        primary_keys.groupBy("trait").agg(
            F.min("id").alias("owner"), F.count("*").alias("owners")
        )
    )
    first_in_block = skew_join(secondary_keys, blocks, "trait").select("id", "owner")

    def find_nearby_name_matches() -> DataFrame:
        probes, targets = (
            side.dropna(subset=["name", *_POSITION_COLUMNS])
            for side in (secondary, primary)
        )
        return nearest_name_matches(
            probes, targets, _NEIGHBOURHOOD_M, NEAR_MISS_EDITS
        ).select("probe_id", "target_id")

    def find_nearest_in_block() -> DataFrame:
        # Reuse the spatial name search by passing the blocking key as each point's name.
        point_cols = (
            F.struct("id", "trait").alias("id"),
            F.hex("trait").alias("name"),
            *_POSITION_COLUMNS,
        )
        block_members = (
            skew_join(side.dropna(), blocks.where("owners > 1"), "trait")
            for side in (secondary_keys, primary_keys)
        )
        nearest = nearest_name_matches(
            *(side.select(*point_cols) for side in block_members),
            _NEIGHBOURHOOD_M,
            max_edits=0,
        )
        return nearest.select("probe_id.id", "target_id.id")

    spatial_candidates = run_concurrently(
        profiles.sparkSession, find_nearby_name_matches, find_nearest_in_block
    )
    return union_all(
        pairs.toDF(*_PAIR_COLUMNS) for pairs in (first_in_block, *spatial_candidates)
    )


def _build_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Hash the street address, plus the name and each menu key both alone and combined with the street address."""

    def hash_if_not_null(*values: Column) -> Column:
        return F.when(reduce(and_, map(F.isnotnull, values)), F.xxhash64(*values))

    street = F.col("street")
    business_keys = F.array_prepend(
        F.coalesce("menu_keys", F.array()), hash_if_not_null(F.col("name"))
    )
    keys = F.concat(
        F.array(hash_if_not_null(street)),
        business_keys,
        F.transform(business_keys, lambda key: hash_if_not_null(key, street)),
    )
    with_street = profiles.withColumn(
        "street", F.nullif(F.regexp_extract("address", r"[0-9][^,]*", 0), F.lit(""))
    )
    return with_street.select(
        "id",
        *_POSITION_COLUMNS,
        F.explode(F.array_distinct(F.array_compact(keys))).alias("trait"),
    )


def _compute_pair_features(
    pairs: DataFrame, profiles: DataFrame, items: DataFrame
) -> DataFrame:
    secondary_items, primary_items = (
        feed_items.selectExpr(f"restaurant_id AS {id_col}", "dish_name")
        for id_col, feed_items in _split_by_feed(items).items()
    )
    pair_dishes = skew_join(pairs, secondary_items, "secondary_id")
    shared_counts = (
        skew_join(pair_dishes, primary_items, ["primary_id", "dish_name"])
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    joined = pairs.join(shared_counts, _PAIR_COLUMNS, "left").fillna(0, "count")
    for (id_col, feed_profiles), alias in zip(_split_by_feed(profiles).items(), "sp"):
        attributes = F.struct(
            "name", "address", "latitude", "longitude", "dishes"
        ).alias(alias)
        joined = skew_join(
            joined, feed_profiles.select(F.col("id").alias(id_col), attributes), id_col
        )
    return joined.select(
        *pairs.columns,
        _text_similarity(F.col("s.name"), F.col("p.name")).alias("name_similarity"),
        _text_similarity(F.col("s.address"), F.col("p.address")).alias(
            "address_similarity"
        ),
        haversine_m(
            *map(F.col, ("s.latitude", "s.longitude", "p.latitude", "p.longitude"))
        ).alias("distance_m"),
        F.expr("`count` / (s.dishes + p.dishes - `count`)").alias("menu_similarity"),
    )


def _text_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of character trigrams, which tolerates both typos and extra words."""
    padded = (F.concat(F.lit(" "), text, F.lit(" ")) for text in (left, right))
    left, right = (F.regexp_extract_all(text, F.lit("(?=(...)).")) for text in padded)
    return F.try_divide(
        F.array_size(F.array_intersect(left, right)),
        F.array_size(F.array_union(left, right)),
    )


def _bucketize(value: Column, thresholds: tuple[float, ...]) -> Column:
    """Return the number of thresholds the value meets, or -1 if it is null."""
    ascending = thresholds[0] < thresholds[-1]
    return F.coalesce(
        sum(
            (value >= bound if ascending else value <= bound).cast("int")
            for bound in thresholds
        ),
        F.lit(-1),
    )


def _fit_relation_probabilities(
    pattern_counts: dict[tuple[int, ...], int],
) -> np.ndarray:
    """Run EM on the pair counts and return the posterior probability of each relation per agreement pattern."""
    levels = np.array(list(pattern_counts), dtype=int).reshape(
        -1, len(_LEVEL_THRESHOLDS)
    )
    pair_counts = np.array(list(pattern_counts.values()), dtype=float)[:, None]
    # The axes are p: pattern, c: comparison, l: level, r: relation, a: whether the comparison should agree.
    level_one_hot = (levels[:, :, None] == np.arange(_PRIOR_COUNTS.shape[1])).astype(
        float
    )
    agreement_one_hot = np.eye(2)[np.array(list(_RELATIONS.values()))]
    posteriors = np.zeros((len(pattern_counts), len(_RELATIONS)))
    for _ in range(_EM_ITERATIONS):
        level_counts = (
            np.einsum(
                "pr,rca,pcl->cal",
                posteriors * pair_counts,
                agreement_one_hot,
                level_one_hot,
            )
            + _PRIOR_COUNTS
        )
        log_probs = np.log(level_counts / level_counts.sum(axis=2, keepdims=True))
        relation_counts = (posteriors * pair_counts).sum(axis=0) + 1
        weights = relation_counts * np.exp(
            np.einsum("cal,rca,pcl->pr", log_probs, agreement_one_hot, level_one_hot)
        )
        posteriors = weights / weights.sum(axis=1, keepdims=True)
    return posteriors


def _classify_matches(scored: DataFrame) -> DataFrame:
    order = [
        F.desc("probability"),
        F.isnull("matched_on"),
        F.asc_nulls_last("distance_m"),
        "primary_id",
    ]
    best_matches = keep_first(
        scored.where("probability >= 0.5"), ["secondary_id"], order
    )
    accepted = best_matches.withColumn(
        "verdict", F.when(F.isnull("matched_on"), "found").otherwise("confirmed")
    )
    rejected = scored.dropna(subset="matched_on").join(
        best_matches, _PAIR_COLUMNS, "left_anti"
    )
    return union_all([accepted, rejected.withColumn("verdict", F.lit("rejected"))])
