"""Exact spatial join with fuzzy name matching, bounded by distance and edit distance.

Points are blocked by the cubes of a 3D grid, and a 64-bit bigram bitmap of each name prunes most candidate pairs.
That alone would degrade to a cross join at hotspots such as a mall or a default position, so two kinds of skew get
extra handling:

- In a cube with thousands of names, a probe is joined only to names that share a signature with its own. Denser
  cubes use more selective signatures, at the cost of more signatures per name.
- In a cube with many targets of the same name, one target represents the rest. Only probes that match it are refined,
  by repeatedly subdividing the cube and searching the sub-cubes that can still contain their nearest target.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.geo import cartesian_m, haversine_m
from feedhouse.operators.joins import shuffle_join, skew_join, union_all
from feedhouse.operators.ranking import keep_first
from feedhouse.sources.scratch import materialize

# At this cube width, a point's search area overlaps about three cubes.
_CUBE_WIDTH_IN_RADII = 4
_DENSE_CUBE_THRESHOLD = 64
# Signatures shuffle each point many times, so up to this many targets per cube it is cheaper to compare all bitmaps.
_CROWDED_ABOVE = 8192
# Signatures keep one more character class each time a cube's density grows by this factor.
_DENSITY_STEP = 4
# Each refinement divides the cube width by this factor, until no cube has more than a few targets of the same name.
_SUBDIVISION_FACTOR = 4
_SUBDIVISION_THRESHOLD = 4
_KEPT_CHARACTER_CLASSES = 4
_MILLIMETRE = 0.001
_POINT_COLUMNS = ("id", "name", "latitude", "longitude")


def distance_order() -> list[Column]:
    """Return sort keys that order pairs by distance rounded to the millimetre, breaking ties by smallest target id."""
    return [F.round("distance_m", 3), F.col("target_id")]


def nearest_name_matches(
    probes: DataFrame, targets: DataFrame, radius_m: float, max_edits: int
) -> DataFrame:
    """Return the nearest target within `radius_m` for each probe and each target name within `max_edits` of its own.

    Both inputs must have a unique `id` and non-null `name`, `latitude` and `longitude`. The result has `probe_id`,
    `target_id`, `name_edits` and `distance_m`.
    """
    width_m = radius_m * _CUBE_WIDTH_IN_RADII
    distinct_targets = targets.groupBy("name", "latitude", "longitude").agg(
        F.min("id").alias("id")
    )
    targets = _with_representatives(distinct_targets, width_m, _DENSE_CUBE_THRESHOLD)
    pairs = _join_by_name(
        _with_cubes(probes, radius_m + _MILLIMETRE, width_m),
        _keep_representatives(targets),
        max_edits,
    )
    pairs = pairs.withColumn("to_beat", F.lit(float(radius_m)))

    resolved_pairs = []
    while not (dense_targets := targets.dropna(subset="stand_in")).isEmpty():
        pairs = materialize(_prune_candidates(pairs, width_m))
        resolved_pairs.append(pairs.where("stand_in IS NULL"))
        width_m /= _SUBDIVISION_FACTOR
        targets = _with_representatives(
            dense_targets.selectExpr(*_POINT_COLUMNS, "stand_in AS parent"),
            width_m,
            _SUBDIVISION_THRESHOLD,
        )
        active_probes = pairs.selectExpr(
            *(f"probe_{column}" for column in _POINT_COLUMNS),
            "name_edits",
            "to_beat",
            "stand_in AS parent",
        )
        pairs = _with_distance(
            skew_join(
                active_probes,
                _prefix_point_columns(
                    "target",
                    _keep_representatives(targets),
                    "parent",
                    "cube",
                    "stand_in",
                ),
                "parent",
            )
        )

    within_radius = union_all([*resolved_pairs, pairs]).where(
        F.col("distance_m") <= radius_m
    )
    nearest = keep_first(within_radius, ["probe_id", "target_name"], distance_order())
    return nearest.select("probe_id", "target_id", "name_edits", "distance_m")


def _with_cubes(points: DataFrame, buffer_m: float, width_m: float) -> DataFrame:
    """Explode each point into one row per cube within `buffer_m` of it along all three axes."""
    for axis, coord_m in zip("xyz", cartesian_m(F.col("latitude"), F.col("longitude"))):
        cube_indices = F.sequence(
            F.floor((coord_m - buffer_m) / width_m),
            F.floor((coord_m + buffer_m) / width_m),
        )
        points = points.withColumn(axis, F.explode(cube_indices))
    return points.withColumn("cube", F.struct("x", "y", "z")).drop("x", "y", "z")


def _with_representatives(
    targets: DataFrame, width_m: float, density_threshold: int
) -> DataFrame:
    """Add each target's `cube` and, for dense (cube, name) groups, the representative's id as `stand_in`."""
    gridded_targets = _with_cubes(targets, 0.0, width_m)
    is_dense = (F.count("*") > density_threshold) & F.lit(width_m > _MILLIMETRE)
    representatives = (
        gridded_targets.groupBy("cube", "name")
        .agg(F.when(is_dense, F.min("id")).alias("stand_in"))
        .dropna()
    )
    return materialize(
        skew_join(gridded_targets, representatives, ["cube", "name"], "left")
    )


def _keep_representatives(targets: DataFrame) -> DataFrame:
    return targets.where("stand_in IS NULL OR stand_in = id")


def _prefix_point_columns(
    prefix: str, points: DataFrame, *other_columns: str
) -> DataFrame:
    return points.selectExpr(
        *(f"{column} AS {prefix}_{column}" for column in _POINT_COLUMNS), *other_columns
    )


def _join_by_name(probes: DataFrame, targets: DataFrame, max_edits: int) -> DataFrame:
    if max_edits:
        dense_cubes = materialize(_find_dense_cubes(targets))
        annotated_sides = (
            skew_join(points, dense_cubes, "cube", "left").fillna(0, "kept")
            for points in (probes, targets)
        )
        probes, targets = (
            _with_signatures(points.withColumn("sketch", _bigram_bitmap()), max_edits)
            for points in annotated_sides
        )
    else:
        probes, targets = (
            points.withColumn("block", F.xxhash64("cube", "name"))
            for points in (probes, targets)
        )
    probe_sketch, target_sketch = (
        f"{'sketch' if max_edits else '0'} AS {side}_sketch"
        for side in ("probe", "target")
    )
    targets = _prefix_point_columns(
        "target", targets, "block", "cube", "stand_in", target_sketch
    )
    # Prevent a broadcast join: Spark's size estimate ignores the rows added by exploding signatures.
    candidates = shuffle_join(
        _prefix_point_columns("probe", probes, "block", probe_sketch), targets, "block"
    )
    prefiltered = candidates.where(
        f"bit_count(probe_sketch ^ target_sketch) <= {4 * max_edits}"
    )
    scored = prefiltered.withColumn(
        "name_edits", F.levenshtein("probe_name", "target_name", max_edits)
    )
    return _with_distance(
        scored.where("name_edits >= 0")
        .drop("block", "probe_sketch", "target_sketch")
        .distinct()
    )


def _find_dense_cubes(targets: DataFrame) -> DataFrame:
    """Return each `cube` dense enough to need signatures, with the number of character classes to keep as `kept`."""
    dense_cubes = targets.groupBy("cube").count().where(F.col("count") > _CROWDED_ABOVE)
    density_level = F.ceil(F.log(float(_DENSITY_STEP), F.col("count") / _CROWDED_ABOVE))
    return dense_cubes.select(
        "cube",
        F.least(density_level, F.lit(_KEPT_CHARACTER_CLASSES))
        .cast("int")
        .alias("kept"),
    )


def _bigram_bitmap() -> Column:
    """Hash the character bigrams of the name into a 64-bit bitmap.

    An edit removes at most two bigrams and adds at most two, so it changes at most four bits.
    """

    def set_bit(bitmap: Column, bigram: Column) -> Column:
        return bitmap.bitwiseOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(bigram), 64)
            )
        )

    return F.aggregate(
        F.regexp_extract_all("name", F.lit("(?s)(?=(..)).")),
        F.lit(0).cast("bigint"),
        set_bit,
    )


def _with_signatures(points: DataFrame, max_edits: int) -> DataFrame:
    """Explode each point into one row per name signature, hashed with its cube into the blocking key `block`.

    Characters are bucketed into classes by code point. An edit affects at most two classes, so with `kept` more classes
    than the edits can affect, two matching names are identical when filtered to some choice of `kept` classes. Each
    choice gives one signature: 5, 15, 35 or 70 for two edits. Outside dense cubes no class is kept, so all names share
    one signature.
    """

    def build_masks_sql(num_kept: int) -> str:
        class_subsets = combinations(range(2 * max_edits + num_kept), num_kept)
        return f"array({', '.join(str(sum(1 << bit for bit in bits)) for bits in class_subsets)})"

    num_classes = 2 * max_edits + F.col("kept")
    masks = F.expr(
        f"array({', '.join(map(build_masks_sql, range(_KEPT_CHARACTER_CLASSES + 1)))})[kept]"
    )

    def is_in_mask(code_point: Column) -> Column:
        return F.getbit("mask", code_point % num_classes) == 1

    code_points = F.when(F.col("kept") > 0, F.transform(F.split("name", ""), F.ascii))
    exploded = points.withColumn("code_points", code_points).withColumn(
        "mask", F.explode(masks)
    )
    return exploded.withColumn(
        "block", F.xxhash64("cube", "mask", F.filter("code_points", is_in_mask))
    )


def _with_distance(pairs: DataFrame) -> DataFrame:
    coordinates = (
        F.col(f"{side}_{axis}")
        for side in ("probe", "target")
        for axis in ("latitude", "longitude")
    )
    return pairs.withColumn("distance_m", haversine_m(*coordinates))


def _prune_candidates(pairs: DataFrame, width_m: float) -> DataFrame:
    """Tighten the upper bound `to_beat` to the smallest distance so far, and prune targets and cubes beyond it."""
    probe_coords = cartesian_m(F.col("probe_latitude"), F.col("probe_longitude"))
    centre_offsets = (
        F.abs(coord_m / width_m - F.col(f"cube.{axis}") - 0.5)
        for axis, coord_m in zip("xyz", probe_coords)
    )
    cube_distance = (
        F.sqrt(
            sum(F.greatest(offset - 0.5, F.lit(0.0)) ** 2 for offset in centre_offsets)
        )
        * width_m
    )
    lower_bound = F.when(F.isnull("stand_in"), F.col("distance_m")).otherwise(
        cube_distance
    )
    is_within_bound = F.col("at_best") <= F.col("to_beat") + 2 * _MILLIMETRE
    min_distance = F.min("distance_m").over(
        Window.partitionBy("probe_id", "target_name")
    )
    candidates = pairs.withColumn("at_best", lower_bound).where(is_within_bound)
    return candidates.withColumn("to_beat", F.least("to_beat", min_distance)).where(
        is_within_bound
    )
