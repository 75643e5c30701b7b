"""Exact k-nearest-neighbour search over geographic points of any density.

No fixed radius suits both dense clusters and isolated points, so the search starts with one cell per group and
repeatedly subdivides it. It tracks pairs of cells, and prunes a pair once its probe cell is guaranteed enough
neighbours closer than anything in its target cell (Gray and Moore, "N-Body Problems in Statistical Learning",
2000). Each cell thus keeps only a few candidate cells at any density. Points with identical coordinates are grouped
into a single place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedhouse.functions.geo import cartesian_m, haversine_m
from feedhouse.operators.joins import force_shuffle_join, skew_join
from feedhouse.operators.nearby import distance_order
from feedhouse.operators.ranking import top_k_per_group
from feedhouse.sources.scratch import materialize

_INITIAL_CELL_WIDTH_M = 2.0**21
_SUBDIVISION_FACTOR = 4
# Once no cell has more places than this, subdivision stops and the final step pairs individual places.
_MAX_LEAF_PLACES = 32
_MILLIMETRE = 0.001


def nearest_points(points: DataFrame, k: int) -> DataFrame:
    """Return each point's `k` nearest neighbours in its group: `probe_id`, `rank` from 1, `target_id` and `distance_m`.

    `points` must have a unique `id` and non-null `group`, `latitude` and `longitude`. Distances are compared to the
    millimetre, with ties broken by smallest id. A point gets fewer than `k` rows only if its group is too small.
    """
    points = points.select(
        "id", F.struct("group", "latitude", "longitude").alias("place")
    )
    # Only the k smallest ids at a place can be neighbours. Keep one extra in case the probe itself is among them.
    ids_by_place = (
        top_k_per_group(points, ["place"], ["id"], k + 1)
        .groupBy("place")
        .agg(F.collect_list("id").alias("ids"))
    )
    places = materialize(
        ids_by_place.withColumns(dict(zip("xyz", cartesian_m(*_position("place")))))
    )

    targets = places.select(F.col("place").alias("target"), "ids")
    candidates = skew_join(
        _candidate_place_pairs(places, k + 1), targets, "target"
    ).select(
        F.col("probe").alias("place"),
        F.explode("ids").alias("target_id"),
        haversine_m(*_position("probe"), *_position("target")).alias("distance_m"),
    )
    top_candidates = top_k_per_group(candidates, ["place"], distance_order(), k + 1)
    entries = F.sort_array(F.collect_list(F.struct("rank", "target_id", "distance_m")))
    points_with_candidates = skew_join(
        points, top_candidates.groupBy("place").agg(entries.alias("entries")), "place"
    )
    neighbours = F.slice(
        F.filter("entries", lambda entry: entry["target_id"] != F.col("id")), 1, k
    )
    return points_with_candidates.select(
        "id", F.posexplode(neighbours).alias("index", "entry")
    ).select(
        F.col("id").alias("probe_id"),
        (F.col("index") + 1).alias("rank"),
        "entry.target_id",
        "entry.distance_m",
    )


def _position(place_col: str) -> tuple[Column, Column]:
    return F.col(f"{place_col}.latitude"), F.col(f"{place_col}.longitude")


def _candidate_place_pairs(places: DataFrame, num_neighbours: int) -> DataFrame:
    """Pair each `probe` place with every `target` place that may contain one of its `num_neighbours` nearest points."""
    cell, width_m, max_cell_size = (
        F.col("place.group"),
        _INITIAL_CELL_WIDTH_M,
        _MAX_LEAF_PLACES + 1,
    )
    pairs = places.select(cell.alias("probe"), cell.alias("target")).distinct()
    while max_cell_size > _MAX_LEAF_PLACES and width_m > _MILLIMETRE:
        child_cell = F.struct(
            "place.group",
            *(F.floor(F.col(axis) / width_m).alias(axis) for axis in "xyz"),
        )
        observation = Observation()
        cells = materialize(
            _cell_bounding_boxes(places, cell, child_cell).observe(
                observation, F.max("places").alias("most")
            )
        )
        pairs = materialize(
            _refine_cell_pairs(pairs, cells, num_neighbours), replacing=pairs
        )
        cell, width_m, max_cell_size = (
            child_cell,
            width_m / _SUBDIVISION_FACTOR,
            0 if cells.isEmpty() else observation.get["most"],
        )
    return _refine_cell_pairs(
        pairs,
        materialize(_cell_bounding_boxes(places, cell, F.col("place"))),
        num_neighbours,
    )


def _cell_bounding_boxes(places: DataFrame, parent: Column, cell: Column) -> DataFrame:
    """Compute the minimum bounding box of each cell's places, along with its point and place counts."""
    min_bounds, max_bounds = (
        [agg_func(axis).alias(f"{agg_func.__name__}_{axis}") for axis in "xyz"]
        for agg_func in (F.min, F.max)
    )
    box = F.struct(*min_bounds, *max_bounds, F.sum(F.size("ids")).alias("points"))
    cells = places.groupBy(parent.alias("parent"), cell.alias("cell"))
    return cells.agg(box.alias("box"), F.count("*").alias("places"))


def _refine_cell_pairs(
    pairs: DataFrame, cells: DataFrame, num_neighbours: int
) -> DataFrame:
    """Expand both sides of each pair into child cells, keeping the pairs that may contain a nearest neighbour.

    Each probe cell is evaluated in a single row against an array of its parent's target cells. This avoids sorting or
    materializing the unpruned cell pairs, which outnumber the retained ones hundreds of times over.
    """

    def get_child_cells(side: str) -> DataFrame:
        # Spark's size estimate ignores this join's fan-out, so force a shuffle to distribute the pairs first.
        return force_shuffle_join(cells.selectExpr(f"parent AS {side}", "cell", "box"))

    target_cells = pairs.join(get_child_cells("target"), "target").repartition("probe")
    candidates = target_cells.groupBy("probe").agg(
        F.collect_list(F.struct("cell", "box")).alias("rivals")
    )

    def get_axis_gaps(candidate: Column, axis: str) -> tuple[Column, Column]:
        probe, target = F.col("box"), candidate["box"]
        return (
            probe[f"min_{axis}"] - target[f"max_{axis}"],
            target[f"min_{axis}"] - probe[f"max_{axis}"],
        )

    def get_max_distances(candidate: Column) -> Column:
        max_distance = F.sqrt(
            sum(F.least(*get_axis_gaps(candidate, axis)) ** 2 for axis in "xyz")
        )
        return F.array_repeat(
            max_distance,
            F.least(candidate["box"]["points"], F.lit(num_neighbours)).cast("int"),
        )

    def is_within_bound(candidate: Column) -> Column:
        min_distance = F.sqrt(
            sum(
                F.greatest(*get_axis_gaps(candidate, axis), F.lit(0.0)) ** 2
                for axis in "xyz"
            )
        )
        return F.isnull("sure") | (min_distance <= F.col("sure") + 2 * _MILLIMETRE)

    # At least `num_neighbours` points lie within this distance. Null if the candidates have too few points in total.
    upper_bound = F.get(
        F.sort_array(F.flatten(F.transform("rivals", get_max_distances))),
        num_neighbours - 1,
    )
    probe_cells = (
        get_child_cells("probe")
        .join(candidates, "probe")
        .withColumn("sure", upper_bound)
    )
    return probe_cells.select(
        F.col("cell").alias("probe"),
        F.explode(F.filter("rivals", is_within_bound).cell).alias("target"),
    )
