"""Test DataFrame operators against plain Python references, using the query plans of large tables."""

import math
import random
from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedhouse.operators import joins, numbering, quantiles, ranking
from feedhouse.operators.components import connected_components
from feedhouse.operators.filtering import drop_incomplete
from feedhouse.operators.nearby import nearest_name_matches
from feedhouse.operators.profiling import duplicate_key_profile
from feedhouse.operators.similar_sets import similar_sets
from feedhouse.schemas import Table
from tests.compare import assert_same_rows, rows, table

pytestmark = pytest.mark.usefixtures("many_tasks")


def names(spark, values):
    return table(spark, "position bigint, name string", enumerate(values))


def test_recode_allows_null_targets_and_is_not_transitive(spark):
    mapping_df = table(spark, "old string, new string", [("a", "b"), ("b", None)])
    recoded_df = joins.recode(names(spark, ["a", "b", "A", None]), "name", mapping_df)
    assert rows(recoded_df) == [(0, "b"), (1, None), (2, "A"), (3, None)]


def test_foreign_key_checks_ignore_duplicate_and_null_parent_keys(spark):
    child_df = names(spark, ["a", "b", None])
    parent_df = names(spark, ["a", "a", None])
    flagged_df = joins.flag_references(child_df, parent_df, "name", "known")
    assert rows(flagged_df) == [(0, "a", True), (1, "b", False), (2, None, False)]
    assert rows(joins.drop_orphans(child_df, parent_df, "name")) == [(0, "a")]
    assert rows(joins.repair_foreign_key(child_df, parent_df, "name", "?")) == [
        (0, "a"),
        (1, "?"),
        (2, "?"),
    ]


def test_drop_incomplete_keeps_empty_strings(spark):
    assert rows(drop_incomplete(names(spark, ["", None, "NA"]), ["name"])) == [
        (0, ""),
        (2, "NA"),
    ]


def test_keep_first_and_top_k(spark):
    letters_df = names(spark, "babca")
    assert rows(ranking.keep_first(letters_df, ["name"], ["position"])) == [
        (0, "b"),
        (1, "a"),
        (3, "c"),
    ]
    assert rows(ranking.top_k(letters_df, [F.desc("name"), "position"], 2)) == [
        (1, 3, "c"),
        (2, 0, "b"),
    ]


@pytest.mark.parametrize(
    ("counts", "stays"),
    [({"?": 50, "a": 10}, True), ({"?": 51, "a": 10}, False), ({"?": 9}, True)],
)
def test_placeholder_is_suppressed_only_when_strictly_dominant(spark, counts, stays):
    result_df = ranking.suppress_dominant(
        table(spark, "name string, n int", counts.items()), F.col("name") == "?", "n", 5
    )
    assert (("?",) in rows(result_df, "name")) == stays


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_row_numbers_have_no_gaps(spark, size):
    values = random.Random(0).sample(range(-(10**9), 10**9), size)
    numbered_df = numbering.number_rows(
        table(spark, "value bigint", zip(values)), [F.desc("value")], "id"
    )
    assert rows(numbered_df, "id", "value") == list(
        enumerate(sorted(values, reverse=True), start=1)
    )


def test_ids_by_sort_uses_code_point_order(spark):
    sorted_names = [
        "😋",
        "Ａ",
        "thành phố thủ đức",
        "quận đống đa",
        "quận tây hồ",
        "quận 2",
        "quận 10",
        "Unknown",
        None,
    ]
    assert rows(
        numbering.ids_by_sort(names(spark, sorted_names * 2), "name", "id")
    ) == list(enumerate(sorted_names, start=1))


def test_ids_by_first_seen(spark):
    numbered_df = numbering.ids_by_first_seen(
        names(spark, "cacb"), "name", "position", "id"
    )
    assert rows(numbered_df) == [(1, "c"), (2, "a"), (3, "b")]


def test_ids_by_frequency_keeps_reserved_ids_for_absent_values(spark):
    observed_df = names(spark, [*"????zzzyyxxb", None])
    numbered_df = numbering.ids_by_frequency(
        observed_df, "name", "id", "n", {"a": 1, "b": 2}, "?"
    )
    assert rows(numbered_df) == [
        ("?", 0, 4),
        ("a", 1, 0),
        ("b", 2, 1),
        ("x", 4, 2),
        ("y", 5, 2),
        ("z", 3, 3),
    ]


def test_extend_dimension_is_idempotent(spark):
    observed_df = names(spark, [*"zbba", None])
    dimension_df = table(spark, "name string, id bigint", [("b", 2), ("k", 41)])
    extended_df = numbering.extend_dimension(
        observed_df, "name", dimension_df, "id", "n"
    )
    assert rows(extended_df) == [
        ("a", 42, True, 1),
        ("b", 2, False, 2),
        ("k", 41, False, 0),
        ("z", 43, True, 1),
    ]
    assert (
        rows(
            numbering.extend_dimension(
                observed_df, "name", extended_df, "id", "n"
            ).where("is_new")
        )
        == []
    )
    assert rows(
        numbering.extend_dimension(
            observed_df, "name", dimension_df.limit(0), "id", "n"
        ),
        "id",
    ) == [(1,), (2,), (3,)]


def test_duplicate_keys_with_nulls_in_different_columns_conflict(spark):
    table_def = Table(
        "t", "row_no bigint, id string, a string, b string", "id", ("row_no",)
    )
    records = [
        (1, "k", "x", None),
        (2, "k", None, "x"),
        (3, "m", None, None),
        (4, "m", None, None),
        (5, None, "", ""),
    ]
    assert rows(
        duplicate_key_profile({table_def: table(spark, table_def.ddl, records)})
    ) == [("t", 5, 1, 2, 2, 2, 1)]


def test_exact_quantiles_with_group_spanning_many_partitions(spark):
    rng = random.Random(0)
    groups = {
        "hot": [rng.randrange(900) / 7 for _ in range(3000)],
        "one": [4.0],
        "two": [1.0, 2.0],
        "same": [3.0] * 9,
    }
    records = [
        (group, value) for group, values in groups.items() for value in values
    ] + [("one", None), (None, 1.0)]
    levels = {"least": 0.0, **quantiles.QUARTILES, "most": 1.0}
    result_df = quantiles.exact_quantiles(
        table(spark, "g string, v double", records), "g", "v", levels
    )
    expected = [
        (g, len(v), *map(float, np.quantile(v, list(levels.values()))))
        for g, v in groups.items()
    ]
    assert_same_rows(rows(result_df), expected)


def test_box_plot_whiskers_never_lie_inside_iqr(spark):
    records = [("a", float(v)) for v in (1, 2, 3, 4, 100)] + [
        ("b", float(v)) for v in (0, 100, 100, 100)
    ]
    stats_df = quantiles.box_stats(
        table(spark, "g string, v double", records), "g", "v"
    )
    assert rows(stats_df) == [
        ("a", 5, 2, 3, 4, 1, 4, 1),
        ("b", 4, 75, 100, 100, 75, 100, 1),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((399, leaf) for leaf in range(100, 399)),
        (900, 900),
        (901, None),
    ]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(160)]
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [
            component for component in components if component not in overlapping
        ] + [edge.union(*overlapping) - {None}]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert rows(connected_components(table(spark, "a int, b int", edges))) == sorted(
        expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(1)
    sets = []
    for size in [*range(3, 40), 63, 64, 65, 130, 400]:
        base = [f"item {item}" for item in rng.sample(range(20 * size), size)]
        half, third = (size + 1) // 2, size // 3
        perturbed = base[third:] + [f"new {size} {item}" for item in range(third)]
        sets += [
            base,
            base,
            base[:half],
            base[: half - 1],
            perturbed,
            [*base[:4], "tea", "rice"],
        ]
    sides = {
        True: dict(enumerate(map(set, sets))),
        False: dict(enumerate(map(set, sets), start=1000)),
    }
    records = [
        (is_left, id_, item)
        for is_left, side in sides.items()
        for id_, items in side.items()
        for item in items
    ]
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in product(
            sides[True].items(), sides[False].items()
        )
        if min(len(left), len(right)) >= 5
        and len(left & right) / len(left | right) >= threshold
    ]
    result_df = similar_sets(
        table(spark, "is_left boolean, id int, item string", records),
        threshold,
        min_size=5,
    )
    assert_same_rows(rows(result_df), expected)


@cache
def edit_distance(one, other):
    prev_row = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        curr_row = [i]
        for j, other_char in enumerate(other):
            curr_row.append(
                min(
                    curr_row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (char != other_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def great_circle_metres(one, other):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6_371_000
        * math.asin(math.dist(to_unit_vector(*one), to_unit_vector(*other)) / 2)
    )


def assert_nearest_matches_brute_force(spark, probes, targets):
    probes, targets = (
        [(id_, *point) for id_, point in enumerate(side)] for side in (probes, targets)
    )
    candidates = defaultdict(list)
    for (probe_id, probe_name, *probe_coords), (
        target_id,
        target_name,
        *target_coords,
    ) in product(probes, targets):
        if (edits := edit_distance(probe_name, target_name)) <= 2 and (
            distance := great_circle_metres(probe_coords, target_coords)
        ) <= 50:
            candidates[probe_id, target_name].append(
                (round(distance, 3), target_id, edits)
            )
    schema = "id int, name string, latitude double, longitude double"
    result_df = nearest_name_matches(
        table(spark, schema, probes),
        table(spark, schema, targets),
        radius_m=50,
        max_edits=2,
    )
    expected = sorted(
        (probe_id, *min(matches)[1:]) for (probe_id, _), matches in candidates.items()
    )
    assert rows(result_df, "probe_id", "target_id", "name_edits") == expected


def test_nearest_name_matches_in_dense_area_at_pole_and_across_antimeridian(spark):
    rng = random.Random(0)

    def generate_points():
        mall = [(10.8 + rng.randrange(9) / 90_000, 106.7) for _ in range(200)]
        street = [
            (10.8 + rng.random() / 400, 106.7 + rng.random() / 400) for _ in range(100)
        ]
        pole = [(90 - rng.random() / 2000, rng.uniform(-180, 180)) for _ in range(30)]
        antimeridian = [
            (5.0, rng.choice([-1, 1]) * (180 - rng.random() / 2000)) for _ in range(30)
        ]
        locations = mall + street + pole + antimeridian
        return [
            ("".join(rng.choices("abcdeh😋鍋", k=rng.randint(2, 6))), *location)
            for location in locations
        ]

    assert_nearest_matches_brute_force(spark, generate_points(), generate_points())


def test_nearest_name_matches_in_dense_same_name_clusters(spark):
    rng = random.Random(0)

    def generate_cluster(names, count, stddev_deg):
        return [
            (
                rng.choice(names),
                rng.gauss(10.8, stddev_deg),
                rng.gauss(106.7, stddev_deg),
            )
            for _ in range(count)
        ]

    targets = (
        generate_cluster(["pho", "com"], 1500, 1e-4)
        + generate_cluster(["pho"], 500, 1e-6)
        + generate_cluster(["pho"], 200, 1e-12)
    )
    probes = (
        generate_cluster(["pho", "ph", "bun cha"], 200, 4e-4)
        + generate_cluster(["pho"], 50, 1e-6)
        + generate_cluster(["pho"], 5, 1e-9)
    )
    assert_nearest_matches_brute_force(spark, probes, targets)
