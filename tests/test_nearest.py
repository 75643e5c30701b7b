"""Tests for nearest competitors and master records. All businesses are fictional."""

import math
import random
import re

import pytest

from feedhouse.operators.nearest import nearest_points
from feedhouse.queries import analysis, matching, sql
from tests.compare import (
    assert_matches_sql,
    get_initial_plan,
    rows,
    measure_shuffle_bytes,
    table,
)
from tests.crawls import make_listing, write_crawl

POINTS_DDL = "id string, group bigint, latitude double, longitude double"


def haversine_metres(point_a, point_b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point[2:]) for point in (point_a, point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term), 1))
    )


def brute_force_neighbours(points, k: int) -> list[tuple]:
    neighbours = []
    for probe in points:
        candidates = (
            (round(haversine_metres(probe, p), 3), p[0])
            for p in points
            if p[1] == probe[1] and p != probe
        )
        neighbours += [
            (probe[0], rank, target)
            for rank, (_, target) in enumerate(sorted(candidates)[:k], start=1)
        ]
    return sorted(neighbours)


def test_knn_matches_brute_force_for_dense_clusters_ties_poles_and_isolated_points(
    spark, many_tasks
):
    rng = random.Random(0)
    positions = [(rng.gauss(10.8, 0.03), rng.gauss(106.7, 0.03)) for _ in range(500)]
    positions += [(10.8, 106.7)] * 300 + [
        (rng.gauss(21, 1e-5), rng.gauss(105.8, 1e-5)) for _ in range(150)
    ]
    positions += [
        (row / 1000, 50 + column / 1000) for row in range(-3, 4) for column in range(7)
    ]
    positions += [
        (90.0, 0.0),
        (90.0, 77.0),
        (89.9, -120.0),
        (-5.0, 179.999),
        (-5.0, -179.999),
        (-40.0, -70.0),
    ]
    rng.shuffle(positions)
    points = [
        (str(number), 2 + (number % 9 == 0), *position)
        for number, position in enumerate(positions)
    ]
    points += [
        ("alone", 4, 10.8, 106.7),
        ("one", 5, 10.8, 106.7),
        ("other", 5, -30.0, 20.0),
    ]
    neighbours = nearest_points(table(spark, POINTS_DDL, points), 5)
    assert rows(neighbours, "probe_id", "rank", "target_id") == brute_force_neighbours(
        points, 5
    )


def test_shuffle_size_scales_linearly_despite_location_skew(spark):
    def measure_shuffle(count: int) -> int:
        position = (
            f"if(id % 3 = 0, 0, rand({seed}) / 10) + {centre}"
            for seed, centre in ((1, 10.7), (99, 106.6))
        )
        points = (
            spark.range(count)
            .selectExpr("id", "2", *position)
            .toDF("id", "group", "latitude", "longitude")
        )
        return measure_shuffle_bytes(
            spark,
            lambda: nearest_points(points, 5)
            .write.format("noop")
            .mode("append")
            .save(),
        )

    assert measure_shuffle(40_000) < 5 * measure_shuffle(10_000)


def test_nearest_points_handles_empty_input(spark):
    assert rows(nearest_points(table(spark, POINTS_DDL, []), 5)) == []


@pytest.mark.parametrize(
    "query", [analysis.nearest_competitors, matching.consolidate_restaurants]
)
def test_query_matches_sql_on_larger_crawl(spark, data_root, query):
    data_dir = str(data_root / "sf0.1")
    assert_matches_sql(
        query(spark, data_dir), sql.build_statement(query.__name__), data_dir
    )


def test_master_record_takes_first_valid_value_per_field(spark, tmp_path):
    data_dir = write_crawl(
        tmp_path,
        primary_restaurants=[
            make_listing(
                "1",
                " ",
                "1 A",
                row_no=20,
                latitude="0",
                longitude="0",
                restaurant_rating="nan",
            ),
            make_listing(
                "1",
                " Phở Hòa",
                "2 B",
                row_no=30,
                latitude="10.5",
                longitude="999",
                restaurant_rating="words",
            ),
        ],
        secondary_restaurants=[
            make_listing(
                "10",
                "Pho Hoa",
                "1 a",
                row_no=1,
                latitude="10.7",
                longitude="106.6",
                restaurant_rating=None,
            ),
            make_listing(
                "9",
                "Hoa",
                "1 A",
                row_no=2,
                latitude="10.9",
                longitude="106.9",
                restaurant_rating="3.5",
            ),
            make_listing(
                "8", None, None, row_no=3, latitude=None, restaurant_rating=None
            ),
            make_listing(None, "Nameless", "3 C", row_no=4),
        ],
        primary_categories=[
            {"restaurant_id": "1", "merchant_category_id": value}
            for value in (None, "0", "7.0", "8")
        ],
    )
    assert rows(matching.consolidate_restaurants(spark, data_dir)) == [
        ("B_1", " Phở Hòa", "1 A", 10.7, 106.6, 3.5, 1, 1, 7, ["B_1", "F_10", "F_9"]),
        ("F_8", None, None, None, None, None, 1, 1, 1, ["F_8"]),
    ]


def test_cell_pairs_are_pruned_without_sorting(spark):
    points = spark.range(5000).selectExpr(
        "id", "2", "rand(1) / 10 + 10.7", "rand(99) / 10 + 106.6"
    )
    neighbours = nearest_points(points.toDF("id", "group", "latitude", "longitude"), 5)
    assert not re.search(r"(Sort|Window) \[.*at_worst", get_initial_plan(neighbours))
    assert neighbours.count() == 25_000
