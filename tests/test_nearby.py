"""Tests for fuzzy name matching in dense areas. All names are synthetic."""

import random

import pytest

from feedhouse.operators.nearby import nearest_name_matches
from tests.compare import measure_shuffle_bytes
from tests.test_operators import assert_nearest_matches_brute_force


@pytest.mark.parametrize("crowded_above", [8, 10_000])
def test_signatures_and_sketches_have_no_false_negatives(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr("feedhouse.operators.nearby._CROWDED_ABOVE", crowded_above)
    rng = random.Random(0)
    alphabet = "abcdefghik \n😋鍋"
    names = ["".join(rng.choices(alphabet, k=rng.randint(1, 24))) for _ in range(40)]

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", rng.choice(alphabet)])
                + name[index + rng.randrange(2) :]
            )
        return name

    def make_points():
        return [
            (add_typos(name), 10.8 + rng.random() / 2000, 106.7) for name in names * 2
        ]

    assert_nearest_matches_brute_force(spark, make_points(), make_points())


def test_shuffle_size_scales_linearly_with_point_density(spark):
    def measure_shuffle(count: int) -> int:
        position = (
            "10.8 + rand(1) / 50 AS latitude",
            "106.7 + rand(99) / 50 AS longitude",
        )
        points = spark.range(count, numPartitions=1).selectExpr(
            "id", "md5(string(id)) AS name", *position
        )
        return measure_shuffle_bytes(
            spark, lambda: nearest_name_matches(points, points, 250, 2).collect()
        )

    assert measure_shuffle(3000) < 15 * measure_shuffle(200)


@pytest.mark.parametrize("crowded_above", [30, 2, 1])
def test_signatures_of_every_length_find_all_fuzzy_matches(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr("feedhouse.operators.nearby._CROWDED_ABOVE", crowded_above)
    rng = random.Random(1)

    def make_colocated_points():
        return [
            ("".join(rng.choices("abcdefgh", k=rng.randint(3, 6))), 10.8, 106.7)
            for _ in range(100)
        ]

    assert_nearest_matches_brute_force(
        spark, make_colocated_points(), make_colocated_points()
    )


def test_shuffle_size_does_not_spike_at_dense_cell_threshold(spark, monkeypatch):
    monkeypatch.setattr("feedhouse.operators.nearby._CROWDED_ABOVE", 1024)

    def measure_shuffle(count: int) -> int:
        position = "10.8D AS latitude", "106.7D AS longitude"
        points = spark.range(count, numPartitions=1).selectExpr(
            "id", "md5(string(id)) AS name", *position
        )
        return measure_shuffle_bytes(
            spark, lambda: nearest_name_matches(points, points, 250, 2).collect()
        )

    assert measure_shuffle(1050) < 3 * measure_shuffle(1000)
