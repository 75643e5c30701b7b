"""Test approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedhouse.llm import neighbours, queries
from feedhouse.llm.neighbours import (
    build_index,
    load_index,
    measure_recall,
    save_index,
    search,
    surviving_rows,
)
from tests.compare import assert_same_rows, get_final_plan, rows, table
from tests.llm.corpus import with_conflicting_columns

VECTORS_DDL = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(points: np.ndarray, query_ids) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ][:10]
        results += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return results


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_recall_on_sample_embeddings(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    points = np.array(embeddings["embedding"].to_pylist())
    actual = rows(queries.nearest_neighbours(spark, str(data_root / "sf0.1")))
    expected = brute_force_neighbours(points, range(0, len(points), 100))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(points[row[0]], points[row[2]]) for row in actual]
    )


def test_clustered_data_needs_few_probes_and_skew_splitting_preserves_ties(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 40))[rng.integers(12, size=1500)] * 3 + rng.normal(
        size=(1500, 40)
    )
    points[::3] = points[0]
    vectors = table(spark, VECTORS_DDL, enumerate(points.tolist()))
    index = build_index(vectors)
    query_vectors = vectors.where("vec_id % 20 = 0")
    assert index.list_sizes.sum() == 1500 and index.probes < len(index.centroids) / 2

    actual = rows(search(index, query_vectors, tile_rows=16))
    expected = brute_force_neighbours(points, range(0, 1500, 20))
    assert_same_rows(
        [row for row in actual if row[0] % 3 == 0],
        [row for row in expected if row[0] % 3 == 0],
    )
    assert recall(actual, expected) >= 0.9
    assert measure_recall(index, query_vectors) == pytest.approx(
        recall(actual, expected)
    )


def test_prunes_distant_candidates_before_reading_last_block():
    class BlockSpy:
        def __getitem__(self, indices):
            self.read = len(indices)
            return points[indices, 16:]

    rng = np.random.default_rng(0)
    points = rng.normal(size=(1000, 64)) * np.where(np.arange(1000) < 10, 1, 4)[:, None]
    radius = np.linalg.norm(points[:10], axis=1).max() + 1e-9
    last_block = BlockSpy()
    remaining = surviving_rows(
        [points[:, :16], last_block],
        [np.zeros(16), np.zeros(48)],
        radius,
        2.1,
        np.arange(1000),
    )
    assert remaining.tolist() == list(range(10)) and last_block.read < 20


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    records = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (3, [4.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = with_conflicting_columns(
        table(spark, VECTORS_DDL, [*records, *enumerate(invalid_embeddings, 10)]),
        "score",
        "list_no",
    )
    result_df = search(
        build_index(vectors, lists=3, block_dimensions=1), vectors.where("vec_id != 3")
    )
    assert_same_rows(
        rows(result_df),
        [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (2, 1, 1, 3.0), (2, 2, 3, math.sqrt(18))],
    )


def test_search_radius_shrinks_within_inverted_list(monkeypatch):
    calls = []

    def spy_surviving_rows(blocks, query_blocks, radius, confidence, candidates):
        remaining = surviving_rows(blocks, query_blocks, radius, confidence, candidates)
        calls.append((radius, len(remaining)))
        return remaining

    monkeypatch.setattr(neighbours, "surviving_rows", spy_surviving_rows)
    points = np.random.default_rng(0).normal(size=(4000, 32))
    columns = {
        "embedding": points,
        "block_16": points[:, :16],
        "block_32": points[:, 16:],
    }
    vectors = pa.table(
        {"vec_id": range(4000), "list_no": [0] * 4000}
        | {name: [*values] for name, values in columns.items()}
    )
    query_vectors = pa.table(
        {"query_id": [0], "lists": [[0]], "embedding": [points[0]]}
    )
    result = neighbours._scan_tile(
        vectors, query_vectors, np.eye(32), np.array([16, 32]), 10, 2.1
    )
    assert result["vec_id"].to_pylist() == [
        row[2] for row in brute_force_neighbours(points, [0])
    ]
    radii, remaining_counts = zip(*calls)
    assert (
        list(radii) == sorted(set(radii), reverse=True)
        and len(radii) > 3
        and sum(remaining_counts) < 200
    )


def test_saved_index_has_requested_list_count_and_is_scanned_once(spark, tmp_path):
    points = np.random.default_rng(0).normal(size=(6000, 4))
    vectors = table(
        spark, VECTORS_DDL, [*enumerate(points.tolist()), (-1, [1.0]), (-2, [1.0, 2.0])]
    )
    with pytest.raises(FileNotFoundError):
        load_index(spark, str(tmp_path))
    save_index(build_index(vectors, lists=5000, sample_size=100), str(tmp_path))
    index = load_index(spark, str(tmp_path))
    assert (len(index.centroids), index.list_sizes.sum(), index.other_lengths) == (
        5000,
        6000,
        2,
    )
    result_df = search(index, vectors.where("vec_id % 100 = 0"))
    assert get_final_plan(result_df).count("FileScan parquet [vec_id") == 1
    assert (
        recall(rows(result_df), brute_force_neighbours(points, range(0, 6000, 100)))
        >= 0.9
    )


@pytest.mark.parametrize(("scale", "shift"), [(1e100, 0), (1e-100, 0), (1, 1e9)])
def test_single_precision_blocks_preserve_neighbours_at_extreme_magnitudes(
    spark, scale, shift
):
    points = np.random.default_rng(0).normal(size=(300, 8)) * scale + shift
    vectors = table(spark, VECTORS_DDL, enumerate(points.tolist()))
    actual = rows(
        search(build_index(vectors), vectors.where("vec_id < 20")),
        "query_id",
        "rank",
        "vec_id",
    )
    assert actual == [row[:3] for row in brute_force_neighbours(points, range(20))]


def test_empty_table_returns_no_neighbours(spark):
    vectors = table(spark, VECTORS_DDL, [])
    assert rows(search(build_index(vectors), vectors)) == []
