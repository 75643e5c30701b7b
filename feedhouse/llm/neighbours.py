"""Approximate nearest neighbour search using an inverted file (IVF) index and adaptive dimension sampling.

Vectors are randomly rotated and stored in blocks of dimensions, one column per block. After rotation, the distance
over the first d of D dimensions estimates the full distance, so after each block a hypothesis test prunes candidates
that are unlikely to enter the query's top k (Gao and Long, "High-Dimensional Approximate Nearest
Neighbor Search: with Reliable and Efficient Distance Comparison Operations", 2023). The remaining candidates are
rescored on their original vectors, which tightens the search radius for the rest of the scan.

The index is clustered by inverted list. A search reads only the probed lists and shuffles them once.
"""

from __future__ import annotations

import io
import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.arrays import from_entries, from_matrix, to_matrix
from feedhouse.llm.tables import bounded_sample, collection_literal
from feedhouse.operators.ranking import keep_first, top_k_per_group
from feedhouse.sources.commits import CommitLog
from feedhouse.sources.files import ManagedFolder, StoragePath
from feedhouse.sources.scratch import materialize

_RESULT_DDL = "query_id bigint, vec_id bigint, score double"
_CALIBRATION_QUERIES = 200
_CHUNK_ROWS = 512
_LAYOUT_FILE = "_layout.npz"
_log = logging.getLogger(__name__)


class VectorIndex(NamedTuple):
    """A materialized table of vectors with their list assignments and dimension blocks, plus index metadata.

    `other_lengths` is the number of vectors excluded from the index because of a dimension mismatch.
    """

    table: DataFrame
    rotation: np.ndarray
    block_ends: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    probes: int
    other_lengths: int


def build_index(
    vectors: DataFrame,
    lists: int | None = None,
    block_dimensions: int = 16,
    target_recall: float = 0.98,
    sample_size: int = 20_000,
    dimensions: int | None = None,
) -> VectorIndex:
    """Build an index of every valid `embedding`, keyed by `vec_id`.

    Centroids are fitted on a sample of at most `max(sample_size, 2 * lists)` vectors. The index has `lists` inverted
    lists, unless the sample has fewer distinct vectors. The default is half the square root of the row count, capped
    to leave eight sampled vectors per list. Part of the sample is held out and searched by brute force to calibrate
    how many lists a query must probe to reach `target_recall`. If the table is too small to calibrate, all lists are
    probed.

    Rows with a null id are skipped, as are vectors that are null, all zero, or contain a null or non-finite value.
    Distances require equal lengths, so only vectors of length `dimensions` (by default the most common) are indexed,
    and the rest are reported. Duplicate ids keep their smallest vector. Empty input produces an empty index.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dim_counts = dict(valid_vectors.groupBy(F.size("embedding")).count().collect())
    dimensions = dimensions or min(
        dim_counts, key=lambda dim: (-dim_counts[dim], dim), default=1
    )
    row_count = dim_counts.pop(dimensions, 0)
    if dim_counts:
        _log.warning(
            "%d vectors are not indexed because their length is not %d.",
            sum(dim_counts.values()),
            dimensions,
        )
    valid_vectors = _deduplicate_vectors(valid_vectors, dimensions)

    lists = lists or max(min(math.isqrt(row_count) // 2 + 1, sample_size // 8), 1)
    sample = bounded_sample(
        valid_vectors, "vec_id", max(sample_size, 2 * lists)
    ).toArrow()["embedding"]
    sample = (
        to_matrix(sample).astype(np.float64)
        if len(sample)
        else np.zeros((1, dimensions))
    )
    holdout_size = min(
        _CALIBRATION_QUERIES, len(sample) // 2, max(len(sample) - lists, 0)
    )
    centroids = _fit_centroids(sample[holdout_size:], lists)
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimensions, dimensions))
    )[0]
    block_ends = np.array(
        [*range(block_dimensions, dimensions, block_dimensions), dimensions]
    )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in _iter_matrices(batches):
            yield chunk.append_column(
                "list_no", pa.array(_nearest_centroids(matrix, centroids), pa.int32())
            )

    def add_rotated_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in _iter_matrices(batches):
            for end, block in zip(
                block_ends,
                np.hsplit(_rotate(matrix, rotation).astype(np.float32), block_ends),
            ):
                chunk = chunk.append_column(f"block_{end}", from_matrix(block))
            yield chunk

    assigned = valid_vectors.mapInArrow(
        assign_lists, f"{valid_vectors.schema.toDDL()}, list_no int"
    )
    partitioned = assigned.repartitionByRange("list_no", "vec_id").sortWithinPartitions(
        "list_no"
    )
    schema = ", ".join(
        [assigned.schema.toDDL(), *(f"block_{end} array<float>" for end in block_ends)]
    )
    table = materialize(partitioned.mapInArrow(add_rotated_blocks, schema))
    list_counts = dict(table.groupBy("list_no").count().collect())
    list_sizes = np.array(
        [list_counts.get(list_id, 0) for list_id in range(len(centroids))]
    )
    num_probes = _calibrate_num_probes(sample, holdout_size, centroids, target_recall)
    return VectorIndex(
        table,
        rotation,
        block_ends,
        centroids,
        list_sizes,
        num_probes,
        sum(dim_counts.values()),
    )


def save_index(index: VectorIndex, folder: str) -> None:
    """Save the index for use by other applications, atomically replacing any previous index in `folder`."""
    root = StoragePath(index.table.sparkSession, folder)
    index_dir = ManagedFolder(root, "index")
    layout_buffer = io.BytesIO()
    commit_log = CommitLog(root / "commits")
    index.table.write.parquet(str(index_dir), mode="append")
    np.savez(layout_buffer, *index[1:])
    (index_dir / _LAYOUT_FILE).write_bytes(layout_buffer.getvalue())
    if not commit_log.commit(commit_log.last_number() + 1, {"folder": index_dir.name}):
        raise FileExistsError(f"Another index was saved to {root} at the same moment.")


def load_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load the latest committed index from `folder`."""
    root = StoragePath(spark, folder)
    commit_log = CommitLog(root / "commits")
    if not (latest_version := commit_log.last_number()):
        raise FileNotFoundError(f"{root} holds no finished index.")
    index_dir = root / commit_log.read(latest_version)["folder"]
    arrays = np.load(io.BytesIO((index_dir / _LAYOUT_FILE).read_bytes())).values()
    return VectorIndex(
        spark.read.parquet(str(index_dir)),
        *(array if array.ndim else int(array) for array in arrays),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 2.1,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and Euclidean distance `score`.

    Queries have the same schema and validation rules as indexed vectors. A query never matches its own id. Ties are
    broken by the smaller id, and a query gets fewer than `k` rows only if the index has no more. A higher `confidence`
    prunes less aggressively. Each task compares about `tile_rows` queries with as many vectors: short lists share a
    tile so that a query can reuse its search radius across them, while long or heavily probed lists are split.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    rotation = index.rotation
    block_ends = index.block_ends
    list_to_group = _partition_lists(index.list_sizes, tile_rows)
    requests = materialize(
        _build_probe_requests(
            index,
            _deduplicate_vectors(_filter_valid_vectors(queries), len(rotation)),
            k,
            list_to_group,
        )
    )
    request_counts = dict(requests.groupBy("shelf").count().collect())
    num_splits = {
        "segment": np.ceil(np.bincount(list_to_group, index.list_sizes) / tile_rows)
        .astype(int)
        .tolist(),
        "batch": [
            math.ceil(request_counts.get(group_id, 0) / tile_rows)
            for group_id in range(list_to_group.max() + 1)
        ],
    }

    def salt_and_replicate(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        """Hash each row to one split on its own axis of the list group's tile grid and replicate it along the other."""
        salted = df.withColumn(
            salt_col, F.pmod(F.hash(id_col), _at(num_splits[salt_col], "shelf"))
        )
        return salted.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), _at(num_splits[replica_col], "shelf") - 1)),
        )

    def scan(tile_vectors: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return _scan_tile(
            tile_vectors, tile_queries, rotation, block_ends, k, confidence
        )

    probed = index.table.where(
        F.col("list_no").isin(
            np.flatnonzero(np.isin(list_to_group, list(request_counts))).tolist()
        )
    )
    vectors = salt_and_replicate(
        probed.withColumn("shelf", _at(list_to_group.tolist(), "list_no")),
        "vec_id",
        "segment",
        "batch",
    )
    tile_key = ["shelf", "segment", "batch"]
    tiled_requests = salt_and_replicate(requests, "query_id", "batch", "segment")
    matches = (
        vectors.groupBy(*tile_key)
        .cogroup(tiled_requests.groupBy(*tile_key))
        .applyInArrow(scan, _RESULT_DDL)
    )
    return top_k_per_group(matches, ["query_id"], ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the recall@k of `search`, measured against an exhaustive scan of all lists with pruning disabled."""
    exact = search(
        index._replace(probes=len(index.centroids)), queries, k, confidence=math.inf
    )
    approx = search(index, queries, k).select(
        "query_id", "vec_id", F.lit(1.0).alias("found")
    )
    recall = (
        exact.join(approx, ["query_id", "vec_id"], "left")
        .fillna(0.0, "found")
        .agg(F.avg("found"))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def surviving_rows(
    blocks: list[np.ndarray],
    query_blocks: list[np.ndarray],
    radius: float,
    confidence: float,
    rows: np.ndarray,
) -> np.ndarray:
    """Return the `rows` that pass every per-block hypothesis test for being within `radius` of the query."""
    dimensions = sum(map(len, query_blocks))
    candidates = rows
    partial_sq_dists = np.zeros(len(rows))
    dims_scanned = 0
    for block, query_block in zip(blocks, query_blocks):
        differences = block[candidates] - query_block
        partial_sq_dists += np.einsum("ij,ij->i", differences, differences)
        dims_scanned += len(query_block)
        max_ratio = min(
            dims_scanned / dimensions * (1 + confidence / math.sqrt(dims_scanned)) ** 2,
            1,
        )
        within_bound = partial_sq_dists <= max_ratio * radius * radius
        candidates = candidates[within_bound]
        partial_sq_dists = partial_sq_dists[within_bound]
    return candidates


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    non_zero = F.exists("embedding", lambda value: value != 0)
    return (
        vectors.select(F.col("vec_id").cast("bigint"), "embedding")
        .dropna()
        .where(finite & non_zero)
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Keep one vector of length `dimensions` per id. Vectors are shuffled only if an id check finds duplicates."""
    vectors = vectors.where(F.size("embedding") == dimensions)
    is_unique = vectors.groupBy("vec_id").count().where("count > 1").isEmpty()
    return vectors if is_unique else keep_first(vectors, ["vec_id"], ["embedding"])


def _at(values: list[int], position: str) -> Column:
    return collection_literal(values, "array<int>")[F.col(position)]


def _rotate(points: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Rotate the points and clip them to the float32 range. Clipping can only reduce distances."""
    float32_max = float(np.finfo(np.float32).max)
    return np.clip(points @ rotation, -float32_max, float32_max)


def _iter_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for chunk in (
            batch.slice(start, _CHUNK_ROWS)
            for start in range(0, len(batch), _CHUNK_ROWS)
        ):
            yield chunk, to_matrix(chunk["embedding"]).astype(np.float64)


def _relative_squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, omitting each point's constant squared norm."""
    return (targets**2).sum(axis=1) - 2 * points @ targets.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))
    return np.concatenate(
        [
            _relative_squared_distances(chunk, centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    points = np.random.default_rng(0).permutation(np.unique(sample, axis=0))
    centroids = points[:count].copy()
    for _ in range(10):
        nearest = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _calibrate_num_probes(
    sample: np.ndarray, holdout_size: int, centroids: np.ndarray, recall: float
) -> int:
    """Return the number of lists to probe for the target recall@10, or all lists if the holdout is too small."""
    if holdout_size < _CALIBRATION_QUERIES:
        return len(centroids)
    list_ids = _nearest_centroids(sample, centroids)
    sq_norms = (sample**2).sum(axis=1)
    probe_depths = []
    list_ranks = (
        _relative_squared_distances(sample[:holdout_size], centroids)
        .argsort(axis=1)
        .argsort(axis=1)
    )
    for row in range(holdout_size):
        relative_dists = sq_norms - 2 * (sample @ sample[row])
        relative_dists[row] = math.inf
        probe_depths.append(
            list_ranks[row, list_ids[np.argpartition(relative_dists, 10)[:10]]]
        )
    return int(np.quantile(probe_depths, recall, method="higher")) + 1


def _partition_lists(list_sizes: np.ndarray, tile_rows: int) -> np.ndarray:
    """Assign each list to a list group (`shelf`): one long list, or several short lists that fit in one tile."""
    list_to_group, group_id, group_size = [], 0, 0
    for size in list_sizes.tolist():
        if size and group_size and group_size + size > tile_rows:
            group_id, group_size = group_id + 1, 0
        list_to_group.append(group_id)
        group_size += size
    return np.array(list_to_group, np.int32)


def _build_probe_requests(
    index: VectorIndex, queries: DataFrame, k: int, list_to_group: np.ndarray
) -> DataFrame:
    """Return one row per query and list group (`shelf`) with the `lists` to probe, nearest first.

    Additional lists are probed if the nearest ones contain too few vectors.
    """
    centroids = index.centroids
    list_sizes = index.list_sizes
    num_probes = index.probes

    def select_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in _iter_matrices(batches):
            ranked_lists = (
                _relative_squared_distances(matrix, centroids)
                .argsort(axis=1, kind="stable")
                .astype(np.int32)
            )
            probe_depths = np.maximum(
                (list_sizes[ranked_lists].cumsum(axis=1) <= k).sum(axis=1) + 1,
                num_probes,
            )
            rows, ranks = np.nonzero(np.arange(len(centroids)) < probe_depths[:, None])
            lists = ranked_lists[rows, ranks]
            request_keys, request_ids = np.unique(
                rows << 32 | list_to_group[lists], return_inverse=True
            )
            order = request_ids.argsort(kind="stable")
            requests = chunk.take(request_keys >> 32).append_column(
                "shelf", pa.array(request_keys.astype(np.int32))
            )
            yield requests.append_column(
                "lists",
                from_entries(request_ids[order], lists[order], len(request_keys)),
            )

    queries = queries.withColumnRenamed("vec_id", "query_id")
    return queries.mapInArrow(
        select_lists, f"{queries.schema.toDDL()}, shelf int, lists array<int>"
    )


def _scan_tile(
    vectors: pa.Table,
    queries: pa.Table,
    rotation: np.ndarray,
    block_ends: np.ndarray,
    k: int,
    confidence: float,
) -> pa.Table:
    """Return each query's top `k` in its lists, scanning in growing chunks pruned by the current k-th distance."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(vectors) and len(queries):
        vectors = vectors.sort_by([("list_no", "ascending"), ("vec_id", "ascending")])
        ids = vectors["vec_id"].to_numpy()
        list_ids = vectors["list_no"].to_numpy()
        embeddings = to_matrix(vectors["embedding"])
        blocks = [to_matrix(vectors[f"block_{end}"]) for end in block_ends]
        query_vectors = to_matrix(queries["embedding"]).astype(np.float64)
        rotated = zip(*np.hsplit(_rotate(query_vectors, rotation), block_ends[:-1]))
        requests = zip(
            queries["query_id"].to_pylist(),
            queries["lists"].to_pylist(),
            query_vectors,
            rotated,
        )
        for query_id, lists, query_vector, query_blocks in requests:
            rows = np.concatenate(
                [
                    np.arange(*np.searchsorted(list_ids, [list_id, list_id + 1]))
                    for list_id in lists
                ]
            )
            rows = rows[ids[rows] != query_id]
            top_rows = np.empty(0, np.int64)
            scores = np.empty(0)
            chunk_size = 4 * k
            while len(rows):
                radius = scores[-1] if len(top_rows) == k else math.inf
                # Add a tolerance so that float32 rounding of the blocks cannot prune ties or exact matches.
                radius += 1e-6 * (radius + np.linalg.norm(query_vector)) + 1e-40
                chunk = rows[:chunk_size]
                rows = rows[chunk_size:]
                chunk_size = 3 * chunk_size
                candidates = surviving_rows(
                    blocks, query_blocks, radius, confidence, chunk
                )
                top_rows = np.concatenate([top_rows, candidates])
                scores = np.concatenate(
                    [
                        scores,
                        np.sqrt(
                            ((embeddings[candidates] - query_vector) ** 2).sum(axis=1)
                        ),
                    ]
                )
                nearest = np.lexsort((ids[top_rows], scores))[:k]
                top_rows = top_rows[nearest]
                scores = scores[nearest]
            results.append(
                (np.full(len(top_rows), query_id, np.int64), ids[top_rows], scores)
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
