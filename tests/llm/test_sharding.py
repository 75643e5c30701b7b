"""Test shard balance, sort order and contiguous slot numbering."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedhouse.llm import queries, sharding
from tests.compare import rows, table
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)


def assert_contiguous_slots(sharded_rows):
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def assert_balanced(sharded_rows, n_shards):
    shard_sizes = Counter()
    for row in sharded_rows:
        shard_sizes[row.shard] += row.size
    mean = shard_sizes.total() / n_shards
    tolerance = max(0.02 * mean, *(row.size for row in sharded_rows))
    assert sorted(shard_sizes) == list(range(n_shards)) and all(
        abs(size - mean) <= tolerance for size in shard_sizes.values()
    )


def test_shard_manifest_on_sample_corpus(spark, data_root):
    records = pq.read_table(data_root / "sf0.1" / "documents.parquet").to_pylist()
    manifest = queries.shard_manifest(spark, str(data_root / "sf0.1")).collect()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in records}
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    assert sorted(row[:4] for row in manifest) == expected
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(
        set(texts.values())
    )
    assert_contiguous_slots(manifest)
    assert_balanced(manifest, 8)


def test_splits_hot_key_and_preserves_sort_order(spark, many_tasks):
    rng = random.Random(0)
    records = [
        (n, 77 if n % 3 == 0 else rng.randrange(3000), rng.randint(1, 99))
        for n in range(30_000)
    ]
    input_df = table(spark, "doc_id bigint, grade int, bytes int", records)
    sharded_rows = sharding.assign_shards(
        input_df, 6, F.col("grade"), F.col("bytes")
    ).collect()
    ordered_keys = [
        (row.grade, row.doc_id)
        for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ]
    assert ordered_keys == sorted((grade, doc_id) for doc_id, grade, _ in records)
    shards_per_grade = Counter(
        grade for grade, _ in {(row.grade, row.shard) for row in sharded_rows}
    )
    assert [grade for grade, n_shards in shards_per_grade.items() if n_shards > 1] == [
        77
    ]
    assert_contiguous_slots(sharded_rows)
    assert_balanced(sharded_rows, 6)
    assert rows(
        sharding.assign_shards(
            input_df.repartition(7), 6, F.col("grade"), F.col("bytes")
        )
    ) == sorted(sharded_rows)


def test_distributes_heavily_duplicated_rows_across_shards_and_tasks(spark, many_tasks):
    input_df = spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS doc_id"
    )
    input_df = input_df.withColumn("text", F.col("doc_id").cast("string"))
    sharded_rows = (
        sharding.assign_shards(input_df, 8)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows(input_df))
    assert max(Counter(row.task for row in sharded_rows).values()) < 15_000
    assert_contiguous_slots(sharded_rows)
    assert_balanced(sharded_rows, 8)


def test_assigns_slots_in_parallel_for_large_shard(spark, many_tasks):
    input_df = spark.range(20_000).toDF("doc_id")
    sharded_df = sharding.assign_shards(
        input_df, 1, F.col("doc_id"), F.lit(1), tolerance=1, range_size=100
    )
    assert sharded_df.where("slot != doc_id").isEmpty()
    partition_counts_df = sharded_df.groupBy(F.spark_partition_id()).agg(
        F.count("slot").alias("rows")
    )
    assert max(rows(partition_counts_df, "rows")) < (5000,)


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    records = [
        (1, None, None, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "a"),
        (4, "x" * 500_000),
    ]
    sharded_df = sharding.assign_shards(
        with_conflicting_columns(documents(spark, records), "shard", "SIZE"), 8
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    reloaded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(reloaded_df, "doc_id", "size") == [
        (None, 2),
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (4, 500_001),
    ]
    assert rows(reloaded_df, "doc_id", "text") == rows(
        documents(spark, records), "doc_id", "text"
    )
    assert_contiguous_slots(reloaded_df.collect())
    assert_columns_preserved(reloaded_df)
    assert rows(sharding.assign_shards(documents(spark, []), 8)) == []
