"""DataFrame utilities shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.operators.joins import skew_join
from feedhouse.operators.ranking import keep_first
from feedhouse.sources.files import StoragePath
from feedhouse.sources.scratch import materialize

BROADCAST_BYTES = 16 * 2**20

# Approximate size of a row with a few numeric columns in a broadcast hash table.
_ROW_BYTES = 64
_MIN_BYTES_PER_CORE = 4 * 2**20


def is_broadcastable(table: DataFrame, payload: Column | int = 0) -> bool:
    """Check whether a materialised table fits in `BROADCAST_BYTES`. `payload` is the string and array bytes per row."""
    return (
        table.agg(F.sum(F.lit(_ROW_BYTES) + payload)).first()[0] or 0
    ) <= BROADCAST_BYTES


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "inner",
    payload: Column | int = 0,
) -> DataFrame:
    """Join a materialised table, using a broadcast join if it `is_broadcastable` and a shuffle join otherwise."""
    return (
        rows.join(F.broadcast(table), on, how)
        if is_broadcastable(table, payload)
        else skew_join(rows, table, on, how)
    )


def join_lookup(
    rows: DataFrame, key: Column, lookup_df: DataFrame, payload: Column | int = 0
) -> DataFrame:
    """Left-join a materialised lookup table whose `key` column is unique. `rows` may have any column names."""
    lookup_columns = [name for name in lookup_df.columns if name != "key"]
    keyed_df = rows.select(F.struct("*").alias("row"), key.alias("key"))
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in lookup_columns
    ]
    return lookup(keyed_df, lookup_df, "key", "left", payload).select(
        *passthrough_columns, *lookup_columns
    )


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition a single small file before expensive work, as it often has one row group and so runs as one task.

    Other inputs already have enough parallelism and are not shuffled.
    """
    spark = docs.sparkSession
    files = docs.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        len(files) == 1
        and StoragePath(spark, unquote(files[0])).extent().size
        < cores * _MIN_BYTES_PER_CORE
    ):
        return docs.repartition(cores)
    return docs


def document_key() -> Column:
    """Build a sort key from the id and text hash, which disambiguates null or reused ids. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("content")
    )


def collection_literal(value: object, data_type: str) -> Column:
    """Convert a list or dict to a single literal. `lit` would build an expression for each element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash `values` to a pseudo-random number in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def bounded_sample(df: DataFrame, column: str, size: int) -> DataFrame:
    """Sample at most `size` rows, selected and ordered by the hash of `column`, regardless of partitioning."""
    sample_key = deterministic_uniform(column, F.lit("sample"))
    oversample_fraction = (2 * size + 100) / max(df.count(), 1)
    return df.where(sample_key < oversample_fraction).orderBy(sample_key).limit(size)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, size: int
) -> DataFrame:
    """Sample at most `size` documents with distinct texts and non-null labels, as a `doc` struct and its `label`.

    Documents are deduplicated by id, keeping the largest label. Identical texts are also deduplicated before sampling,
    so duplicates neither displace other texts nor gain extra weight. Each text gets its majority label, with ties going
    to the larger label, and takes its other columns from the document with the smallest id.
    """
    labels_df = labels.select("doc_id", F.col(label).alias("label")).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    hashes_df = (
        docs.groupBy("doc_id")
        .agg(F.min(F.xxhash64("text")).alias("content"))
        .join(labels_df, "doc_id")
    )
    votes_df = hashes_df.groupBy("content", "label").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")
    )
    majority_label = F.max(F.struct("copies", "label"))["label"].alias("label")
    deduplicated_df = materialize(
        votes_df.groupBy("content").agg(F.min("doc_id").alias("doc_id"), majority_label)
    )
    candidates_df = docs.select(
        "doc_id", F.xxhash64("text").alias("content"), F.struct("*").alias("doc")
    )
    examples_df = candidates_df.join(
        F.broadcast(bounded_sample(deduplicated_df, "doc_id", size)),
        ["doc_id", "content"],
    )
    return keep_first(examples_df, ["doc_id"], [F.xxhash64("doc")]).select(
        "doc", "label"
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) intervals into a sorted `spans` array per document `key`."""
    window = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
    )
    numbered_df = flagged_df.withColumn("span_no", F.count_if("opens").over(window))
    merged_df = numbered_df.groupBy("key", "span_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of the spans returned by `merge_spans`."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
