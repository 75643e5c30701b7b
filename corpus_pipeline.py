"""Build training shards from crawled documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output, and the directory containing the `labels` and `benchmark`
tables. All stages except the last preserve the input columns, regardless of their names. Every stage processes the
full text without truncation and accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm import decontamination, mixing, near_duplicates, quality, sharding
from feedhouse.llm.queries import (
    DECISION_THRESHOLD,
    NUM_SHARDS,
    balanced_mixture,
    read_table,
)
from feedhouse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on `labels`. Null text is scored as an empty string.

    All documents are kept unless the training data contains both positive and negative examples.
    """
    model = quality.fit_quality(
        docs, read_table(spark, sf_dir, "labels"), metadata=["n_chars"]
    )
    if model.machine is None:
        return docs
    scored = quality.score_quality(_with_original_row(docs, "text", "n_chars"), model)
    return scored.where(F.col("score") >= DECISION_THRESHOLD).select("original.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no words or a null id are not clustered."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item. Null text is kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and languages and upsample small ones. Rows with null or blank text are dropped."""
    mixture = balanced_mixture(
        _with_original_row(docs, "doc_id", "text", "lang", "source"), outputs=["copies"]
    )
    return mixing.repeat_documents(
        mixture.documents.select("original", "copies")
    ).select("original.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `size`, `shard` and `slot`. Every row gets a slot, including duplicates and rows without text.

    Upsampled copies are interleaved evenly within their shard so that training does not read them consecutively.
    """
    return sharding.assign_shards(docs, NUM_SHARDS, interleave=True)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each stage's output is materialized as Parquet in the shared checkpoint folder. A checkpoint is roughly the size
    of the corpus, so it is cleaned up as soon as the next one is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replacing=docs)
    return docs


def _with_original_row(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select `input_columns` plus the full row as a struct, so an operator's output columns cannot overwrite it."""
    return docs.select(*input_columns, F.struct("*").alias("original"))
