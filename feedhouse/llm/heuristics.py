"""Five common heuristic document filters and the text statistics they use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.tables import lookup, repartition_small_input
from feedhouse.sources.scratch import materialize

# Duplicates of a text are salted across this many join keys to avoid skew.
_NUM_SALTS = 4096


def compute_text_stats(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `doc_id`, `passthrough_cols` and statistics over the full text of each row, reading the text once.

    `n_words` and `n_distinct` count case-sensitive tokens split on ASCII whitespace, `n_capitals` the letters A to Z
    and `n_code_points` all characters. `has_symbols` flags any of #$%&*|, and `is_copy` flags a text whose SHA-256
    matches that of a document with a smaller id.

    Null text is treated as empty. Rows with the same id are not flagged as copies of each other. A row with a null id
    is never a copy or an original. Empty input returns no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    stats = repartition_small_input(docs).select(
        "doc_id",
        F.struct("doc_id", *passthrough_cols).alias("carried"),
        F.regexp_extract_all(text, F.lit(r"\S++"), 0).alias("words"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        F.length(text).cast("bigint").alias("n_code_points"),
        text.rlike(r"[#$%&*|]").alias("has_symbols"),
        F.struct(
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.pmod(F.xxhash64("doc_id"), _NUM_SALTS),
        ).alias("key"),
    )
    word_counts = {
        "n_words": F.size("words").cast("bigint"),
        "n_distinct": F.size(F.array_distinct("words")).cast("bigint"),
    }
    stats = materialize(stats.withColumns(word_counts).drop("words"))

    id_ranges = stats.groupBy("key").agg(
        F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")
    )
    id_ranges = id_ranges.withColumn(
        "original", F.min("lowest").over(Window.partitionBy("key.digest"))
    )
    duplicate_keys = materialize(
        id_ranges.where("highest > original").select("key", "original")
    )
    return lookup(stats, duplicate_keys, "key", "left", payload=48).select(
        *(
            "carried.*",
            "n_words",
            "n_distinct",
            "n_capitals",
            "n_code_points",
            "has_symbols",
        ),
        F.coalesce(F.col("doc_id") > F.col("original"), F.lit(False)).alias("is_copy"),
    )


def default_failure_conditions(
    min_words: int = 50, min_distinct_percent: int = 65, max_capitals_percent: int = 5
) -> dict[str, Column]:
    """Return each filter's failure condition over the output of `compute_text_stats`."""
    return {
        "short": F.col("n_words") < min_words,
        "repetitive": 100 * F.col("n_distinct")
        < min_distinct_percent * F.col("n_words"),
        "shouting": 100 * F.col("n_capitals")
        > max_capitals_percent * F.col("n_code_points"),
        "symbols": F.col("has_symbols"),
        "copy": F.col("is_copy"),
    }
