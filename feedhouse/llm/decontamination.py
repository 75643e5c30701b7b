"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only DataFrame functions.

Each window of a benchmark item is a set of shingles with their offsets. A document span that contains `needed` of
those n shingles must contain at least one of any n - needed + 1 of them, so only that many are joined, choosing the
rarest in the corpus (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Length and
positional filters prune most candidates, and the rest are verified against the shingle text rather than hashes.

The corpus is tokenized once. During that scan, a Bloom filter drops nearly all shingles absent from the benchmark,
regardless of the benchmark's size. The remaining shingles are counted and joined by hash, and their text is shuffled
only for documents that contain a prefix shingle.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.bloom import BloomFilter
from feedhouse.llm.tables import (
    join_lookup,
    total_span_length,
    document_key,
    lookup,
    merge_spans,
    repartition_small_input,
)
from feedhouse.operators.joins import skew_join
from feedhouse.sources.scratch import materialize

# A word is a sequence of lowercase letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]++"


class OverlapConfig(NamedTuple):
    """Settings for matching documents against benchmark items.

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter. It matches a document
    span that has at least the fraction `containment` of its shingles at the same offsets; 1 requires an exact match.
    `filter_bytes` caps the size of the Bloom filters and does not affect the result.
    """

    window_words: int = 10
    shingle_words: int = 4
    containment: float = 1.0
    filter_bytes: int = 2**23


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add `n_words`, the matched word ranges `hit_spans`, their total length `n_hit`, and the sorted `item_ids`.

    `benchmark` has `item_id` and `text`. Spans use zero-based word offsets and `end` is exclusive. ASCII letters are
    lowercased, and words are split on ASCII punctuation and whitespace. A null text has no words, and an item without
    words matches nothing. Items with a null id produce hits but are not listed, and duplicate items are listed once.
    Duplicate rows get the same result. Texts and items are never truncated. An empty corpus returns no rows, and an
    empty benchmark produces no hits.
    """
    lengths, hits = _find_overlaps(docs, benchmark, config)
    results = lengths.join(hits, "key", "left").select(
        "key",
        "n_words",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_spans", "item_ids")
        ),
    )
    payload = 32 * F.size("hit_spans") + 8 * F.octet_length(
        F.col("item_ids").cast("string")
    )
    return join_lookup(docs, document_key(), materialize(results), payload).withColumn(
        "n_hit", total_span_length("hit_spans")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows for which `find_contamination` reports a hit. Columns are unchanged."""
    contaminated_keys = materialize(
        _find_overlaps(docs, benchmark, config)[1].select("key")
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), document_key().alias("key"))
    return lookup(keyed_docs, contaminated_keys, "key", "anti").select("doc.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of every document, and the hit spans and item ids of the matching documents."""
    if (
        min(config.window_words, config.shingle_words) < 1
        or not 0 < config.containment <= 1
    ):
        raise ValueError(
            "Windows and shingles need at least one word, and containment must be above 0 and at most 1."
        )
    # Materialize the generated ids before they are read, so a task retry cannot change them.
    windows = materialize(
        _build_benchmark_windows(benchmark, config).withColumn(
            "window_no", F.monotonically_increasing_id()
        )
    )
    scanned = materialize(_scan(repartition_small_input(docs), windows, config))
    postings = scanned.where("shingle IS NOT NULL").withColumn(
        "token", F.xxhash64("shingle")
    )
    prefixes = materialize(_select_prefix_shingles(windows, postings))
    matches = materialize(
        _verify_matches(
            _filter_candidate_postings(postings, prefixes, config), prefixes, config
        )
    )

    spans = merge_spans(matches).withColumnRenamed("spans", "hit_spans")
    passage_items = prefixes.select("passage", "item_id").distinct()
    items = skew_join(
        matches.select("key", "passage").distinct(), passage_items, "passage"
    )
    items = items.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return scanned.select("key", "n_words").distinct(), spans.join(items, "key", "left")


def _tokenize(text_column: str) -> Column:
    lowered = F.translate(
        F.coalesce(F.col(text_column), F.lit("")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _word_ngrams(width: Column | int) -> Column:
    """Return the n-gram of `width` words starting at each position in `words`, or null where too few words remain."""

    def ngram_at(_: Column, index: Column) -> Column:
        return F.when(
            index + width <= F.size("words"),
            F.concat_ws(" ", F.slice("words", index + 1, width)),
        )

    return F.transform("words", ngram_at)


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each item's sliding windows, with their `shingles` of `width` words and the number `needed` to match."""
    items = benchmark.select("item_id", _tokenize("text").alias("words"))
    passages = F.array_distinct(
        F.array_compact(
            _word_ngrams(F.least(F.size("words"), F.lit(config.window_words)))
        )
    )
    windows = items.select("item_id", F.explode(passages).alias("passage")).withColumn(
        "words", F.split("passage", " ")
    )
    windows = windows.withColumn(
        "width", F.least(F.size("words"), F.lit(config.shingle_words))
    )
    windows = windows.select(
        "item_id",
        "passage",
        "width",
        F.array_compact(_word_ngrams(F.col("width"))).alias("shingles"),
    )
    return windows.withColumn(
        "needed",
        F.ceil(F.size("shingles") * Decimal(str(config.containment))).cast("int"),
    )


def _scan(docs: DataFrame, windows: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each corpus `shingle` that may be in the benchmark and its position, with at least one row per document."""
    widths = sorted(
        row.width for row in windows.select("width").distinct().collect()
    ) or [1]
    vocabulary = windows.select(F.explode("shingles")).select(
        F.xxhash64(F.split("col", " ")).alias("hash")
    )
    bloom_filter = BloomFilter.of(vocabulary, "hash", config.filter_bytes)
    tokenized = docs.select(
        document_key().alias("key"), _tokenize("text").alias("words")
    )
    # Unlike `_word_ngrams`, zipping shifted arrays supports codegen, which makes this pass twice as fast.
    shifted = (
        F.slice("words", offset + 1, F.size("words")).alias(str(offset))
        for offset in range(widths[-1])
    )
    n_words = F.size("words").cast("bigint").alias("n_words")
    ngrams = tokenized.select(
        "key",
        n_words,
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "run"),
    )
    ngrams = ngrams.withColumn(
        "width", F.explode(F.lit(widths)) if len(widths) > 1 else F.lit(widths[0])
    )

    def apply_to_ngram(combine: Callable[..., Column]) -> Column:
        words = [F.col(f"run.{index}") for index in range(widths[-1])]
        is_complete = {
            width: (F.col("width") == width) & words[width - 1].isNotNull()
            for width in widths
        }
        return F.coalesce(
            *(F.when(is_complete[width], combine(*words[:width])) for width in widths)
        )

    # Separate word columns hash the same as an array, so only shingles that pass the filter need to be concatenated.
    flagged = bloom_filter.flag(
        ngrams.withColumn("hash", apply_to_ngram(F.xxhash64)), "hash", "known"
    )
    shingle = F.when(F.col("known"), apply_to_ngram(partial(F.concat_ws, " "))).alias(
        "shingle"
    )
    position = F.col("position").cast("bigint")
    return flagged.where("known OR coalesce(position, 0) = 0").select(
        "key", "n_words", position, shingle
    )


def _select_prefix_shingles(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's prefix shingles to join on. Those absent from the corpus are rarest and match nothing."""
    shingles = windows.select(
        "window_no", "needed", F.posexplode("shingles").alias("offset", "shingle")
    )
    shingles = shingles.withColumn("token", F.xxhash64("shingle")).drop("shingle")
    shingle_counts = lookup(
        shingles, materialize(postings.groupBy("token").count()), "token"
    )
    # The prefix is every shingle except the `needed` - 1 most frequent.
    frequency_rank = F.row_number().over(
        Window.partitionBy("window_no").orderBy(F.desc("count"), "token", "offset")
    )
    prefixes = shingle_counts.withColumn("commonness", frequency_rank).where(
        "commonness >= needed"
    )
    return lookup(
        windows,
        materialize(prefixes.select("window_no", "offset", "token")),
        "window_no",
    ).drop("window_no")


def _filter_candidate_postings(
    postings: DataFrame, prefixes: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Flag possible prefix shingles as `in_prefix`, and keep all postings of documents that have at least one."""
    flagged = BloomFilter.of(prefixes, "token", config.filter_bytes).flag(
        postings, "token", "in_prefix"
    )
    return lookup(
        flagged, materialize(flagged.where("in_prefix").select("key").distinct()), "key"
    )


def _verify_matches(
    postings: DataFrame, prefixes: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each verified window match as a span of document words from `start` to `end` (exclusive)."""
    radius = max(config.window_words - config.shingle_words, 0)
    frame = Window.partitionBy("key").orderBy("position").rangeBetween(-radius, radius)
    # Deduplicate first, so the window frame holds a single copy of a document that appears in multiple rows.
    with_context = postings.distinct().withColumn(
        "nearby", F.collect_list(F.struct("position", "shingle")).over(frame)
    )
    payload = (config.shingle_words + 2) * F.octet_length("passage") + 16 * F.size(
        "shingles"
    )
    # Verify a passage only once, even if many items share it.
    distinct_prefixes = prefixes.drop("item_id").distinct()
    candidates = lookup(
        with_context.where("in_prefix").drop("shingle"),
        distinct_prefixes,
        "token",
        payload=payload,
    )

    start = F.col("position") - F.col("offset")
    size = F.size("shingles")
    min_overlap = F.col("needed")
    document_size = F.col("n_words") - F.col("width") + 1
    passes_length_filter = F.least(document_size, F.size("nearby")) >= min_overlap
    passes_position_filter = (
        F.least(start + size, document_size) - F.greatest(start, F.lit(0))
        >= min_overlap
    )
    expected = F.transform(
        "shingles",
        lambda text, i: F.struct((start + i).alias("position"), text.alias("shingle")),
    )
    is_contained = F.size(F.array_intersect(expected, "nearby")) >= min_overlap
    return candidates.where(
        passes_length_filter & passes_position_filter & is_contained
    ).select(
        "key",
        "passage",
        F.greatest(start, F.lit(0)).alias("start"),
        F.least(start + size + F.col("width") - 1, "n_words").alias("end"),
    )
