"""Line-level deduplication: remove runs of lines that occurred earlier in the corpus.

Uses winnowing (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003) over
line hashes. A window is the shortest run starting or ending at a line that is long enough to be removed, and its
minimum line hash is its fingerprint. Identical windows select the same line, so every duplicate run has a repeated
fingerprint. Each occurrence of such a fingerprint is extended in both directions to its enclosing windows. Each window
is joined only to its first occurrence, avoiding an all-pairs join, and overlapping matches are merged into full runs.

Boilerplate is often shorter than any window, so it is detected by the document frequency of each line instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.tables import (
    join_lookup,
    total_span_length,
    document_key,
    merge_spans,
    repartition_small_input,
)
from feedhouse.operators.joins import skew_join
from feedhouse.operators.ranking import keep_first
from feedhouse.sources.scratch import materialize


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    min_documents: int | None = None,
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` lines or `min_chars` characters from `text`, keeping the first.

    If `min_documents` is set, a line found in at least that many documents is boilerplate, and all but its first
    occurrence are removed regardless of length. To preserve short lines in code and other structured text, this excludes
    lines without a letter and everything up to a document's last line indented by a tab or two spaces.

    Occurrences are ordered by document id, then by line number. Adds `removed_runs`, the removed line ranges (0-based,
    `end` exclusive), `n_removed`, the number of lines in them, and `n_boilerplate`, the number of those lines that are
    outside any duplicate run.

    Lines are compared after trimming spaces, tabs and carriage returns. Blank lines neither count toward nor interrupt
    a run; those between a removed line and the next are removed with it. Null text stays null, and a text with all its
    lines removed becomes empty. Duplicate rows count as one document and get the same result; null ids sort first.
    Texts are never truncated, and empty input returns no rows.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("A run needs at least one line and one character.")
    fingerprinted = materialize(
        _fingerprint_documents(repartition_small_input(docs), min_lines, min_chars)
    )
    duplicates = _find_duplicate_spans(
        _extend_matches(
            fingerprinted, _find_repeated_fingerprints(fingerprinted), min_lines
        )
    )
    runs = materialize(merge_spans(duplicates)).withColumn(
        "n_boilerplate", F.lit(0).cast("bigint")
    )
    if min_documents is not None:
        merged = merge_spans(
            runs.select("key", F.inline("spans")).union(
                _find_duplicate_boilerplate(fingerprinted, min_documents)
            )
        )
        merged = merged.join(
            runs.select("key", total_span_length("spans").alias("in_runs")),
            "key",
            "left",
        ).fillna({"in_runs": 0})
        runs = materialize(
            merged.withColumn(
                "n_boilerplate", total_span_length("spans") - F.col("in_runs")
            ).drop("in_runs")
        )
    runs = runs.withColumnRenamed("spans", "removed_runs")

    annotated = join_lookup(
        docs, document_key(), runs, payload=32 * F.size("removed_runs")
    )
    deduped_text = _remove_line_spans(F.col("text"), F.col("removed_runs"))
    annotated = annotated.withColumn(
        "text", F.when(F.isnull("removed_runs"), F.col("text")).otherwise(deduped_text)
    )
    annotated = annotated.withColumn(
        "removed_runs", F.coalesce("removed_runs", F.array())
    )
    counts = {
        "n_boilerplate": F.coalesce("n_boilerplate", F.lit(0)),
        "n_removed": total_span_length("removed_runs"),
    }
    return annotated.withColumns(counts)


def _fingerprint_documents(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Hash each document's non-blank `lines` and compute the `windows` that start or end at each line."""
    lines = F.col("lines")

    def build_line_struct(line: Column, line_number: Column) -> Column:
        # A second, independent hash guards against collisions by matching on 128 bits.
        hashes = F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias(
            "check"
        )
        features = F.length(line).alias("chars"), line.rlike(r"\pL").alias("wordy")
        return F.struct(line_number.alias("number"), *features, *hashes)

    def find_shortest_window(get_start: Callable[[Column], Column]) -> Column:
        def meets_min_length(size: Column) -> Column:
            run = F.slice(lines, get_start(size) + 1, size)
            char_count = F.aggregate(run["chars"], F.lit(0), lambda acc, x: acc + x)
            in_bounds = get_start(size).between(0, F.size(lines) - size)
            return F.when(in_bounds, (size == min_lines) | (char_count >= min_chars))

        size = F.get(
            F.filter(F.sequence(F.lit(1), F.lit(min_lines)), meets_min_length), 0
        )
        return F.struct(get_start(size).alias("first"), size.alias("size"))

    def with_anchor(window: Column) -> Column:
        hashes = F.slice(lines, window["first"] + 1, window["size"])["hash"]
        offset = F.array_position(hashes, F.array_min(hashes)).cast("int") - 1
        return window.withField("anchor", window["first"] + offset)

    def build_windows(_: Column, index: Column) -> Column:
        candidates = F.array(
            find_shortest_window(lambda size: index),
            find_shortest_window(lambda size: index - size + 1),
        )
        return F.transform(
            F.filter(candidates, lambda window: window["size"].isNotNull()), with_anchor
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    non_blank = F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line["chars"] > 0
    )
    indented = F.transform(
        F.split("text", "\n"),
        lambda line, index: F.when(line.rlike(r"^(\t|  )\s*+\S"), index),
    )
    last_indented_line = F.coalesce(F.array_max(indented), F.lit(-1)).alias(
        "structured_to"
    )
    hashed_docs = docs.select(
        document_key().alias("key"), non_blank.alias("lines"), last_indented_line
    )
    return hashed_docs.withColumn("windows", F.transform(lines, build_windows))


def _find_repeated_fingerprints(fingerprinted: DataFrame) -> DataFrame:
    """Return each document's `anchors` whose fingerprint is selected more than once in the corpus."""
    fingerprints = F.transform(
        F.array_distinct(F.flatten("windows")["anchor"]),
        lambda anchor: F.struct(
            anchor.alias("anchor"), F.col("lines")[anchor]["hash"].alias("fingerprint")
        ),
    )
    positions = fingerprinted.select("key", F.inline(fingerprints))
    repeated = positions.groupBy("fingerprint").count().where("count > 1")
    return (
        skew_join(positions, repeated, "fingerprint")
        .groupBy("key")
        .agg(F.collect_set("anchor").alias("anchors"))
    )


def _extend_matches(
    fingerprinted: DataFrame, repeated_anchors: DataFrame, min_lines: int
) -> DataFrame:
    """Extend each repeated fingerprint to every window that selected it, deduplicating documents by key."""
    lines = F.col("lines")

    def build_span(window: Column) -> Column:
        start = window["first"]
        end = window["first"] + window["size"]
        return F.struct(
            lines[window["anchor"]]["hash"].alias("fingerprint"),
            F.xxhash64(F.slice(lines, start + 1, window["size"])["check"]).alias(
                "context"
            ),
            lines[start]["number"].alias("start"),
            F.coalesce(F.get(lines, end)["number"], lines[end - 1]["number"] + 1).alias(
                "end"
            ),
        )

    def extend_anchor(anchor: Column) -> Column:
        candidates = F.flatten(
            F.slice(
                "windows",
                F.greatest(anchor + 2 - min_lines, F.lit(1)),
                2 * min_lines - 1,
            )
        )
        return F.transform(
            F.array_distinct(
                F.filter(candidates, lambda window: window["anchor"] == anchor)
            ),
            build_span,
        )

    matched_docs = keep_first(fingerprinted, ["key"], ["key"]).join(
        repeated_anchors, "key"
    )
    return matched_docs.select(
        "key", F.inline(F.flatten(F.transform("anchors", extend_anchor)))
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    join_keys = ["fingerprint", "context"]
    position = F.struct("key", "start")
    first_occurrences = spans.groupBy(*join_keys).agg(F.min(position).alias("original"))
    return (
        skew_join(spans, first_occurrences, join_keys)
        .where(position > F.col("original"))
        .select("key", "start", "end")
    )


def _find_duplicate_boilerplate(
    fingerprinted: DataFrame, min_documents: int
) -> DataFrame:
    """Return all but the first occurrence of each line that appears in at least `min_documents` documents."""
    lines = F.col("lines")
    join_keys = ["hash", "check"]
    position = F.struct("key", "start")

    def with_end(line: Column, index: Column) -> Column:
        return line.withField(
            "end", F.coalesce(F.get(lines, index + 1)["number"], line["number"] + 1)
        )

    line_spans = fingerprinted.select(
        "key", "structured_to", F.inline(F.transform(lines, with_end))
    )
    line_spans = line_spans.where("wordy AND number > structured_to").withColumnRenamed(
        "number", "start"
    )
    first_per_doc = line_spans.groupBy(*join_keys, "key").agg(
        F.min("start").alias("start")
    )
    line_stats = first_per_doc.groupBy(*join_keys).agg(
        F.min(position).alias("original"), F.count("*").alias("documents")
    )
    boilerplate = skew_join(
        line_spans, line_stats.where(F.col("documents") >= min_documents), join_keys
    )
    return (
        boilerplate.where(position > F.col("original"))
        .select("key", "start", "end")
        .distinct()
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    """Remove the lines covered by `spans` from `text`. The spans must be sorted."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(lines))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Wrap the split in a single-element array so it is evaluated once rather than once per slice.
    return F.array_join(
        F.transform(F.array(F.split(text, "\n")), get_remaining_lines)[0], "\n"
    )
