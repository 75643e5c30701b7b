"""Test byte-level word splitting and the shared DataFrame helpers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedhouse.llm import tables
from feedhouse.llm.words import WHITESPACE, chunk_slices, split_words
from tests.compare import get_final_plan, rows, table


@given(st.lists(st.text("ab \n\x00\xa0é😋", max_size=40), min_size=1, max_size=6))
@example_settings(database=None, deadline=None)
def test_hashes_match_iff_words_are_equal(texts):
    expected = [
        (row, word) for row, text in enumerate(texts) for word in text.encode().split()
    ]
    actual = split_words(pa.array(["skipped", *texts])[1:], WHITESPACE)
    assert list(zip(actual.rows, actual.lengths)) == [
        (row, len(word)) for row, word in expected
    ]
    words = [word for _, word in expected]
    assert (
        len(set(zip(words, actual.hashes)))
        == len(set(words))
        == len(set(actual.hashes))
    )


def test_chunks_cover_every_text_once():
    texts = pa.array(["x" * size for size in (0, 2_000_000, 5, 300_000, 300_000, 0)])
    assert np.concatenate(
        [np.arange(6)[chunk] for chunk in chunk_slices(texts)]
    ).tolist() == list(range(6))
    assert list(chunk_slices(pa.array([], pa.string()))) == []


@pytest.mark.parametrize(("limit", "broadcast"), [(10**6, True), (200, False)])
def test_broadcasts_lookup_only_below_size_threshold(
    spark, many_tasks, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", limit)
    lookup_df = table(spark, "key bigint, note string", [(1, "x" * 500)])
    joined_df = tables.join_lookup(
        spark.range(3), F.col("id"), lookup_df, F.length("note")
    )
    assert ("Broadcast" in get_final_plan(joined_df)) == broadcast
    assert rows(joined_df) == [(0, None), (1, "x" * 500), (2, None)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        tables.bounded_sample(spark.range(0, 5000, 1, n_partitions), "id", 20).collect()
        for n_partitions in (1, 7)
    )
    assert first == second and len(first) == 20


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = table(
        spark,
        "key int, start int, end int",
        [(1, 0, 9), (1, 2, 3), (1, 2, 3), (1, 9, 11), (1, 12, 13)],
    )
    assert rows(tables.merge_spans(spans)) == [(1, [(0, 11), (12, 13)])]
