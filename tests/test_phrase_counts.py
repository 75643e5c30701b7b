"""Tests for unigram and bigram counts. The garbled strings are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from feedhouse.functions.text import words_and_pairs
from feedhouse.learning import complaints
from feedhouse.operators.phrase_counts import phrase_counts
from tests.compare import get_initial_plan, rows, table

TEXTS_DDL = "feedback string, poor boolean"


@pytest.mark.parametrize("batch", ["1", "7", "10000"])
def test_phrase_counts_match_exploded_ngram_counts(spark, settings, batch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch})
    rng = random.Random(0)
    fragments = [
        "không",
        "NGON",
        "phở",
        "İ",
        "ΟΔΟΣ",
        "鍋",
        "😋",
        "5",
        ",",
        "\n",
        "\t",
        "\xa0",
        "\0",
        *" " * 9,
    ]
    texts = [
        None,
        "",
        " ",
        "!!",
        "a a a",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)),
    ]
    df = table(spark, TEXTS_DDL, [(text, rng.random() < 0.3) for text in texts])
    occurrences_df = df.select(
        "poor", F.explode(words_and_pairs("feedback")).alias("phrase")
    )
    expected_df = occurrences_df.groupBy("phrase").agg(
        F.count_if("poor"), F.count_if(~F.col("poor"))
    )
    assert rows(phrase_counts(df, "feedback", "poor")) == rows(expected_df)


def test_finds_discriminative_phrases_without_explode(spark):
    labeled_df = table(
        spark, TEXTS_DDL, [("nguội", True)] * 50 + [("ngon", False)] * 200
    )
    phrases_df = complaints._find_discriminative_phrases(labeled_df)
    assert "explode" not in get_initial_plan(phrases_df)
    assert rows(phrases_df) == [("nguội", 50)]
