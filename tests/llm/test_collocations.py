"""Test phrase counts and collocations against brute-force n-gram counting. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedhouse.llm import queries
from feedhouse.llm.collocations import select_top_collocations, score_collocations
from feedhouse.llm.fm_index import BOUNDARY, LEFT, RIGHT, FmIndex
from feedhouse.llm.phrases import count_phrases
from tests.compare import assert_matches_sql, rows, table
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)

COUNTS_DDL = "group string, phrase string, length int, count bigint"


def count_ngrams(tokens, length: int) -> Counter:
    return Counter(
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    )


def to_sorted_counts(phrases) -> list[tuple]:
    return sorted(zip(map(tuple, phrases.words.tolist()), phrases.counts.tolist()))


def brute_force_phrase_counts(records, max_words: int, min_count: int) -> list[tuple]:
    counts = Counter()
    for _, text, lang in records:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            counts[lang or "", "", 0] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    {
                        (lang or "", " ".join(ngram), length): n
                        for ngram, n in count_ngrams(words, length).items()
                    }
                )
    return sorted(
        (*key, count)
        for key, count in counts.items()
        if count >= (min_count if key[2] else 1)
    )


@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.lists(st.sampled_from([LEFT, RIGHT]), max_size=5),
)
def test_fm_index_bidirectional_extension_matches_ngram_counts(token_ids, sides):
    index = FmIndex(np.array([*token_ids, BOUNDARY], np.int32), len(sides) + 1)
    phrases = index.single_words()
    for side in sides:
        phrases = index.extend(phrases, side)
    assert to_sorted_counts(phrases) == sorted(
        item
        for item in count_ngrams(token_ids, len(sides) + 1).items()
        if BOUNDARY not in item[0]
    )


def test_fm_index_counts_phrases_too_long_for_single_sort_key():
    token_ids = random.Random(0).choices([1, 500_000, 999_999], k=5000)
    *_, longest_phrases = FmIndex(
        np.array([*token_ids, BOUNDARY], np.int32), 9
    ).phrases()
    assert to_sorted_counts(longest_phrases) == sorted(
        count_ngrams(token_ids, 9).items()
    )


@pytest.mark.parametrize(("max_words", "min_count"), [(4, 30), (6, 1), (2, 3000)])
def test_sharded_counts_match_brute_force_with_edge_case_rows(
    spark, many_tasks, settings, max_words, min_count
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(0)
    vocabulary = ["a", "A", "b", "é", "É", "c-d", "x y", "\x00", "😋"]

    def make_text(length):
        separators = [*" " * 20, *"\t.,;:!?\n\v\f\r", "  "]
        return "".join(
            word + rng.choice(separators) for word in rng.choices(vocabulary, k=length)
        )

    records = [
        (i, make_text(rng.randrange(150)), rng.choice(["en", "en", "de", None]))
        for i in range(200)
    ]
    records += [(200 + i, "only once each", "en") for i in range(30)] + [
        (None, "just too rare", "en")
    ] * 29
    records += [(300, None, "fr"), (301, "", "fr"), (302, " .\n", "fr")]
    records += [(303, "ha " * 100_000, "en"), (304, "z" * 100_000, "de")]
    docs = with_conflicting_columns(
        documents(spark, records), "group", "phrase", "shard"
    )
    counts = count_phrases(docs, F.col("lang"), max_words, min_count, shard_bytes=1)
    assert rows(counts) == brute_force_phrase_counts(records, max_words, min_count)


def test_counts_match_brute_force_with_multiple_counter_banks(spark):
    rng = random.Random(0)
    vocabulary = generate_words(0, 3000)
    zipf_weights = [1 / rank for rank in range(1, 3001)]
    records = [
        (i, " ".join(rng.choices(vocabulary, zipf_weights, k=3000)), "en")
        for i in range(100)
    ]
    assert rows(
        count_phrases(documents(spark, records), F.col("lang"), min_count=5)
    ) == brute_force_phrase_counts(records, 4, 5)


def test_uses_minimum_split_score_and_drops_subsumed_phrases_with_exact_arithmetic(
    spark,
):
    scale = 10**16
    counts = {
        "": 900,
        "a": 200,
        "b": 300,
        "c": 200,
        "d": 101,
        "a b": 100,
        "b c": 100,
        "c d": 101,
        "a b c": 80,
    }
    counts |= {"b c d": 80, "d a": 50, "d a b": 39}
    counts_df = table(
        spark,
        COUNTS_DDL,
        [
            ("en", phrase, len(phrase.split()), count * scale)
            for phrase, count in counts.items()
        ],
    )
    top_collocations = select_top_collocations(score_collocations(counts_df), 4)
    actual = rows(
        top_collocations,
        "rank",
        "phrase",
        "score",
        "left_count",
        "right_count",
        "left_extension",
        "right_extension",
    )
    assert [(*row[:3], *(count // scale for count in row[3:])) for row in actual] == [
        (1, "c d", 671_096, 200, 101, 80, 0),
        (2, "a b c", 533_333, 200, 100, 0, 0),
        (3, "b c d", 399_002, 300, 101, 0, 0),
        (4, "d a", 332_225, 101, 200, 0, 39),
    ]


def test_top_collocations_respects_limit_with_thousands_of_ties(spark, tmp_path):
    bigrams = ". ".join(
        f"{prefix}{i} x{prefix}{i}"
        for prefix in ("a", "é", "😋", "ｚ")
        for i in range(600)
    )
    records = [(i, f"{bigrams}! {generate_text(i % 2)}", None) for i in range(60)]
    for docs, expected_count in (
        (documents(spark, records), 2000),
        (documents(spark, []), 0),
    ):
        pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
        top_collocations = queries.top_collocations(spark, str(tmp_path))
        assert_matches_sql(top_collocations, queries.TOP_COLLOCATIONS_SQL, tmp_path)
        assert top_collocations.where("lang = 'und'").count() == expected_count
