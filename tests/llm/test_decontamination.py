"""Test benchmark contamination detection against a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from feedhouse.llm import queries, tables
from feedhouse.llm.bloom import BloomFilter
from feedhouse.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from feedhouse.sources.scratch import materialize
from tests.compare import rows, measure_shuffle_bytes, table
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)

ITEMS_DDL = "item_id bigint, text string"


def words(text: str) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()))


def brute_force_contamination(docs, items, window_size: int) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, tokens in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(tokens) - window_size, 0) + 1 if tokens else 0):
            ngram_index[tokens[start : start + window_size]].add(item_id)
    results = []
    for doc_id, tokens in ((doc_id, words(text)) for doc_id, text in docs):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[tokens[start : start + length]]
        results.append(
            (doc_id, len(tokens), len(matched_positions), sorted(matched_ids))
        )
    return sorted(results)


def test_sample_corpus_overlap_matches_brute_force(spark, data_root):
    docs, items = (
        list(
            zip(
                *pq.read_table(
                    data_root / "sf0.01" / f"{name}.parquet", columns=[key, "text"]
                )
                .to_pydict()
                .values()
            )
        )
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (
            *fields,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(item_ids),
        )
        for *fields, item_ids in brute_force_contamination(docs, items, 10)
    ]
    assert any(row[-1] for row in expected)
    assert rows(queries.benchmark_overlap(spark, str(data_root / "sf0.01"))) == expected


@pytest.mark.parametrize(
    ("overlap", "broadcast_bytes"),
    [
        (OverlapConfig(), 0),
        (OverlapConfig(6, 1), 10**6),
        (OverlapConfig(filter_bytes=8), 10**6),
    ],
)
def test_small_vocabulary_overlap_matches_brute_force(
    spark, many_tasks, monkeypatch, overlap, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def make_text(length):
        tokens = rng.choices(["a", "A", "b7", "é", "É"], [5, 5, 10, 1, 1], k=length)
        return "".join(token + rng.choice([" ", "_", ", ", "\n"]) for token in tokens)

    docs = [(i, make_text(rng.randrange(60))) for i in range(80)]
    items = list(
        enumerate(
            [
                "É é",
                "é b7 É",
                *(make_text(length) for length in (0, 7, 9, 10, 11, 25, 25)),
            ]
        )
    )
    result = find_contamination(
        documents(spark, docs), table(spark, ITEMS_DDL, items), overlap
    )
    assert rows(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == brute_force_contamination(docs, items, overlap.window_words)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(300_000).selectExpr(
        "id < 20000 AS is_member", "xxhash64(id) AS hash"
    )
    flagged = BloomFilter.of(hashes.where("is_member"), "hash", 2**20).flag(
        hashes, "hash", "passes"
    )
    positive_counts = dict(rows(flagged.where("passes").groupBy("is_member").count()))
    assert positive_counts[True] == 20_000 and positive_counts[False] < 280


def test_shuffle_bytes_grow_slowly_with_corpus_when_benchmark_is_not_broadcast(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = [(i, generate_text(f"item {i}", 55)) for i in range(1000)]
    docs = [
        (i, generate_text(i, 2000) + (items[i][1] if i < 5 else "")) for i in range(600)
    ]

    def measure_shuffle(num_docs: int) -> int:
        def check_contamination() -> None:
            result = find_contamination(docs_df, table(spark, ITEMS_DDL, items))
            assert rows(
                result, "doc_id", "n_words", "n_hit", "item_ids"
            ) == brute_force_contamination(docs[:num_docs], items, 10)

        docs_df = materialize(documents(spark, docs[:num_docs]))
        return measure_shuffle_bytes(spark, check_contamination)

    assert (
        measure_shuffle(600) - measure_shuffle(10)
        < sum(len(text) for _, text in docs) / 20
    )


def test_lower_containment_threshold_tolerates_changed_and_missing_words(spark):
    item = generate_words(0, 21)
    texts = [["x", *item[:9], "x", *item[10:], "x"], item[4:], item[5:]]
    texts.append([*item[:5], "x", *item[6:9], "x", *item[10:20]])
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = find_contamination(
        docs, table(spark, ITEMS_DDL, [(7, " ".join(item))]), OverlapConfig(50, 2, 0.8)
    )
    assert rows(result, "doc_id", "hit_spans") == [
        (0, [(1, 22)]),
        (1, [(0, 17)]),
        (2, []),
        (3, []),
    ]


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 12)
    items = table(
        spark,
        ITEMS_DDL,
        [(1, item), (1, item), (2, item), (3, None), (4, "?!"), (None, "Zzz")],
    )
    records = [
        (1, None, None, None),
        (2, ""),
        (3, item),
        (3, item),
        (None, "zzz"),
        (4, f"{generate_text(0, 50_000)} {item}"),
    ]
    docs = with_conflicting_columns(documents(spark, records), "n_hit", "item_ids")
    result = find_contamination(docs, items)
    assert rows(result, "doc_id", "n_words", "hit_spans", "item_ids") == [
        *[(None, 1, [(0, 1)], []), (1, 0, [], []), (2, 0, [], [])],
        *[(3, 12, [(0, 12)], [1, 2])] * 2,
        (4, 50_012, [(50_000, 50_012)], [1, 2]),
    ]
    assert_columns_preserved(result)
    assert rows(drop_contaminated(docs, items)) == rows(docs.where("doc_id < 3"))


def test_handles_empty_tables(spark):
    assert (
        rows(
            find_contamination(
                documents(spark, []), table(spark, ITEMS_DDL, [(1, "a")])
            )
        )
        == []
    )
    result = find_contamination(
        documents(spark, [(1, "a b")]), table(spark, ITEMS_DDL, [])
    )
    assert rows(result, "n_words", "n_hit") == [(2, 0)]
