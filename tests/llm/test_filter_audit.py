"""Test the filter audit against a brute-force run of every filter order. Low-quality texts are synthetic."""

import random
from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedhouse.llm import queries, tables
from feedhouse.llm.filter_audit import audit_filters
from feedhouse.llm.heuristics import default_failure_conditions, compute_text_stats
from tests.compare import assert_matches_sql, assert_same_rows, rows, table
from tests.llm.corpus import documents, generate_words, with_conflicting_columns

FILTER_RESULTS_DDL = "source string, failed string, tokens bigint"


def brute_force_audit(records, orders) -> list[tuple]:
    """Compute the expected audit rows, excluding the Shapley sums."""
    results = []
    for partition in {source or "" for source, *_ in records}:
        docs = [
            (failed or "", tokens or 0)
            for source, failed, tokens in records
            if (source or "") == partition
        ]
        for order in orders:
            remaining, removed_earlier = docs, []
            for step, name in enumerate(order, start=1):
                removed, remaining = [doc for doc in remaining if name in doc[0]], [
                    doc for doc in remaining if name not in doc[0]
                ]
                redundant = sum(name in failed for failed, _ in removed_earlier)
                unique = sum(failed == name for failed, _ in docs)
                tokens_lost = sum(tokens for _, tokens in removed)
                results.append(
                    (
                        partition,
                        list(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        tokens_lost,
                    )
                )
                removed_earlier += removed
    return results


def run_audit(spark, records, filter_names: str, orders=None):
    failure_conditions = {name: F.col("failed").contains(name) for name in filter_names}
    docs = with_conflicting_columns(
        table(spark, FILTER_RESULTS_DDL, records),
        "part",
        "mask",
        "weights",
        "fails_0",
        "kept",
    )
    return audit_filters(
        docs,
        failure_conditions,
        F.col("source"),
        {"tokens_lost": F.col("tokens")},
        orders,
    )


def generate_records(filter_names: str, count: int) -> list[tuple]:
    rng = random.Random(0)
    masks = [
        "".join(name for name in filter_names if rng.random() < 0.3)
        for _ in range(count)
    ]
    sources = rng.choices(["web", "web", "news", "", None], k=count)
    return [
        *zip(sources, masks, rng.choices([None, 1, 2**40], k=count)),
        ("clean", None, 5),
    ]


def test_all_filter_orders_match_brute_force(spark, many_tasks):
    records = generate_records("wxyz", 400)
    result_df = run_audit(spark, records, "wxyz")
    expected = brute_force_audit(records, list(permutations("wxyz")))
    shapley = Counter()
    for partition, order, step, _, removed, *_ in expected:
        shapley[partition, order[step - 1]] += removed
    assert_same_rows(
        rows(result_df),
        [(*row[:-1], shapley[row[0], row[1][row[2] - 1]], row[-1]) for row in expected],
    )


def test_custom_orders_with_many_filters_and_multiple_mask_blocks(spark):
    names = "abcdefghijkl"
    records = generate_records(names, 4000)
    orders = [names, names[::-1], names[5:] + names[:5]]
    assert_same_rows(
        rows(run_audit(spark, records, names, orders).drop("shapley")),
        brute_force_audit(records, orders),
    )
    with pytest.raises(ValueError, match="every filter once"):
        run_audit(spark, records, names, ["abc"])


def test_threshold_boundaries_and_edge_case_rows(
    spark, tmp_path, many_tasks, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    words = [f"w{number}" for number in range(100)]
    texts = [
        "\v".join(words[:50]),
        " ".join(words[:49]) + " x",
        " ".join(words[:65] + words[:35]),
    ]
    texts += [
        " ".join(words[:64] + words[:36]),
        "A" + "😋" * 19,
        "AÉ" + "é" * 17,
        "a|b",
        None,
        "",
        None,
    ]
    texts += [" ".join(generate_words(0, 100_000))] * 2 + [texts[0]] * 300
    records = [
        (doc_id, text, "en", [None, "", "web"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*records, records[0], (None, texts[0])]), "carried", "n_words"
    )
    failed_filters = F.concat_ws(
        " ",
        *(
            F.when(condition, name)
            for name, condition in default_failure_conditions().items()
        ),
    )
    assert rows(
        compute_text_stats(docs)
        .where("coalesce(doc_id, 0) < 13")
        .select("doc_id", failed_filters)
    ) == [
        *[
            (None, ""),
            (0, ""),
            (0, ""),
            (1, "short"),
            (2, ""),
            (3, "repetitive"),
            (4, "short"),
            (5, "short shouting"),
        ],
        *[(6, "short symbols"), (7, "short"), (8, "short copy"), (9, "short copy")],
        *[(10, ""), (11, "copy"), (12, "copy")],
    ]

    labels = [(1, 1, None), (3, None, 1), (12, 1, 1), (999, 1, 1)]
    labels = table(spark, "doc_id bigint, quality int, toxic int", labels)
    pq.write_table(labels.toArrow(), tmp_path / "labels.parquet")
    for input_df in (documents(spark, records), documents(spark, [])):
        pq.write_table(input_df.toArrow(), tmp_path / "documents.parquet")
        assert_matches_sql(
            queries.filter_interactions(spark, str(tmp_path)),
            queries.FILTER_INTERACTIONS_SQL,
            tmp_path,
        )
