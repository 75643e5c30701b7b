"""Test domain posteriors and fitted sampling rates by recomputing totals from the output rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedhouse.llm import queries
from feedhouse.llm.domains import fit_domains
from feedhouse.llm.mixing import Targets, fit_mixture, repeat_documents
from tests.compare import rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def compute_expected_tokens(rate_rows, rate_col: str = "rate") -> Counter:
    totals = Counter()
    for row in rate_rows:
        for group, share in {**row.posterior, row.source: 1}.items():
            totals[group] += row[rate_col] * row.n_tokens * share
    return totals


@pytest.fixture(scope="module")
def blends(spark):
    """Return documents mixing two domains in varying proportions and a classifier trained on single-domain ones."""
    rng = random.Random(0)

    def sample_text(law_share):
        return " ".join(
            rng.choices(
                ["court", "judge", "goal", "match"],
                [law_share] * 2 + [1 - law_share] * 2,
                k=9,
            )
        )

    labelled_df = documents(
        spark,
        [
            (n, sample_text(0.7), "law") if n % 2 else (n, sample_text(0.3), "sport")
            for n in range(100)
        ],
    )
    records = [
        (
            n,
            sample_text(rng.random() ** 2),
            None,
            rng.choice(["web"] * 4 + ["news", "spam"]),
        )
        for n in range(900)
    ]
    return documents(spark, records), fit_domains(labelled_df, labelled_df, "lang")


def test_soft_memberships_meet_both_source_and_domain_targets(blends):
    mixture = fit_mixture(
        *blends, Targets({"web": 1, "news": 1}, {"law": 0.6, "sport": 0.4}, budget=0.5)
    )
    rate_rows = mixture.documents.collect()
    assert sum(0.2 < row.posterior["law"] < 0.8 for row in rate_rows) > 200
    target_tokens = {"web": 2025, "news": 2025, "spam": 0, "law": 2430, "sport": 1620}
    assert compute_expected_tokens(rate_rows) == pytest.approx(target_tokens, abs=5)
    assert compute_expected_tokens(rate_rows, "copies") == pytest.approx(
        target_tokens, abs=200
    )
    assert dict(rows(mixture.groups, "name", "expected")) == pytest.approx(
        compute_expected_tokens(rate_rows)
    )
    assert mixture.outcome == "met" and mixture.gap <= 1e-3
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rate_rows
    )
    copy_counts = Counter(
        row.doc_id for row in repeat_documents(mixture.documents).collect()
    )
    assert copy_counts == {row.doc_id: row.copies for row in rate_rows if row.copies}


def test_infeasible_targets_are_approximated_and_logged(blends, caplog):
    rate_rows = fit_mixture(
        *blends, Targets({"news": 1}, max_rate=1.5), max_steps=12
    ).documents.collect()
    assert {row.rate for row in rate_rows if row.source == "news"} == {1.5}
    assert "misses its targets" in caplog.text
    with pytest.raises(ValueError, match="known groups"):
        fit_mixture(*blends, Targets(domains={"cooking": 1}))


def solve_least_squares_totals(
    token_matrix: np.ndarray, target_tokens: np.ndarray, max_rate: float
) -> np.ndarray:
    """Return group totals from dense bounded least squares (coordinate descent). `token_matrix` is documents x groups."""
    rates = np.ones(len(token_matrix))
    group_sizes = token_matrix.sum(axis=0)
    totals = group_sizes.copy()
    for _ in range(150):
        for i, doc_tokens in enumerate(token_matrix):
            unclipped_rate = rates[i] - doc_tokens @ (
                (totals - target_tokens) / group_sizes
            ) / (doc_tokens @ (doc_tokens / group_sizes))
            delta = min(max(unclipped_rate, 0), max_rate) - rates[i]
            rates[i] += delta
            totals += delta * doc_tokens
    return totals


def test_fit_converges_to_dense_solution_and_reports_early_stop(blends):
    targets = Targets({"web": 1, "news": 3}, {"law": 0.9, "sport": 0.1}, max_rate=2)
    mixture = fit_mixture(*blends, targets)
    names, target_tokens, expected_tokens = zip(
        *rows(mixture.groups, "name", "target", "expected")
    )
    rate_rows = mixture.documents.withColumn("rate", F.lit(1)).collect()
    token_matrix = [
        [compute_expected_tokens([row])[name] for name in names] for row in rate_rows
    ]
    assert expected_tokens == pytest.approx(
        solve_least_squares_totals(np.array(token_matrix), np.array(target_tokens), 2),
        abs=3,
    )
    assert mixture.outcome == "out_of_reach" and mixture.gap > 1
    assert fit_mixture(*blends, targets, max_steps=1).outcome == "stopped"


def test_meets_targets_for_100k_sources(spark, blends):
    source = (
        F.when(F.col("id") < 100_000, F.col("id"))
        .otherwise(0)
        .cast("string")
        .alias("source")
    )
    docs = spark.range(150_000).select(
        F.col("id").alias("doc_id"), F.lit("court goal").alias("text"), source
    )
    weights_df = spark.range(100_000).selectExpr("id", "if(id = 0, 4, 1 + id % 2)")
    # All texts are identical, so sampling rates cannot change the domain proportions; disable flattening.
    mixture = fit_mixture(
        docs,
        blends[1],
        Targets(weights_df, flattening=1),
        tolerance=0.01,
        outputs=["rate"],
    )
    totals_df = (
        mixture.documents.groupBy("source")
        .agg(F.sum("rate"))
        .join(weights_df.toDF("source", "weight"), "source")
    )
    totals = np.array(rows(totals_df.where("source != '0'"), "sum(rate)", "weight"))
    assert len(totals) == 99_999 and totals[:, 0] == pytest.approx(
        totals[:, 1] * 150_000 / 150_003, abs=0.01
    )
    assert mixture.outcome == "met"


def test_classifies_and_mixes_300_labels(spark):
    docs = documents(
        spark,
        [
            (n, f"word{n % 300} other{n % 300} " * 20 + str(n), str(n % 300))
            for n in range(900)
        ],
    )
    weights = {str(label): 1 + label % 2 for label in range(300)}
    rate_rows = fit_mixture(
        docs, fit_domains(docs, docs, "lang"), Targets(domains=weights), 0.01
    ).documents.collect()
    assert all(
        len(row.posterior) == 300 and row.posterior[row.lang] > 0.99
        for row in rate_rows
    )
    assert [row.rate for row in rate_rows] == pytest.approx(
        [weights[row.lang] / 1.5 for row in rate_rows], abs=0.02
    )


def test_mixing_rates_query_flattens_sample_source_distribution(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    input_tokens = Counter()
    expected_tokens = Counter()
    texts = dict(
        rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    for row in queries.mixing_rates(spark, data_dir).collect():
        assert (row.n_tokens, row.outcome) == (
            len(texts.pop(row.doc_id).encode().split()),
            "met",
        )
        input_tokens[row.source] += row.n_tokens
        expected_tokens[row.source] += row.n_tokens * row.rate
    scale = input_tokens.total() / sum(tokens**0.5 for tokens in input_tokens.values())
    target_tokens = {name: scale * size**0.5 for name, size in input_tokens.items()}
    assert not texts and expected_tokens == pytest.approx(target_tokens, rel=0.003)


def test_classifies_sample_languages_and_flattens_distribution(spark, data_root):
    docs = queries.read_table(spark, str(data_root / "sf0.01"), "documents")
    rate_rows = (
        fit_mixture(docs, fit_domains(docs, docs.where("doc_id % 3 = 0"), "lang"))
        .documents.drop("text")
        .collect()
    )
    assert (
        np.mean(
            [
                max(row.posterior, key=row.posterior.get) == row.lang
                for row in rate_rows
                if row.doc_id % 3
            ]
        )
        > 0.95
    )
    input_tokens = Counter()
    for row in rate_rows:
        input_tokens[row.lang] += row.n_tokens
    weights = {lang: tokens**0.5 for lang, tokens in input_tokens.items()}
    target_tokens = {
        lang: input_tokens.total() * weight / sum(weights.values())
        for lang, weight in weights.items()
    }
    assert {
        lang: compute_expected_tokens(rate_rows)[lang] for lang in target_tokens
    } == pytest.approx(target_tokens, rel=0.02)


def test_edge_case_rows(spark):
    records = [
        (1, None, None, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (None, "c", None, None),
        (4, generate_text(0, 50_000)),
    ]
    docs = with_conflicting_columns(documents(spark, records), "rate", "copies")
    mixture = fit_mixture(
        docs, fit_domains(docs, docs, "lang"), Targets(flattening=1, budget=2)
    )
    assert rows(mixture.documents, "doc_id", "n_tokens", "copies") == [
        *[(None, 1, 2), (1, 0, 0), (2, 0, 0), (3, 2, 2), (3, 2, 2), (4, 50_000, 2)]
    ]
    assert dict(rows(mixture.groups, "name", "present")) == {
        "en": 50_005,
        "web": 50_004,
        "unknown": 1,
    }
    assert_columns_preserved(repeat_documents(mixture.documents))
    assert rows(queries.balanced_mixture(documents(spark, [])).documents) == []
