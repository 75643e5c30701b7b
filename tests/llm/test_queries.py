"""Test the built-in corpus queries against their reference SQL. Edge-case texts are synthetic."""

import pyarrow.parquet as pq
import pytest

from feedhouse.llm import queries
from tests.compare import assert_matches_sql, rows, table
from tests.llm.corpus import documents, generate_words


@pytest.mark.parametrize(
    ("query", "statement", "finding"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL, "NOT kept"),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL, "contaminated"),
        (
            queries.filter_interactions,
            queries.FILTER_INTERACTIONS_SQL,
            "redundant > 0 AND good_lost > 0",
        ),
        (
            queries.top_collocations,
            queries.TOP_COLLOCATIONS_SQL,
            "phrase LIKE '% % % %'",
        ),
    ],
    ids=[
        "near_duplicate_groups",
        "benchmark_overlap",
        "filter_interactions",
        "top_collocations",
    ],
)
def test_query_matches_sql_on_sample_documents(
    spark, data_root, query, statement, finding
):
    data_dir = str(data_root / "sf0.01")
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, statement, data_dir)
    assert not result_df.where(finding).isEmpty()


def test_edge_case_texts_and_transitive_matches_at_similarity_threshold(
    spark, tmp_path
):
    words = generate_words("chain", 28)
    # Texts with 16, 20 and 25 shingles form a chain with Jaccard similarity exactly 0.8; 12 vs 16 is below the threshold.
    chain = [" ".join(words[: n_shingles + 3]) for n_shingles in (16, 20, 25, 12)]
    texts = [
        *chain,
        None,
        "",
        " \t\n",
        "Two\vWORDS",
        "two words",
        "two\u00a0words",
        "two, words!",
        "Ärger",
        "ärger",
    ]
    items = [
        (9, "two words"),
        (10, "TWO-words"),
        (11, None),
        (12, "ärger"),
        (13, " ".join(words[12:24])),
    ]
    pq.write_table(
        documents(spark, enumerate(texts)).toArrow(), tmp_path / "documents.parquet"
    )
    pq.write_table(
        table(spark, "item_id bigint, text string", items).toArrow(),
        tmp_path / "benchmark.parquet",
    )

    groups_df = queries.near_duplicate_groups(spark, str(tmp_path))
    assert_matches_sql(groups_df, queries.NEAR_DUPLICATE_GROUPS_SQL, tmp_path)
    assert rows(groups_df.where("NOT kept"), "doc_id", "component_id") == [
        (1, 0),
        (2, 0),
        (8, 7),
    ]

    overlap_df = queries.benchmark_overlap(spark, str(tmp_path))
    assert_matches_sql(overlap_df, queries.BENCHMARK_OVERLAP_SQL, tmp_path)
    expected = [(1, 11, 1), (2, 12, 1), (7, 2, 2), (8, 2, 2), (10, 2, 2), (12, 1, 1)]
    assert (
        rows(overlap_df.where("contaminated"), "doc_id", "n_hit", "n_items") == expected
    )
