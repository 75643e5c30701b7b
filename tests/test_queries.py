"""Test the built-in queries against their reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from feedhouse.queries import sql
from feedhouse.queries.catalogue import all_queries
from tests.compare import assert_matches_sql, connect_duckdb, rows

QUERIES = all_queries()


def compare_with_sql(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir), sql.build_statement(name), data_dir
    )


@pytest.fixture(scope="module")
def sample_comparisons(spark, data_root, request) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since query planning dominates runtime on the small sample."""
    selected_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_on_the_sample_crawl"
    )
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(compare_with_sql, spark, name, str(data_root / "sf0.001"))
            for name in query_names
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql.names()])
def test_on_the_sample_crawl(sample_comparisons, name):
    sample_comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "merge_restaurants",
        "flag_matches",
        "build_platform_ratings",
        "final_restaurants",
        "final_reviews",
        "final_dishes",
        "enforce_constraints",
        "enforce_foreign_keys",
        "sequence_ids",
        "rating_distribution",
        "distinct_places_rollup",
        "near_miss_matches",
        "restaurant_clusters",
        "consolidate_restaurants",
        "nearest_competitors",
    ],
)
def test_matches_sql_on_edge_cases_with_many_partitions(
    spark, awkward_dir, many_tasks, name
):
    compare_with_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "run_warehouse",
        "export_warehouse",
        "validate_warehouse",
        "verify_remap",
        "remap_report",
        "duplicate_key_profile",
        "distinct_places_rollup",
        "final_food_types",
        "ids_by_frequency",
    ],
)
def test_empty_feeds_still_produce_fixed_rows(spark, empty_dir, name):
    compare_with_sql(spark, name, empty_dir)


def test_match_entities_prefers_address_over_name_and_picks_first_listing(
    spark, example_dir
):
    assert rows(QUERIES["match_entities"](spark, example_dir)) == [
        ("F_1", "B_1", "address"),
        ("F_2", "B_2", "name"),
    ]


def test_each_match_adds_ratings_from_both_platforms(spark, example_dir):
    assert rows(QUERIES["build_platform_ratings"](spark, example_dir)) == [
        (1, "B_1", 1, 4.5),
        (2, "B_2", 1, 4.0),
        (3, "B_3", 1, 3.5),
        (4, "F_3", 2, 4.0),
        (5, "B_1", 2, 4.2),
        (6, "B_1", 1, 4.5),
        (7, "B_2", 2, 3.8),
        (8, "B_2", 1, 4.0),
    ]


def test_approx_price_quartiles_rank_error_is_within_one_percent(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    prices_by_food_type = connect_duckdb(data_dir).sql(
        f"""SELECT food_type_id, list(price) FROM ({sql.build_statement("final_dishes")})
            JOIN ({sql.build_statement("final_restaurants")}) USING (restaurant_id) WHERE price > 0 GROUP BY 1 ORDER BY 1"""
    )
    estimates = rows(QUERIES["approx_price_quartiles"](spark, data_dir))
    for (food_type, prices), (*key_and_count, q1, median, q3) in zip(
        prices_by_food_type.fetchall(), estimates, strict=True
    ):
        assert key_and_count == [food_type, len(prices)]
        for level, estimate in ((0.25, q1), (0.5, median), (0.75, q3)):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices)
                <= (level + 0.01) * len(prices) + 1
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (level - 0.01) * len(prices) - 1
            )
