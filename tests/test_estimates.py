import pytest

from feedhouse.plans import estimates
from feedhouse.platforms import PRIMARY, SECONDARY
from tests.compare import rows, table


def test_approx_distinct_reviewers_is_accurate_and_ignores_duplicates(spark):
    hot_reviews = spark.range(200_000).selectExpr(
        "'hot' AS restaurant_id", "string(id) AS user_id"
    )
    edge_cases = [
        ("a", ""),
        ("a", "1"),
        ("a", "1"),
        ("a", None),
        ("b", None),
        (None, "1"),
    ]
    feeds = {
        PRIMARY: hot_reviews,
        SECONDARY: table(spark, "restaurant_id string, user_id string", edge_cases),
    }
    hot_row, *other_rows = rows(estimates.approx_distinct_reviewers(feeds))
    assert hot_row == ("primary", "hot", 200_000, pytest.approx(200_000, rel=0.05))
    assert other_rows == [("secondary", "a", 4, 2), ("secondary", "b", 1, 0)]

    for duplicated in (
        hot_reviews.union(hot_reviews).repartition(5),
        hot_reviews.union(hot_reviews).coalesce(1),
    ):
        assert rows(
            estimates.approx_distinct_reviewers({PRIMARY: duplicated}), "reviewers"
        ) == [hot_row[-1:]]


def test_frequent_dishes_threshold_is_inclusive(spark):
    names = [
        " Trà Đá",
        "trà đá",
        "cơm",
        *(f"món {number}" for number in range(397)),
        "",
        " ",
        None,
    ]
    menus = {PRIMARY: table(spark, "item_name string", zip(names))}
    assert rows(estimates.frequent_dishes(menus)) == [("trà đá", 2)]


def test_price_quartiles_handle_hot_key_and_edge_cases(spark, many_tasks):
    restaurants = table(
        spark,
        "restaurant_id string, food_type_id long",
        [("hot", 1), ("one", 2), ("free", 3)],
    )
    edge_cases = [("one", 1e12), ("one", -1.0), ("free", 0.0), ("unlisted", 5.0)]
    hot_dishes = spark.range(1, 100_001).selectExpr(
        "'hot' AS restaurant_id", "double(id) AS price"
    )
    dishes = hot_dishes.union(
        table(spark, "restaurant_id string, price double", edge_cases)
    )
    hot_row, single_price_row = rows(
        estimates.approx_price_quartiles(restaurants, dishes)
    )
    assert hot_row[:2] == (1, 100_000) and hot_row[2:] == pytest.approx(
        (25_000, 50_000, 75_000), abs=1000
    )
    assert single_price_row == (2, 1, 1e12, 1e12, 1e12)
