"""Test queries against hand-calculated results. All businesses, people and text are fictional."""

import math
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

import pytest

from feedhouse import schemas
from feedhouse.plans import matching, validation
from feedhouse.queries.catalogue import all_queries
from tests.compare import assert_same_rows, rows, table
from tests.crawls import make_listing, write_crawl

METRES_PER_DEGREE = 6_371_000 * math.pi / 180
MISSING_COORDINATES = {"latitude": "0", "longitude": "0"}


def offset_latitude(metres: float) -> str:
    return repr(10.8 + metres / METRES_PER_DEGREE)


def make_dish(dish_id, restaurant_id, name, price) -> dict:
    return {
        "dish_id": dish_id,
        "restaurant_id": restaurant_id,
        "item_name": name,
        "dish_name": name,
        "price": price,
    }


def make_review(
    rating_id, restaurant_id, user_id, rating, review_time, **fields
) -> dict:
    ids = {"rating_id": rating_id, "restaurant_id": restaurant_id, "user_id": user_id}
    return {**ids, "rating": rating, "review_time": review_time, **fields}


def label(rating_id, category, score) -> dict:
    return {"rating_id": rating_id, "category": category, "re_rating": score}


# Three matches: one just within 500 m, one just beyond, and one across cities. F_4 has no district.
TOWN_FEEDS = {
    "primary_restaurants": [
        make_listing("1", "Phở", "1 A", restaurant_rating="4.5", review_count="12"),
        make_listing("2", "Bún", "2 B", restaurant_rating="3"),
        make_listing("2", "Bún", "2 B", restaurant_rating="1"),
        make_listing("3", None, "3 C"),
        make_listing("4", "Xôi", "4 D", district_mapped="elsewhere"),
    ],
    "secondary_restaurants": [
        make_listing(
            "1", "Pho", " 1 a", restaurant_rating="4", latitude=offset_latitude(499.9)
        ),
        make_listing(
            "2", "BÚN", "9 Z", restaurant_rating="3", latitude=offset_latitude(500.1)
        ),
        make_listing(
            "3",
            "bún",
            "8 Y",
            restaurant_rating="5",
            city="HN",
            district_raw="Tây Hồ",
            **MISSING_COORDINATES,
        ),
        make_listing(
            "4",
            "Lẩu",
            "7 X",
            restaurant_rating="2",
            review_count="999+",
            district_raw=" ",
        ),
        make_listing("5", "Chè", None),
    ],
    "primary_dishes": [
        make_dish("1", "1", "Phở bò", "50000"),
        make_dish("2.0", "1", " phở BÒ", "40000"),
        make_dish("3", "1", "Trà", "5000"),
        make_dish("4", "1", "Quẩy", "0"),
        make_dish("5", "3", "Cơm", "1"),
        *(make_dish(str(number), "slid in", "Cơm", "1") for number in range(10, 16)),
    ],
    "secondary_dishes": [
        make_dish("1", "1", "phở bò", "45000"),
        make_dish("2", "1", "trà", "5000"),
        make_dish("3", "1", "quẩy", "10000"),
        make_dish("4", "77", "Cơm", "1"),
        make_dish("5", "77", "Canh", "1"),
    ],
    "primary_reviews": [
        make_review("1", "1", "1", "5", "10:00 05/01/2025"),
        make_review("2", "1", "1", "4", "10:00 31/01/2025"),
        make_review("3", "1", "2", "3", "10:00 01/03/2025", user_name=None),
        make_review("4", "1", "1", "2", "3 ngày trước"),
        make_review("5", "1", "3", "1", "hôm qua", user_name=""),
        make_review("6", "404", "1", "1", "10:00 01/02/2025"),
    ],
    "secondary_reviews": [
        make_review("1", "1", "1", "1", "2/4/2025"),
        make_review("2", "3", "1", "4.5", "mới đây"),
    ],
    "primary_labels": [
        *(label("1", "food", score) for score in (None, "5", "1")),
        label("2", "Food", "3"),
        label("2", None, "3"),
        label("5", "price", "1"),
        label("6", "price", "1"),
    ],
    "secondary_labels": [label("1", "food", "2")],
}

# Twelve districts: 'l' has two restaurants, 'a' has the lowest rating, and the rest tie. Three rows have no district.
DISTRICT_FEEDS = {
    "secondary_restaurants": [
        make_listing(
            str(number),
            f"Quán {number}",
            f"{number} A",
            district_raw=name,
            restaurant_rating=rating,
        )
        for number, (name, rating) in enumerate(
            zip("kjihgfedcball   ", "3333333333045555")
        )
    ]
}

# Twelve restaurants in one district. B_21 is one review below the minimum; B_20 has one more than the ten that tie.
RANKING_FEEDS = {
    "primary_restaurants": [
        make_listing(str(number), f"Quán {number}", f"{number} A")
        for number in range(10, 22)
    ],
    "primary_reviews": [
        make_review(
            f"{number}{index}",
            str(number),
            "1",
            "5" if number == 21 else "4",
            "3 ngày trước",
        )
        for number in range(10, 22)
        for index in range({20: 6, 21: 4}.get(number, 5))
    ],
}

CRAWLS = {"town": TOWN_FEEDS, "districts": DISTRICT_FEEDS, "ranking": RANKING_FEEDS}
COMPARED_COLUMNS = {
    "flag_matches": (
        "original_id",
        "std_name",
        "std_address",
        "district_id",
        "is_duplicate",
        "primary_equivalent",
    ),
}
EXPECTED_ROWS = {
    ("town", "restaurant_scorecard"): [
        ("B_1", "Phở", 12, 7, 25000.0, 5, 3, 3.0, date(2025, 4, 28)),
        ("B_2", "Bún", 1, 0, None, 1, 1, 4.5, None),
        ("F_1", "Pho", 1, 0, None, 0, 0, None, None),
        ("F_2", "BÚN", 1, 0, None, 0, 0, None, None),
        ("F_3", "bún", 1, 0, None, 0, 0, None, None),
        ("F_4", "Lẩu", 0, 0, None, 0, 0, None, None),
    ],
    ("town", "restaurant_aspect_scores"): [
        ("B_1", "food", 2, 3.5, 1),
        ("B_1", "Food", 1, 3.0, 0),
    ],
    ("town", "platform_rating_gap"): [
        ("B_1", 4.5, 4.0, 1, -0.5),
        ("B_2", 3.0, 3.0, 2, 0.0),
    ],
    ("town", "cross_platform_prices"): [
        ("B_1", "phở bò", 40000.0, 45000.0, "primary"),
        ("B_1", "trà", 5000.0, 5000.0, "same"),
    ],
    ("town", "monthly_review_trend"): [
        ("TP. HCM", date(2025, 1, 1), 2, 1, 4.5, 0),
        ("TP. HCM", date(2025, 3, 1), 1, 1, 3.0, 0),
        ("TP. HCM", date(2025, 4, 1), 2, 2, 1.5, 1),
    ],
    ("town", "distinct_places_rollup"): [
        ("district", "TP. HCM", "quận 3", 4, 2, 3.75),
        ("district", "TP. HCM", "Unknown", 1, 1, 2.0),
        ("district", "Hà Nội", "tây hồ", 1, 0, None),
        ("city", "TP. HCM", "", 5, 3, 9.5 / 3),
        ("city", "Hà Nội", "", 1, 0, None),
        ("all", "", "", 6, 3, 9.5 / 3),
    ],
    ("town", "match_distance_audit"): [
        ("F_1", "B_1", "address", True, 499.9, False),
        ("F_2", "B_2", "name", True, 500.1, True),
        ("F_3", "B_2", "name", False, None, True),
    ],
    ("town", "foreign_key_audit"): [
        ("restaurant", "city", 6, 0, 0, 0),
        ("restaurant", "district", 6, 1, 1, 0),
        ("restaurant", "food_type", 6, 0, 0, 0),
        ("dish", "restaurant", 7, 0, 0, 5),
        ("user", "platform", 3, 0, 0, 0),
        ("review", "restaurant", 7, 1, 1, 4),
        ("review", "user", 7, 1, 1, 1),
        ("platform_rating", "restaurant", 11, 1, 1, 3),
        ("platform_rating", "platform", 11, 0, 0, 0),
        ("feedback_label", "review", 7, 0, 0, 3),
    ],
    ("town", "sample_violations"): [
        *(
            ("malformed_restaurant_id", "primary_dishes", rank, 5 + rank, "slid in", 6)
            for rank in range(1, 6)
        ),
        ("float_dish_id", "primary_dishes", 1, 2, "2.0", 1),
        ("null_user_name", "primary_reviews", 1, 3, "2", 1),
        ("empty_user_name", "primary_reviews", 1, 5, "3", 1),
    ],
    ("town", "shared_match_keys"): [("address", "1 a", 1, 1), ("name", "bún", 2, 2)],
    ("town", "reference_coverage"): [("BU_2", "missing", 1), ("BU_3", "unused", 0)],
    ("town", "flag_matches"): [
        ("1", "pho", "1 a", 2, True, "B_1"),
        ("2", "bún", "9 z", 2, True, "B_2"),
        ("3", "bún", "8 y", 1, True, "B_2"),
        ("4", "lẩu", "7 x", 3, False, None),
        ("5", "chè", None, 2, False, None),
    ],
    ("town", "district_ratings"): [("quận 3", 4, 3.625), ("tây hồ", 1, 5.0)],
    ("town", "feedback_distribution"): [("food", 4), ("Food", 1), ("price", 1)],
    ("town", "reviews_vs_rating"): [
        (12, 4.5, 1),
        (1, 3.0, 2),
        (1, 4.0, 1),
        (1, 5.0, 1),
        (0, 2.0, 1),
    ],
    ("town", "listing_funnel"): [
        ("primary", 1, "B_1", "published"),
        ("primary", 2, "B_2", "published"),
        ("primary", 3, "B_2", "repeated"),
        ("primary", 4, "B_3", "dropped_in_cleaning"),
        ("primary", 5, "B_4", "outside_served_cities"),
        *(("secondary", number, f"F_{number}", "published") for number in range(1, 5)),
        ("secondary", 5, "F_5", "incomplete"),
    ],
    ("town", "orphan_dishes"): [("B_3", 1, True), ("F_77", 2, False)],
    ("town", "review_time_formats"): [
        ("primary", "9:9 9/9/9", 4, 4, 0, 0),
        ("primary", "9 ngày trước", 1, 1, 0, 0),
        ("primary", "hôm qua", 1, 0, 0, 1),
        ("secondary", "9/9/9", 1, 1, 0, 0),
        ("secondary", "mới đây", 1, 0, 1, 0),
    ],
    ("town", "remap_counts"): [
        ("dish", "F_1", "B_1", 3),
        ("review", "F_1", "B_1", 1),
        ("review", "F_3", "B_2", 1),
    ],
    ("town", "unmatched_restaurants"): [("F_4", "Lẩu", "7 X", "TP. HCM", None, 2.0)],
    ("districts", "busiest_districts"): [
        (1, "l", 2),
        *((rank, name, 1) for rank, name in enumerate("abcdefghi", 2)),
    ],
    ("districts", "district_rating_extremes"): [
        ("best", 1, "l", 4.5),
        ("worst", 1, "a", 0.0),
        *(
            (side, rank, name, 3.0)
            for side in ("best", "worst")
            for rank, name in enumerate("bcdefghij", 2)
        ),
    ],
    ("ranking", "top_restaurants_by_district"): [
        ("quận 3", 1, "B_20", 6, 4.0),
        *(
            ("quận 3", rank, f"B_{number}", 5, 4.0)
            for rank, number in enumerate(range(10, 19), 2)
        ),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[tuple[str, str], Future]:
    """Run the queries concurrently, since query planning dominates the runtime on inputs this small."""
    crawl_dirs = {
        name: write_crawl(tmp_path_factory.mktemp(name), **feeds)
        for name, feeds in CRAWLS.items()
    }

    def run_query(crawl_name, query_name):
        return rows(
            all_queries()[query_name](spark, crawl_dirs[crawl_name]),
            *COMPARED_COLUMNS.get(query_name, ()),
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {case: pool.submit(run_query, *case) for case in EXPECTED_ROWS}


@pytest.mark.parametrize("case", EXPECTED_ROWS, ids="-".join)
def test_query_returns_expected_rows(results, case):
    assert_same_rows(results[case].result(), EXPECTED_ROWS[case])


def test_price_outliers_detects_missing_thousands_in_small_groups(spark):
    prices = [
        ("Phở", 35.0),
        ("phở ", 35000.0),
        ("PHỞ", 35000.0),
        ("Phở", 36000.0),
        ("Phở", 0.0),
        ("Alone", 1.0),
    ]
    prices += [
        ("Trà", 500.0),
        ("Trà", 5000.0),
        ("Trà", 50001.0),
        ("", 1.0),
        ("", 900.0),
        ("", 900.0),
    ]
    dish_rows = [(str(dish_id), *price) for dish_id, price in enumerate(prices)]
    dishes_df = table(
        spark, "dish_id string, item_name string, price double", dish_rows
    )
    assert rows(validation.price_outliers(dishes_df)) == [
        ("0", "phở", 35.0, 35000.0, 4),
        ("8", "trà", 50001.0, 5000.0, 3),
    ]


def test_match_accuracy_uses_latest_conclusive_check_per_restaurant(spark):
    checks = [
        ("1", "absent", None),
        ("1", "found", "1"),
        ("1", "unsure", None),
        ("2", "found", "9"),
    ]
    checks += [("3", "absent", None), ("4", "found", "4"), ("5", "found", None)]
    checks += [("6", "found", "6"), ("7", "found", "7")]
    mapping_df = table(
        spark,
        "secondary_id string, primary_id string",
        [(f"F_{n}", f"B_{n}") for n in "1235"],
    )
    accuracy_df = matching.match_accuracy(
        {"some": mapping_df, "none": mapping_df.limit(0)},
        table(
            spark, "restaurant_id string", [(f"F_{number}",) for number in "1123456"]
        ),
        table(
            spark,
            schemas.LISTING_CHECKS.ddl,
            [(row_no, *check) for row_no, check in enumerate(checks)],
        ),
    )
    assert_same_rows(
        rows(accuracy_df),
        [("none", 5, 4, 0, 0, None, 0.0), ("some", 5, 4, 3, 1, 1 / 3, 0.25)],
    )
