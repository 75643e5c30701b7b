"""The learned models, by held-out quality, planted structure and plain Python. All reviews and names are made up."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedhouse.learning.aspects import predict_review_aspects
from feedhouse.learning.complaints import extract_complaint_topics
from feedhouse.learning.evaluation import QUALITY_DDL
from feedhouse.learning.fair_ratings import debiased_ratings
from feedhouse.learning.food_types import predict_food_types
from feedhouse.learning.recommendations import recommend_restaurants
from feedhouse.learning.sentiment import predict_review_sentiment
from feedhouse.learning.zones import assign_dining_zones
from feedhouse.queries import learning, sql
from feedhouse.schemas import Table
from feedhouse.sources.folders import ParquetFolder
from tests.compare import assert_same_rows, connect_duckdb, rows, table
from tests.crawls import make_listing, write_crawl

TEXTS_DDL = "rating_id string, row_no bigint, feedback string"
LABELS_DDL = "rating_id string, label string, rating_label double"


@pytest.fixture
def evaluated(spark, data_root, tmp_path):
    """Run a predictive query, recompute its quality from the `predicted` rows in SQL, and compare its own report."""
    data_dir = str(data_root / "sf0.01")

    def run(query, uses, outcomes, score="avg(score)"):
        connection = connect_duckdb(data_dir)
        connection.register(
            "predicted",
            query(spark, data_dir, ParquetFolder(spark, tmp_path)).toArrow(),
        )
        for name in uses:
            connection.sql(sql.build_statement(name)).create_view(name)
        [(cases, recomputed)] = connection.sql(
            f"SELECT count(*), {score} FROM ({outcomes})"
        ).fetchall()
        reported = (
            ParquetFolder(spark, tmp_path)
            .read(Table(f"{query.__name__}_quality", QUALITY_DDL))
            .first()
        )
        assert cases >= 50 and (reported.held_out, reported.score) == (
            cases,
            pytest.approx(recomputed),
        )
        return recomputed, reported.baseline

    return run


def test_aspects_clearly_beat_the_commonest_label(evaluated):
    outcomes = """SELECT any_value(aspects) AS found, list(DISTINCT label) AS given
                  FROM predicted JOIN accepted_labels USING (rating_id)
                  WHERE held_out AND label IS NOT NULL GROUP BY rating_id"""
    f1 = "2 * sum(len(list_intersect(found, given))) / sum(len(found) + len(given))"
    score, baseline = evaluated(
        learning.predict_review_aspects, ["accepted_labels"], outcomes, f1
    )
    assert score >= baseline + 0.25


def test_sentiment_clearly_beats_the_mean(evaluated):
    outcomes = """SELECT any_value(predicted_score) - avg(rating_label) AS miss
                  FROM predicted JOIN accepted_labels USING (rating_id)
                  WHERE held_out AND rating_label IS NOT NULL GROUP BY rating_id"""
    rmse = "sqrt(avg(miss * miss))"
    error, baseline = evaluated(
        learning.predict_review_sentiment, ["accepted_labels"], outcomes, rmse
    )
    assert error <= baseline * 0.75


def test_food_types_clearly_beat_the_commonest_type(evaluated):
    outcomes = """SELECT (predicted_type_id = known.food_type_id)::INT AS score
                  FROM predicted JOIN final_restaurants known USING (restaurant_id) WHERE held_out"""
    score, baseline = evaluated(
        learning.predict_food_types, ["final_restaurants"], outcomes
    )
    assert score >= baseline + 0.3


def test_recommendations_beat_the_chart(evaluated):
    outcomes = """SELECT (count(rank) > 0)::INT AS score
                  FROM (SELECT user_id, restaurant_id
                        FROM final_reviews SEMI JOIN final_restaurants USING (restaurant_id)
                        GROUP BY ALL HAVING min(row_no) % 5 = 0)
                  LEFT JOIN predicted USING (user_id, restaurant_id)
                  WHERE user_id IN (SELECT user_id FROM predicted) GROUP BY user_id"""
    score, baseline = evaluated(
        learning.recommend_restaurants, ["final_reviews", "final_restaurants"], outcomes
    )
    assert score > baseline


def test_the_quality_overview_lists_all_models(spark, example_dir):
    overview = rows(learning.model_quality(spark, example_dir), "model")
    assert overview == [
        ("food_types",),
        ("recommendations",),
        ("review_aspects",),
        ("review_sentiment",),
    ]


@pytest.fixture
def labelled(spark):
    """Clear training reviews, held-out ones whose labels say otherwise, and odd unlabelled ones."""
    kinds = {
        "phở ngon": (["food"], 5.0),
        "giá đắt": (["price"], 2.0),
        "PHỞ ngon, giá đắt": (["food", "price"], 3.5),
    }
    texts = [(str(row_no), row_no, text) for row_no, text in enumerate([*kinds] * 30)]
    labels = [
        (id_, "leaked", 100.0) if row_no % 5 == 0 else (id_, label, kinds[text][1])
        for id_, row_no, text in texts
        for label in kinds[text][0]
    ]
    texts += [
        ("empty", 101, ""),
        ("unseen", 102, "😋 xyz"),
        ("long", 103, "ừ " * 20_000 + "giá đắt"),
    ]
    return table(spark, TEXTS_DDL, texts), table(
        spark, LABELS_DDL, [*labels, ("1", None, None), (None, "food", 1.0)]
    )


def test_aspects_come_from_the_whole_text_and_never_from_held_out_labels(labelled):
    predicted = dict(
        predict_review_aspects(*labelled).rows.select("rating_id", "aspects").collect()
    )
    assert [predicted[str(row_no)] for row_no in range(90)] == [
        ["food"],
        ["price"],
        ["food", "price"],
    ] * 30
    assert (predicted["empty"], predicted["unseen"], predicted["long"]) == (
        ["food"],
        ["food"],
        ["price"],
    )


def test_sentiment_stays_in_the_training_range_and_is_equal_for_equal_texts(labelled):
    predicted = dict(
        predict_review_sentiment(*labelled)
        .rows.select("rating_id", "predicted_score")
        .collect()
    )
    assert len(predicted) == 93 and all(2 <= score <= 5 for score in predicted.values())
    assert sorted({predicted[str(row_no)] for row_no in range(90)}) == pytest.approx(
        [2, 3.5, 5], abs=0.2
    )


def test_texts_without_anything_to_learn_from(spark):
    texts = table(spark, TEXTS_DDL, [("1", 5, "ngon")])
    labels = table(spark, LABELS_DDL, [("1", "food", 4.0)])
    assert rows(predict_review_aspects(texts, labels).rows) == [("1", True, [])]
    assert rows(predict_review_sentiment(texts, labels).rows) == [
        ("1", True, 4.0, None)
    ]


def test_food_types_come_from_name_or_menu_or_else_the_commonest(spark):
    known = [(f"p{n}", "Phở", 7, 5 * n + 1) for n in range(9)] + [
        (f"t{n}", "Tiệm", 8, 5 * n + 2) for n in range(8)
    ]
    asked = [
        ("by name", "tiệm", 1, 0),
        ("by menu", "", 1, 1),
        ("blank", "", 1, 2),
        ("held out", "Phở", 9, 5),
    ]
    layout = (
        "restaurant_id string, restaurant_name string, food_type_id long, row_no long"
    )
    restaurants = table(spark, layout, known + asked)
    menus = [(f"t{n}", "Trà sữa") for n in range(8)] + [
        ("by menu", "trà sữa nóng"),
        ("no such place", "Phở"),
    ]
    predicted = predict_food_types(
        restaurants, table(spark, "restaurant_id string, item_name string", menus)
    ).rows
    expected = [
        ("blank", 1, False, 7),
        ("by menu", 1, False, 8),
        ("by name", 1, False, 8),
        ("held out", 9, True, 7),
    ]
    assert rows(predicted.where("food_type_id IN (1, 9)")) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_debiased_ratings_equal_plain_loops(spark, many_tasks, broadcast_bytes):
    draw = random.Random(0)
    reviews = [
        (draw.choice("aaabcdef"), str(draw.randrange(12)), draw.randrange(51) / 10)
        for _ in range(200)
    ]
    mean = sum(rating for *_, rating in reviews) / len(reviews)
    offsets = [defaultdict(float), defaultdict(float)]
    for side in [0, 1] * 10:
        for key in {review[side] for review in reviews}:
            own = [review for review in reviews if review[side] == key]
            errors = [
                review[2] - mean - offsets[1 - side][review[1 - side]] for review in own
            ]
            offsets[side][key] = sum(errors) / (len(errors) + 5)
    ratings = {
        key: [rating for restaurant, _, rating in reviews if restaurant == key]
        for key in offsets[0]
    }
    expected = [
        (key, len(own), sum(own) / len(own), mean + offsets[0][key])
        for key, own in ratings.items()
    ]
    given = table(spark, "restaurant_id string, user_id string, rating double", reviews)
    assert_same_rows(
        rows(debiased_ratings(given, broadcast_bytes=broadcast_bytes)), expected
    )


def test_every_active_user_gets_as_many_eligible_restaurants_as_there_are(
    spark, many_tasks
):
    draw = random.Random(0)
    places = [f"r{number}" for number in range(120)]
    visits = [
        (f"u{user}", place)
        for user in range(150)
        for place in draw.sample(places, draw.randint(1, 9))
    ]
    reviews = [(*visit, draw.randrange(1000)) for visit in visits * 2]
    reviews += [
        (f"all but {spare}", place, 1)
        for spare in (0, 4, 15)
        for place in [*places[spare:], "unlisted"]
    ]
    first_row = {
        (user, place): row_no
        for user, place, row_no in sorted(reviews, reverse=True)
        if place in places
    }
    been, tested = defaultdict(set), defaultdict(set)
    for (user, place), row_no in first_row.items():
        (been if row_no % 5 else tested)[user].add(place)
    guests = Counter(place for own in been.values() for place in own)
    chart = sorted(guests, key=lambda place: (-guests[place], place))
    eligible = {
        user: [place for place in chart if place not in own]
        for user, own in been.items()
        if len(own) >= 3
    }

    recommended, quality = recommend_restaurants(
        table(spark, "restaurant_id string", zip([*places, "never visited"])),
        table(spark, "user_id string, restaurant_id string, row_no bigint", reviews),
    )
    lists = defaultdict(dict)
    for user, rank, place in rows(recommended):
        lists[user][rank] = place
    assert set(lists) <= set(eligible)
    for user, options in eligible.items():
        assert list(lists[user]) == list(range(1, min(10, len(options)) + 1))
        assert len(set(lists[user].values()) & set(options)) == len(lists[user])
    popular_hits = [
        bool(tested[user] & set(options[:10]))
        for user, options in eligible.items()
        if tested[user]
    ]
    assert (quality.held_out, quality.baseline) == (
        len(popular_hits),
        pytest.approx(np.mean(popular_hits)),
    )


def test_a_very_active_user_still_gets_the_places_of_their_own_group(spark):
    draw = random.Random(0)
    own = [f"own {n}" for n in range(130)]
    other = [f"other {n}" for n in range(15)]
    visits = [
        (f"peer {n}", place)
        for n in range(20)
        for place in [*own[:110], *draw.sample(own[110:], 10)]
    ]
    visits += [("regular", place) for place in own[:110]] + [
        (f"fan {n}", place) for n in range(60) for place in other
    ]
    recommended, _ = recommend_restaurants(
        table(spark, "restaurant_id string", zip(own + other)),
        table(
            spark,
            "user_id string, restaurant_id string, row_no bigint",
            [(*visit, 1) for visit in visits],
        ),
    )
    offered = {
        place
        for (place,) in rows(recommended.where("user_id = 'regular'"), "restaurant_id")
    }
    assert len(offered & set(own[110:])) == 10


def test_zones_are_nearest_settled_and_not_empty(spark):
    draw = np.random.default_rng(0)
    cities = {
        1: [
            *draw.normal((10.8, 106.7), 0.05, (4000, 2)).tolist(),
            *[(10.9, 106.9)] * 2000,
            (-60.0, 3.0),
        ],
        2: [(21.0, 105.8), (21.0, 105.8), (21.1, 105.8), (0.0, 105.8)],
    }
    unusable = [(0.0, 0.0), (106.7, 10.8)]
    records = [
        (f"{city} {n}", city, *at)
        for city in cities
        for n, at in enumerate([*cities[city], *unusable])
    ]
    zoned = assign_dining_zones(
        table(
            spark,
            "restaurant_id string, city_id long, latitude double, longitude double",
            records,
        )
    )
    for city, zones in ((1, 8), (2, 3)):
        found = np.array(
            rows(zoned.where(F.col("city_id") == city).drop("restaurant_id", "city_id"))
        )
        points, zone_ids = found[:, :2], found[:, 2].astype(int)
        centres = np.unique(found[:, 2:], axis=0)
        assert len(points) == len(cities[city]) and centres[:, 0].tolist() == list(
            range(1, zones + 1)
        )
        costs = ((points[:, None] - centres[:, 1:]) ** 2).sum(axis=2)
        assert (costs.argmin(axis=1) + 1 == zone_ids).all()
        at_means = sum(
            ((points[zone_ids == z] - points[zone_ids == z].mean(axis=0)) ** 2).sum()
            for z in set(zone_ids)
        )
        assert at_means >= costs.min(axis=1).sum() * 0.99 - 1e-9


def test_the_matcher_finds_planted_twins_and_rejects_namesakes_and_neighbours(
    spark, tmp_path
):
    draw = random.Random(0)

    def word():
        return "".join(draw.choices("abcdeghiklmnostuvy", k=7))

    def place():
        position = {
            "latitude": f"{10.7 + draw.random() / 5:.6f}",
            "longitude": f"{106.6 + draw.random() / 5:.6f}",
        }
        record = make_listing(
            None, f"{word()} {word()}", f"{draw.randrange(999)} {word()}", **position
        )
        return record, [word() for _ in range(8)]

    feeds, expected = defaultdict(list), set()
    for number in range(150):
        (own, menu), (other, other_menu) = place(), place()
        twin, twin_menu, verdict = [
            (own, menu[1:], "confirmed"),
            (
                {
                    **own,
                    "restaurant_name": own["restaurant_name"][1:],
                    "address": f"Số {own['address']}",
                },
                [],
                "found",
            ),
            (
                {
                    **own,
                    "restaurant_name": f"{own['restaurant_name']} online",
                    "address": None,
                },
                menu,
                "found",
            ),
            (
                {**other, "restaurant_name": own["restaurant_name"]},
                other_menu,
                "rejected",
            ),
            (
                {**other, "address": own["address"], "latitude": None},
                other_menu,
                "rejected",
            ),
            (
                {**own, "restaurant_name": other["restaurant_name"]},
                other_menu,
                "rejected",
            ),
            (other, other_menu, None),
        ][number % 7]
        for feed, record, dishes in (
            ("primary", own, menu),
            ("secondary", twin, twin_menu),
        ):
            feeds[f"{feed}_restaurants"].append(
                {**record, "restaurant_id": str(number)}
            )
            for dish in dishes:
                feeds[f"{feed}_dishes"].append(
                    {"restaurant_id": str(number), "item_name": dish, "dish_name": dish}
                )
        if verdict:
            expected.add((f"F_{number}", f"B_{number}", verdict))
    matches = learning.learned_listing_matcher(spark, write_crawl(tmp_path, **feeds))
    assert set(rows(matches, "secondary_id", "primary_id", "verdict")) == expected


@pytest.mark.parametrize("lacking", [{}, {"address": None}, {"latitude": None}])
def test_the_matcher_finds_renamed_outlets_of_chains_in_malls(spark, tmp_path, lacking):
    draw, feeds = random.Random(0), defaultdict(list)

    def words(count):
        return ["".join(draw.choices("abcdeghiklmnostuvy", k=7)) for _ in range(count)]

    def site():
        position = {
            "latitude": f"{10.7 + draw.random() / 5:.6f}",
            "longitude": f"{106.6 + draw.random() / 5:.6f}",
        }
        return {"address": f"{draw.randrange(999)} {words(1)[0]}", **position}

    def add(feed, restaurant_id, name, menu, where):
        feeds[f"{feed}_restaurants"].append(make_listing(restaurant_id, name, **where))
        feeds[f"{feed}_dishes"] += [
            {"restaurant_id": restaurant_id, "item_name": x, "dish_name": x}
            for x in menu
        ]

    for number in range(30):
        name, menu, mall = " ".join(words(2)), words(8), site()
        add("primary", f"1{number}", name, menu, site())
        add("primary", f"2{number}", " ".join(words(2)), words(8), mall)
        add("primary", f"3{number}", name, menu, mall)
        add(
            "secondary",
            str(number),
            f"{name} online",
            menu,
            {**mall, "address": f"Số {mall['address']}", **lacking},
        )
    matches = learning.learned_listing_matcher(spark, write_crawl(tmp_path, **feeds))
    expected = sorted((f"F_{number}", f"B_3{number}", "found") for number in range(30))
    assert rows(matches, "secondary_id", "primary_id", "verdict") == expected


def test_learned_matching_agrees_with_the_clerks_more_than_exact_matching(
    spark, data_root
):
    exact, learned = (
        learning.match_accuracy(spark, str(data_root / "sf0.01"))
        .orderBy("matcher")
        .collect()
    )
    assert exact.checked == learned.checked >= 100
    assert learned.precision > exact.precision and learned.recall > exact.recall


def test_every_restaurant_with_a_poor_review_has_a_complaint_topic(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    poor = f"SELECT restaurant_id, count(*) FROM ({sql.build_statement('final_reviews')}) WHERE 0 < rating AND rating <= 2"
    found = (
        learning.review_complaint_topics(spark, data_dir)
        .select("restaurant_id", "poor_reviews")
        .distinct()
    )
    assert (
        rows(found)
        == sorted(connect_duckdb(data_dir).sql(f"{poor} GROUP BY 1").fetchall())
        != []
    )


def test_complaints_about_the_same_thing_form_one_topic(spark):
    poor = [
        ("kitchen", f"{food} quá {fault}")
        for food in ("món ăn", "cơm")
        for fault in ("nguội", "mặn")
    ] * 30
    poor += [
        ("courier", f"{who} {fault}! " * 2)
        for who in ("tài xế", "shipper")
        for fault in ("trễ", "cộc lốc")
    ] * 10
    poor += [("courier", "")] * 40
    praise = [("kitchen", "món ăn ngon, cơm dẻo, tài xế nhanh, shipper vui")] * 600
    records = (
        [(*review, 1.0) for review in poor]
        + [(*review, 5.0) for review in praise]
        + [("unrated", "nguội", 0.0)]
    )
    numbered = [(str(number), *record) for number, record in enumerate(records)]
    reviews = table(
        spark,
        "rating_id string, restaurant_id string, feedback string, rating double",
        numbered,
    )
    expected = [
        ("courier", 2, "cộc lốc, trễ", 40, 80, 0.5),
        ("kitchen", 1, "mặn, nguội", 120, 120, 1.0),
    ]
    assert rows(extract_complaint_topics(reviews, topics=2)) == [
        ("courier", 0, "other", 40, 80, 0.5),
        *expected,
    ]
    found = rows(extract_complaint_topics(reviews, topics=8), "phrases")
    assert found == [
        ("cộc lốc, trễ",),
        ("mặn, nguội",),
        ("other",),
    ], "there are fewer contexts than topics"
