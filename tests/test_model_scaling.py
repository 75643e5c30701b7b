"""Test that user, review and restaurant tables are not broadcast via the driver. All users and texts are synthetic."""

import re

from feedhouse.learning import aspects, food_types, recommendations, sentiment
from tests.compare import get_initial_plan


def capture_broadcast_keys(monkeypatch, module, action) -> set[str]:
    """Run `action` and return the broadcast join keys planned for DataFrames the module materializes or evaluates."""
    plans = []
    materialize = module.materialize
    measure = module.measure

    def spy_materialize(df, **options):
        plans.append(get_initial_plan(df))
        return materialize(df, **options)

    def spy_measure(model, metric, df, *scores):
        plans.append(get_initial_plan(df))
        return measure(model, metric, df, *scores)

    monkeypatch.setattr(module, "materialize", spy_materialize)
    monkeypatch.setattr(module, "measure", spy_measure)
    action()
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(r"BroadcastHashJoin \[(.*?)\]", "\n".join(plans))),
        )
    )


def test_recommender_uses_no_broadcast_joins(spark, monkeypatch):
    restaurants = spark.range(40).selectExpr("string(id) AS restaurant_id")
    reviews = spark.range(300).selectExpr(
        "id AS row_no", "string(id % 31) user_id", "string(id % 37) restaurant_id"
    )

    def recommend() -> None:
        assert (
            recommendations.recommend_restaurants(restaurants, reviews).rows.count()
            == 310
        )

    assert capture_broadcast_keys(monkeypatch, recommendations, recommend) == set()


def test_text_models_do_not_broadcast_reviews_restaurants_or_dishes(spark, monkeypatch):
    cases = spark.range(60).selectExpr(
        "id AS row_no", "string(id) AS id", "id % 2 AS kind"
    )
    cases = cases.selectExpr("*", "if(kind = 0, 'phở ngon', 'trà nhạt') AS text")
    reviews = cases.selectExpr("row_no", "id AS rating_id", "text AS feedback")
    labels = cases.selectExpr(
        "id AS rating_id", "string(kind) AS label", "double(kind) AS rating_label"
    )
    restaurants = cases.selectExpr(
        "row_no",
        "id AS restaurant_id",
        "text AS restaurant_name",
        "kind + 2 AS food_type_id",
    )
    dishes = cases.selectExpr("id AS restaurant_id", "text AS item_name")
    keys = capture_broadcast_keys(
        monkeypatch, aspects, lambda: aspects.predict_review_aspects(reviews, labels)
    )
    keys |= capture_broadcast_keys(
        monkeypatch,
        sentiment,
        lambda: sentiment.predict_review_sentiment(reviews, labels),
    )
    keys |= capture_broadcast_keys(
        monkeypatch,
        food_types,
        lambda: food_types.predict_food_types(restaurants, dishes),
    )
    assert not keys & {"rating_id", "restaurant_id", "text"}
