"""Food type classification from restaurant names and menus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import words_and_pairs
from feedhouse.learning.cues import learn_cues
from feedhouse.learning.evaluation import Predictions, is_held_out, measure
from feedhouse.operators.joins import (
    force_shuffle_join,
    shuffle_join,
    skew_join,
    union_all,
)
from feedhouse.plans.constraints import DEFAULT_FOOD_TYPE
from feedhouse.sources.scratch import materialize


def predict_food_types(restaurants: DataFrame, dishes: DataFrame) -> Predictions:
    """Classify every restaurant, returning `restaurant_id`, `food_type_id`, `held_out` and `predicted_type_id`.

    The restaurant name and each dish name vote for the type of their highest-confidence cue. Votes are weighted by
    squared confidence, so a few distinctive dishes outweigh many generic ones. Dish names repeat across menus, so
    each distinct text is tokenized and scored only once.
    """
    is_labelled = F.col("food_type_id") != DEFAULT_FOOD_TYPE
    held_out = (is_labelled & is_held_out(F.col("row_no"))).alias("held_out")
    dataset = materialize(
        restaurants.select("restaurant_id", "restaurant_name", "food_type_id", held_out)
    )
    names = dataset.selectExpr("restaurant_id", "restaurant_name AS text")
    texts = materialize(
        union_all([names, dishes.selectExpr("restaurant_id", "item_name AS text")])
    )

    training = dataset.where(is_labelled & ~F.col("held_out"))
    per_text = shuffle_join(texts, training, "restaurant_id").groupBy(
        "text", "food_type_id"
    )
    examples = per_text.agg(F.count("*").alias("copies"))
    cues = learn_cues(
        examples.withColumns(
            {"terms": words_and_pairs("text"), "labels": F.array("food_type_id")}
        )
    )

    most_common = (
        training.groupBy("food_type_id")
        .count()
        .orderBy(F.desc("count"), "food_type_id")
        .first()
    )
    fallback = F.lit(most_common.food_type_id if most_common else None).cast("bigint")
    predicted_type = F.coalesce("winner", fallback).alias("predicted_type_id")
    scored = dataset.join(
        force_shuffle_join(_predict_by_vote(texts, cues.table)), "restaurant_id", "left"
    )
    predictions = materialize(
        scored.select("restaurant_id", "food_type_id", "held_out", predicted_type)
    )

    hits = (
        (F.col("food_type_id") == prediction).cast("int")
        for prediction in (F.col("predicted_type_id"), fallback)
    )
    return Predictions(
        predictions,
        measure(
            "food_types", "accuracy", predictions.where("held_out"), *map(F.avg, hits)
        ),
    )


def _predict_by_vote(texts: DataFrame, cues: DataFrame) -> DataFrame:
    terms = (
        texts.select("text")
        .distinct()
        .withColumn("term", F.explode(words_and_pairs("text")))
    )
    best_cues = (
        skew_join(terms, cues, "term")
        .groupBy("text")
        .agg(F.max(F.struct("confidence", "label")).alias("cue"))
    )
    # Integer weights make the sums order-independent, so ties are broken deterministically.
    text_votes = best_cues.selectExpr(
        "text", "cue.label", "bigint(1e6 * cue.confidence * cue.confidence) AS weight"
    )
    votes = (
        shuffle_join(texts, text_votes, "text")
        .groupBy("restaurant_id", "label")
        .agg(F.sum("weight").alias("votes"))
    )
    return votes.groupBy("restaurant_id").agg(
        F.max(F.struct("votes", "label")).label.alias("winner")
    )
