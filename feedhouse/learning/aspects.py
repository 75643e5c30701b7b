"""Multi-label classification of review aspects, such as food, price or delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.text import words
from feedhouse.learning.cues import learn_cues
from feedhouse.learning.evaluation import Predictions, is_held_out, measure
from feedhouse.operators.joins import force_shuffle_join, skew_join
from feedhouse.sources.scratch import materialize


def predict_review_aspects(reviews: DataFrame, labels: DataFrame) -> Predictions:
    """Predict each review's aspects from its text, returning `rating_id`, `held_out` and a sorted `aspects` array.

    An aspect's score is the highest confidence among the review's cue terms for it. Each review is assigned its
    top-scoring aspect and any others that meet the threshold tuned on the training set.
    """
    ground_truth = (
        labels.dropna(subset="label")
        .groupBy("rating_id")
        .agg(F.collect_set("label").alias("labels"))
    )
    texts = reviews.select(
        "rating_id", is_held_out(F.col("row_no")).alias("held_out"), "feedback"
    )
    examples = materialize(
        texts.join(force_shuffle_join(ground_truth), "rating_id", "left")
    )
    train_df = examples.where("labels IS NOT NULL AND NOT held_out")
    cues = learn_cues(
        train_df.withColumns({"terms": words("feedback"), "copies": F.lit(1)})
    )

    matched_terms = skew_join(
        examples.select("rating_id", F.explode(words("feedback")).alias("term")),
        cues.table,
        "term",
    )
    aspect_scores = matched_terms.groupBy("rating_id", "label").agg(
        F.max("confidence").alias("confidence")
    )
    candidates = aspect_scores.groupBy("rating_id").agg(
        F.collect_list(F.struct("confidence", "label")).alias("options")
    )
    scored = materialize(
        examples.drop("feedback").join(
            force_shuffle_join(candidates), "rating_id", "left"
        )
    )

    threshold = _find_best_threshold(
        scored.where("labels IS NOT NULL AND NOT held_out")
    )
    top_candidate = F.array_max("options")
    selected = F.filter(
        "options",
        lambda candidate: (candidate.confidence >= threshold)
        | (candidate == top_candidate),
    )
    fallback = F.array_compact(F.array(F.lit(cues.commonest).cast("string")))
    predicted = scored.withColumn(
        "aspects", F.coalesce(F.sort_array(selected.label), fallback)
    )

    test_df = predicted.where("labels IS NOT NULL AND held_out")
    metrics = measure(
        "review_aspects", "f1", test_df, _f1(F.col("aspects")), _f1(fallback)
    )
    return Predictions(predicted.select("rating_id", "held_out", "aspects"), metrics)


def _find_best_threshold(train_df: DataFrame) -> float:
    """Return the confidence threshold, in steps of 0.01, that minimizes classification errors."""
    candidates = train_df.select("labels", F.inline("options"))
    gain = F.when(F.array_contains("labels", F.col("label")), 1).otherwise(-1)
    confidence_bin = F.floor(F.col("confidence") * 100) / 100
    gain_by_bin = candidates.groupBy(confidence_bin.alias("threshold")).agg(
        F.sum(gain).alias("gain")
    )
    cumulative_gain = gain_by_bin.withColumn(
        "gain", F.sum("gain").over(Window.orderBy(F.desc("threshold")))
    )
    best = cumulative_gain.orderBy(F.desc("gain"), "threshold").first()
    return best.threshold if best else 1.0


def _f1(predicted: Column) -> Column:
    true_positives = F.sum(F.size(F.array_intersect(predicted, "labels")))
    return F.try_divide(true_positives * 2, F.sum(F.size(predicted) + F.size("labels")))
