"""Review sentiment scoring, trained on the subset of reviews that have labels."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import words_and_pairs
from feedhouse.learning.evaluation import Predictions, is_held_out, measure
from feedhouse.operators.joins import force_shuffle_join
from feedhouse.sources.scratch import materialize

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 2**16
_MAX_ITERATIONS = 20
# The ridge penalty is divided by the number of training examples, so regularisation weakens as the data grows.
_L2_PENALTY = 1.0


def predict_review_sentiment(reviews: DataFrame, labels: DataFrame) -> Predictions:
    """Score every review by ridge regression on its unigrams and bigrams.

    Output columns are `rating_id`, `held_out`, `known_score` (the mean of the review's labels) and `predicted_score`.
    """
    scores = labels.groupBy("rating_id").agg(F.avg("rating_label").alias("known_score"))
    texts = reviews.select(
        "rating_id", is_held_out(F.col("row_no")).alias("held_out"), "feedback"
    )
    dataset = materialize(texts.join(force_shuffle_join(scores), "rating_id", "left"))
    training = dataset.where("known_score IS NOT NULL AND NOT held_out")
    size, min_score, mean_score, max_score = training.agg(
        *(f("known_score") for f in (F.count, F.min, F.avg, F.max))
    ).first()

    if min_score == max_score:
        scored = dataset.withColumn("predicted_score", F.lit(min_score).cast("double"))
    else:
        clipped = F.least(F.greatest("prediction", F.lit(min_score)), F.lit(max_score))
        scored = (
            _fit_ridge(training, size)
            .transform(_with_features(dataset))
            .withColumn("predicted_score", clipped)
        )
    predictions = materialize(
        scored.select("rating_id", "held_out", "known_score", "predicted_score")
    )

    held_out = predictions.where("known_score IS NOT NULL AND held_out")
    errors = _rmse(F.col("predicted_score")), _rmse(F.lit(mean_score))
    return Predictions(
        predictions, measure("review_sentiment", "rmse", held_out, *errors)
    )


def _with_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="present", numFeatures=_NUM_FEATURES, binary=True
    )
    hashed = hashing_tf.transform(df.withColumn("terms", words_and_pairs("feedback")))
    return Normalizer(inputCol="present", outputCol="features").transform(hashed)


def _fit_ridge(training: DataFrame, size: int) -> LinearRegressionModel:
    ridge = LinearRegression(
        regParam=_L2_PENALTY / size, standardization=False, maxIter=_MAX_ITERATIONS
    )
    examples = (
        _with_features(training)
        .selectExpr("features", "known_score AS label")
        .persist()
    )
    try:
        return ridge.fit(examples)
    finally:
        examples.unpersist()


def _rmse(predicted: Column) -> Column:
    return F.sqrt(F.avg((predicted - F.col("known_score")) ** 2))
