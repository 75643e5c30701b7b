"""Topic extraction for recurring complaints, using only review texts and ratings.

A complaint is a phrase that makes a poor rating much more likely, such as "cold" or "not worth". Phrases that co-occur
with the same words within a clause are clustered into a topic. The reviews are scanned a fixed number of times; only
the much smaller phrase table is processed iteratively.
"""

from __future__ import annotations

import unicodedata
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.concurrency import run_concurrently
from feedhouse.functions.text import words, words_and_pairs
from feedhouse.operators.joins import skew_join, union_all
from feedhouse.operators.phrase_counts import phrase_counts
from feedhouse.operators.ranking import top_k, top_k_per_group
from feedhouse.sources.scratch import materialize

POOR_RATING_THRESHOLD = 2
NUM_TOPICS = 8
OTHER_TOPIC = {"topic_id": 0, "phrases": "other"}

_CLAUSE_PATTERN = r"([\p{L}\p{M}\p{N} ]++)"
# Words that are common in complaints but not specific to a topic: degree adverbs ("too", "a bit", "extremely"),
# particles, and generic sentiment words ("bad", "dull", "disappointed", "good", "great").
_STOP_WORDS = "quá hơi rất khá cực kỳ lắm luôn nha tệ chán thất vọng tốt tuyệt"
# "Not" modifies the following word, so a bigram that ends with it is incomplete.
_NEGATION = "không"
_MIN_ODDS_RATIO = 3
_PRIOR_COUNT = 20
# A bigram with at least this share of a word's mentions is treated as a compound, and the word as one of its syllables.
_COMPOUND_SHARE = 0.8
_CONTEXT_DIMENSIONS = 1024
# k-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 8
_PHRASES_IN_TITLE = 5


def extract_complaint_topics(reviews: DataFrame, topics: int = NUM_TOPICS) -> DataFrame:
    """Return the number of `complaints` per restaurant and topic, and their share of its poor reviews as `weight`.

    `topic_id` ranks the topics by frequency, and `phrases` lists a topic's most frequent phrases. Poor reviews that
    match no topic are counted under `OTHER_TOPIC`, so every restaurant with a poor review is included.
    """
    # A rating of 0 means "not rated".
    rated = reviews.where("rating > 0").withColumn(
        "poor", F.col("rating") <= POOR_RATING_THRESHOLD
    )
    rated = materialize(rated.select("rating_id", "restaurant_id", "feedback", "poor"))
    poor_reviews = rated.where("poor")
    phrases = _drop_overlapping_phrases(
        materialize(_find_discriminative_phrases(rated))
    )

    clauses = poor_reviews.withColumn(
        "clause", F.explode(F.regexp_extract_all("feedback", F.lit(_CLAUSE_PATTERN)))
    )
    ngrams = clauses.withColumn("phrase", F.explode(words_and_pairs("clause"))).drop(
        "feedback", "poor"
    )
    mentions = materialize(skew_join(ngrams, materialize(phrases), "phrase"))
    clustered = materialize(_cluster_phrases(_build_context_vectors(mentions), topics))

    phrase_topics = materialize(
        skew_join(clustered, _build_topic_titles(clustered, topics), "cluster").select(
            "phrase", *OTHER_TOPIC
        )
    )
    review_topics = (
        skew_join(mentions, phrase_topics, "phrase")
        .select("rating_id", *OTHER_TOPIC)
        .distinct()
    )
    labelled = (
        poor_reviews.select("rating_id", "restaurant_id")
        .join(review_topics, "rating_id", "left")
        .fillna(OTHER_TOPIC)
    )
    counts = labelled.groupBy("restaurant_id", *OTHER_TOPIC).agg(
        F.count("*").alias("complaints")
    )
    totals = poor_reviews.groupBy("restaurant_id").agg(
        F.count("*").alias("poor_reviews")
    )
    return counts.join(totals, "restaurant_id").withColumn(
        "weight", F.col("complaints") / F.col("poor_reviews")
    )


def _find_discriminative_phrases(rated: DataFrame) -> DataFrame:
    """Return unigrams and bigrams that strongly raise the odds of a poor rating, with their poor review counts."""
    poor_count = F.count_if("poor")
    other_count = F.count_if(~F.col("poor"))
    prior_odds = rated.agg(poor_count / (other_count + 1)).scalar()
    counts = phrase_counts(rated, "feedback", "poor").toDF(
        "phrase", "mentions", "others"
    )
    # Smooth with pseudocounts at the prior odds so that rare phrases do not pass by chance.
    smoothed_odds = (F.col("mentions") + prior_odds * _PRIOR_COUNT) / (
        F.col("others") + _PRIOR_COUNT
    )
    is_discriminative = (F.col("mentions") > 0) & (
        smoothed_odds >= prior_odds * _MIN_ODDS_RATIO
    )
    tokens = F.split("phrase", " ")
    has_stop_word = F.arrays_overlap(tokens, F.lit(_spelling_variants(_STOP_WORDS)))
    ends_with_negation = F.element_at(tokens, -1).isin(_spelling_variants(_NEGATION))
    return counts.where(is_discriminative & ~has_stop_word & ~ends_with_negation).drop(
        "others"
    )


def _spelling_variants(text: str) -> list[str]:
    """Return each word in its original, decomposed (NFD) and unaccented forms."""
    decomposed = unicodedata.normalize("NFD", text)
    return sorted(
        {
            *text.split(),
            *decomposed.split(),
            *decomposed.encode("ascii", "ignore").decode().split(),
        }
    )


def _drop_overlapping_phrases(phrases: DataFrame) -> DataFrame:
    """Keep compounds over their syllables; otherwise keep a unigram ("cold") over its bigrams ("very cold")."""
    bigrams = phrases.where(F.col("phrase").contains(" ")).withColumn(
        "word", F.explode(F.split("phrase", " "))
    )
    overlaps = skew_join(
        bigrams, phrases.toDF("word", "word_mentions"), "word"
    ).withColumn(
        "compound", F.col("mentions") >= F.col("word_mentions") * _COMPOUND_SHARE
    )
    syllables = overlaps.where("compound").selectExpr("word AS phrase")
    redundant_bigrams = (
        overlaps.groupBy("phrase")
        .agg(F.bool_or("compound").alias("compound"))
        .where("NOT compound")
    )
    return phrases.join(
        union_all([syllables, redundant_bigrams]), "phrase", "left_anti"
    )


def _build_context_vectors(mentions: DataFrame) -> DataFrame:
    """Build a unit vector of hashed context words per phrase, weighted by positive pointwise mutual information."""
    context_word = F.explode_outer(
        F.array_except(words("clause"), F.split("phrase", " "))
    ).alias("word")
    slots = mentions.select("phrase", "mentions", context_word).withColumn(
        "slot", F.pmod(F.hash("word"), _CONTEXT_DIMENSIONS)
    )
    shares = slots.groupBy("phrase", "mentions", "slot").agg(
        (F.count("*") / F.col("mentions")).alias("share")
    )
    slot_counts = slots.groupBy("slot").agg(F.count("*").alias("uses"))
    pmi = F.log(F.col("share") * mentions.agg(F.count("*")).scalar() / F.col("uses"))
    weighted = skew_join(shares, slot_counts, "slot").withColumn(
        "weight", F.col("share") * F.greatest(pmi, F.lit(0.0))
    )
    entries = F.map_from_entries(F.collect_list(F.struct("slot", "weight"))).alias(
        "entries"
    )
    dense = F.expr(
        f"transform(sequence(0, {_CONTEXT_DIMENSIONS - 1}), slot -> coalesce(entries[slot], 0D))"
    )
    vectors = (
        weighted.groupBy("phrase", "mentions")
        .agg(entries)
        .withColumn("vector", array_to_vector(dense))
    )
    return (
        Normalizer(inputCol="vector", outputCol="features")
        .transform(vectors)
        .drop("entries", "vector")
    )


def _cluster_phrases(contexts: DataFrame, topics: int) -> DataFrame:
    """Cluster phrases, fitting on distinct vectors as Spark's k-means fails with fewer than k initial centroids."""
    contexts = materialize(contexts)
    distinct_vectors = contexts.groupBy("features").agg(
        F.sum("mentions").alias("mentions"), F.min("phrase").alias("phrase")
    )
    # Initial centroids are sampled by row position, so sort for deterministic results.
    distinct_vectors = materialize(distinct_vectors.orderBy("phrase"))
    k = min(topics, distinct_vectors.count())
    if k < 2:
        return contexts.select("phrase", "mentions", F.lit(0).alias("cluster"))
    k_means = partial(
        KMeans, k=k, initMode="random", weightCol="mentions", predictionCol="cluster"
    )
    fit_tasks = (
        partial(k_means(seed=seed).fit, distinct_vectors)
        for seed in range(_NUM_RESTARTS)
    )
    best_model = min(
        run_concurrently(contexts.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(contexts).drop("features")


def _build_topic_titles(clustered: DataFrame, topics: int) -> DataFrame:
    sizes = clustered.groupBy("cluster").agg(
        F.sum("mentions").alias("mentions"), F.min("phrase").alias("phrase")
    )
    topic_ids = top_k(sizes, [F.desc("mentions"), "phrase"], topics).selectExpr(
        "cluster", "rank AS topic_id"
    )
    top_phrases = top_k_per_group(
        clustered, ["cluster"], [F.desc("mentions"), "phrase"], _PHRASES_IN_TITLE
    )
    title = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "phrase"))).phrase, ", "
    )
    return (
        top_phrases.groupBy("cluster")
        .agg(title.alias("phrases"))
        .join(topic_ids, "cluster")
    )
