"""Count-based learning of the terms that predict each label.

The model is a table of cues, as in a decision list (Yarowsky 1994). It is trained in one pass over the texts, supports
any number of labels and terms, is applied with a join, and is human-readable.
"""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import skew_join
from feedhouse.sources.scratch import materialize

# A cue must either at least double the odds of its label or predict it with high confidence.
_MIN_ODDS_RATIO = 2
_HIGH_CONFIDENCE = 0.9
# Pseudocount of unlabelled occurrences added to each term to down-weight rare terms.
_SMOOTHING = 2
# Sentinel term added to every example. Real terms are never empty, so it cannot collide with one.
_WILDCARD = ""


class Cues(NamedTuple):
    """`table` holds a `confidence` per `term` and `label`. `commonest` is the fallback label when no cue matches."""

    table: DataFrame
    commonest: Any


def learn_cues(examples: DataFrame) -> Cues:
    """Learn cues from rows with arrays of distinct `terms` and `labels`, weighting each row by `copies`."""
    occurrences = examples.select(
        "copies", "labels", F.explode(F.array_append("terms", _WILDCARD)).alias("term")
    )
    labelled = occurrences.select(
        "copies", "term", F.posexplode("labels").alias("position", "label")
    )
    # Every example has exactly one first label, so summing `first` over a term's labels gives its example count.
    first_label_count = F.sum(F.when(F.col("position") == 0, F.col("copies"))).alias(
        "first"
    )
    counts = materialize(
        labelled.groupBy("term", "label").agg(
            F.sum("copies").alias("both"), first_label_count
        )
    )

    term_stats = skew_join(
        counts, counts.groupBy("term").agg(F.sum("first").alias("examples")), "term"
    )
    is_wildcard = F.col("term") == _WILDCARD
    label_priors = term_stats.where(is_wildcard).selectExpr(
        "label", "`both` / examples AS share"
    )
    confidence = F.col("both") / (F.col("examples") + _SMOOTHING)
    prior = F.col("share")
    raises_odds = confidence * (1 - prior) >= (1 - confidence) * prior * _MIN_ODDS_RATIO
    is_discriminative = raises_odds | (confidence >= _HIGH_CONFIDENCE)
    cues = (
        skew_join(term_stats, label_priors, "label")
        .where(is_discriminative)
        .select("term", "label", confidence.alias("confidence"))
    )

    most_common = counts.where(is_wildcard).orderBy(F.desc("both"), "label").first()
    return Cues(materialize(cues), most_common.label if most_common else None)
