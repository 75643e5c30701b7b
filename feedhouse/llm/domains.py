"""A naive Bayes domain classifier for text, trained and applied using only DataFrame functions."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.tables import (
    collection_literal,
    labelled_sample,
    lookup,
    repartition_small_input,
)
from feedhouse.sources.scratch import materialize

UNKNOWN = "unknown"

# Maximum number of domains whose log likelihoods are summed in one aggregation, to keep the generated code small.
_DOMAIN_BATCH_SIZE = 32


class DomainClassifier(NamedTuple):
    """A fitted model: the domains, their log priors, and a table of per-domain `log_likelihoods` by hash `bucket`."""

    domains: list[str]
    log_priors: list[float]
    table: DataFrame
    buckets: int


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int = 10_000,
    n_buckets: int = 2**15,
) -> DomainClassifier:
    """Fit a classifier for `label_column` of `labels` on the hashed words of at most `max_examples` full documents.

    Null labels and labels with no matching document are ignored, and texts are deduplicated. Each distinct label in
    the sample becomes a domain. If the sample is empty, the only domain is `UNKNOWN`.
    """
    sample = labelled_sample(
        docs.select("doc_id", "text"), labels, label_column, max_examples
    )
    words = _hash_words(
        sample.select(F.col("label").cast("string"), "doc.text"), n_buckets
    )
    counts = words.groupBy("label", "bucket").agg(
        F.count("bucket").alias("words"), F.count_if("opens").alias("texts")
    )
    counts = materialize(counts)
    totals = sorted(counts.groupBy("label").sum("texts", "words").collect()) or [
        (UNKNOWN, 1, 0)
    ]
    domains, text_counts, word_counts = map(list, zip(*totals))

    counts_by_label = F.map_from_entries(F.collect_list(F.struct("label", "words")))
    log_likelihoods = F.zip_with(
        collection_literal(domains, "array<string>"),
        collection_literal(word_counts, "array<bigint>"),
        lambda domain, total: F.log(
            (F.coalesce(F.col("seen")[domain], F.lit(0)) + 0.1)
            / (total + 0.1 * n_buckets)
        ),
    )
    table = (
        counts.dropna(subset="bucket")
        .groupBy("bucket")
        .agg(counts_by_label.alias("seen"))
    )
    table = materialize(
        table.select("bucket", log_likelihoods.alias("log_likelihoods"))
    )
    return DomainClassifier(
        domains,
        [math.log(count / sum(text_counts)) for count in text_counts],
        table,
        n_buckets,
    )


def predict_domains(texts: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Replace `text` with its word count, `n_tokens`, and the probability of each domain, `posterior`.

    The remaining columns must form a key for the text. Rows with the same key are merged and counted in `repeats`.
    Naive Bayes is overconfident on long texts, so the log likelihood is divided by the square root of the length.
    Out-of-vocabulary words contribute no evidence, and a null or empty text gets the priors.
    """
    n_domains = len(classifier.domains)
    key_columns = [name for name in texts.columns if name != "text"]
    words = _hash_words(repartition_small_input(texts), classifier.buckets)
    words = lookup(words, classifier.table, "bucket", "left", payload=8 * n_domains)
    scale = F.col("repeats") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
    log_priors = collection_literal(classifier.log_priors, "array<double>")
    logits = F.zip_with(
        "evidence",
        log_priors,
        lambda log_likelihood, log_prior: log_likelihood / scale + log_prior,
    )
    # Zipping with `array_repeat` evaluates the maximum or sum once per array instead of once per element.
    odds = F.zip_with(
        "logits",
        F.array_repeat(F.array_max("logits"), n_domains),
        lambda x, x_max: F.exp(x - x_max),
    )
    total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    posterior = F.zip_with(
        "odds", F.array_repeat(total, n_domains), lambda x, normalizer: x / normalizer
    )
    scored = (
        _sum_log_likelihoods(words, key_columns, n_domains)
        .withColumn("logits", logits)
        .withColumn("odds", odds)
    )
    return scored.select(
        *key_columns, "repeats", "n_tokens", posterior.alias("posterior")
    )


def _sum_log_likelihoods(
    words: DataFrame, key_columns: list[str], n_domains: int
) -> DataFrame:
    """Return each text's `repeats`, `n_tokens` and `evidence`, the per-domain sum of its word log likelihoods."""
    offsets = list(range(0, n_domains, _DOMAIN_BATCH_SIZE))
    words = words.withColumn(
        "first",
        (
            F.explode(collection_literal(offsets, "array<int>"))
            if len(offsets) > 1
            else F.lit(0)
        ),
    )
    batch_values = (
        F.get("log_likelihoods", F.col("first") + i)
        for i in range(min(n_domains, _DOMAIN_BATCH_SIZE))
    )
    batches = words.groupBy(*key_columns, "first").agg(
        F.count_if("opens").alias("repeats"),
        (F.count("bucket") / F.count_if("opens")).cast("bigint").alias("n_tokens"),
        F.array(
            *(F.coalesce(F.sum(value), F.lit(0.0)) for value in batch_values)
        ).alias("evidence"),
    )
    if len(offsets) == 1:
        return batches
    flattened = F.flatten(
        F.sort_array(F.collect_list(F.struct("first", "evidence")))["evidence"]
    )
    return batches.groupBy(*key_columns, "repeats", "n_tokens").agg(
        F.slice(flattened, 1, n_domains).alias("evidence")
    )


def _hash_words(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Explode texts into one row per word with its hash `bucket`.

    A text without words gets a single row with a null bucket. `opens` flags the first row of each text.
    """
    other_columns = [name for name in texts.columns if name != "text"]
    words = texts.select(
        *other_columns, F.posexplode_outer(_tokenize()).alias("_at", "_word")
    )
    bucket = F.when(
        F.col("_word").isNotNull(), F.pmod(F.xxhash64("_word"), F.lit(n_buckets))
    )
    return words.select(
        *other_columns,
        bucket.alias("bucket"),
        (F.coalesce("_at", F.lit(0)) == 0).alias("opens"),
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0)
