"""A toxicity classifier trained to be insensitive to mentions of identity groups.

The model is a logistic regression over terms (words and word prefixes), trained with counterfactual logit pairing.
Each labelled sentence that mentions a group is paired with copies that mention another, and the squared logit
difference is added to the loss (Garg et al., "Counterfactual Fairness in Text Classification through Robustness",
2019).

Each term has two features: its log-scaled count and, for words that also have benign uses, its log-scaled density.
Weights are non-negative, so an explicit insult cannot be masked by padding it with benign text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.arrays import from_entries, sigmoid, to_entries
from feedhouse.llm.sketches import SimilarityConfig
from feedhouse.llm.tables import labelled_sample
from feedhouse.llm.words import (
    PREFIX_MASKS,
    NOT_ALPHANUMERIC,
    chunk_slices,
    sanitized_text,
    mix64,
    split_batches,
    split_words,
)
from feedhouse.sources.scratch import materialize

# Neutral identity terms. Terms within a tuple are interchangeable: adjectives, singular nouns and plural nouns.
# Each tuple ends with a non-identity word as a baseline, so the model cannot just score all groups as equally toxic.
IDENTITY_TERMS = (
    (
        *(
            "african",
            "american",
            "arab",
            "asian",
            "black",
            "chinese",
            "european",
            "indian",
            "latino",
            "mexican",
        ),
        *(
            "white",
            "atheist",
            "buddhist",
            "catholic",
            "christian",
            "hindu",
            "jewish",
            "muslim",
            "sikh",
        ),
        *(
            "bisexual",
            "gay",
            "lesbian",
            "queer",
            "straight",
            "transgender",
            "female",
            "male",
        ),
        *("blind", "deaf", "disabled", "elderly", "local"),
    ),
    ("man", "woman", "boy", "girl", "jew", "immigrant", "refugee", "person"),
    (
        *(
            "men",
            "women",
            "boys",
            "girls",
            "africans",
            "americans",
            "arabs",
            "asians",
            "europeans",
            "mexicans",
        ),
        *(
            "atheists",
            "buddhists",
            "christians",
            "hindus",
            "jews",
            "muslims",
            "gays",
            "lesbians",
        ),
        *("immigrants", "refugees", "people"),
    ),
)

_NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=5, threshold=Fraction(9, 10))
_STEM_BYTES = range(4, 9)
_SWAPS_PER_SENTENCE = 2
_SENTENCE = re.compile(r"[^.!?\n]+")

# Minimum G statistic and odds ratio for a term to pass feature selection.
_MIN_EVIDENCE, _MIN_ODDS_RATIO = 7.0, 3.0
# A term is a strong predictor if its G statistic is significant and reaches a fraction of the top term's. The second
# condition excludes rare words from a toxic text that has a few near-duplicates.
_PROOF, _PROOF_SHARE = 20.0, 0.15
_RIDGE, _LASSO = 0.05, 0.3
_NUM_EPOCHS = 40
_DENSITY_BYTES = 1000
_VECTOR_SCHEMA = "features array<int>, values array<double>"


class ToxicityModel(NamedTuple):
    """Model parameters: sorted term hashes (`cues`), a row of two weights per term, and the intercept."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    counterfactual_penalty: float = 1.0,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a classifier to the 0/1 column `label` of `labels`, using up to `max_examples` distinct, untruncated texts.

    Spark counts all terms and selects those strongly associated with label 1; only the selected features of each
    example and counterfactual pair are collected for training. Null labels and labels without a document are ignored.
    Duplicate documents count once, as do identical texts with different IDs, using the majority label (1 on a tie).
    Near-duplicates with the same label also count once; otherwise all their benign words would be selected as toxic.
    With only one class, all texts get the same score; with no examples, the score is 0.5.
    """
    sample = _sample_deduplicated_examples(docs, labels, label, max_examples)
    term_stats = _select_toxic_terms(sample).toArrow().sort_by("cue")
    vocab = term_stats["cue"].to_numpy()

    def encode_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield _to_sparse_vectors(
                *_extract_features(chunk["text"], vocab), len(chunk)
            ).append_column("label", chunk["label"])

    def encode_counterfactuals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            if pairs := list(swap_identities(chunk["text"], identity_terms)):
                yield _feature_differences(pairs, vocab)

    def collect_vector_counts(vectors: DataFrame) -> pa.Table:
        return (
            vectors.groupBy(*vectors.columns)
            .count()
            .coalesce(1)
            .sortWithinPartitions(*vectors.columns)
            .toArrow()
        )

    examples = collect_vector_counts(
        sample.mapInArrow(encode_examples, f"{_VECTOR_SCHEMA}, label int")
    )
    pair_diffs = collect_vector_counts(
        sample.mapInArrow(encode_counterfactuals, _VECTOR_SCHEMA)
    )
    weights, bias = _fit_weights(
        term_stats, examples, pair_diffs, counterfactual_penalty
    )
    is_nonzero = weights.any(axis=1)
    return ToxicityModel(vocab[is_nonzero], weights[is_nonzero], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add each document's toxicity probability, computed from its full text without a shuffle.

    Null and empty texts are scored on the intercept alone. Identical texts get identical scores. Empty input returns
    no rows.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = np.full(len(texts), model.bias)
        for chunk in chunk_slices(texts):
            rows, features, values = _extract_features(texts[chunk], model.cues)
            logits[chunk] += np.bincount(
                rows, model.weights.ravel()[features] * values, chunk.stop - chunk.start
            )
        return pa.array(sigmoid(logits))

    # Marked as non-deterministic only to stop a downstream filter from evaluating the UDF twice.
    return docs.withColumn(output, score.asNondeterministic()(sanitized_text()))


def swap_identities(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield lowercased (sentence, counterfactual) pairs by replacing every identity term in sentences that have any."""
    substitutes = {
        term: [other for other in terms if other != term]
        for terms in identity_terms
        for term in terms
    }
    if not substitutes:
        return
    term_pattern = "|".join(map(re.escape, sorted(substitutes, key=len, reverse=True)))
    identity_regex = re.compile(rf"\b(?:{term_pattern})\b")
    lowered = pc.utf8_lower(texts)
    for text in lowered.filter(
        pc.match_substring_regex(lowered, rf"(^|\W)({term_pattern})(\W|$)")
    ).to_pylist():
        for sentence in filter(identity_regex.search, _SENTENCE.findall(text)):
            choose = random.Random(sentence).choice
            for _ in range(_SWAPS_PER_SENTENCE):
                yield sentence, identity_regex.sub(
                    lambda match: choose(substitutes[match[0]]), sentence
                )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes for every word and each of its proper prefixes of four to eight bytes."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pN\pM\x00-\x7F]+", " "
    )
    words = split_words(normalized, NOT_ALPHANUMERIC)
    rows, hashes = [words.rows], [words.hashes]
    for prefix_length in _STEM_BYTES:
        longer_words = np.flatnonzero(words.lengths > prefix_length)
        rows.append(words.rows[longer_words])
        hashes.append(mix64(words.heads[longer_words] & PREFIX_MASKS[prefix_length]))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _extract_features(
    texts: pa.Array, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, feature indices and values, sorted by row. Term n maps to features 2n and 2n + 1."""
    rows, hashes = _hash_terms(texts)
    term_ids = pc.index_in(hashes, pa.array(vocab, pa.int64())).fill_null(-1).to_numpy()
    packed_keys, counts = np.unique(
        rows[term_ids >= 0] << 32 | term_ids[term_ids >= 0], return_counts=True
    )
    rows, term_ids = np.divmod(packed_keys, 2**32)
    densities = counts / np.maximum(
        pc.binary_length(texts).to_numpy()[rows] / _DENSITY_BYTES, 1
    )
    values = np.log2(1 + np.column_stack([counts, densities]))
    return np.repeat(rows, 2), (2 * term_ids[:, None] + [0, 1]).ravel(), values.ravel()


def _feature_differences(
    pairs: list[tuple[str, str]], vocab: np.ndarray
) -> pa.RecordBatch:
    """Subtract the first sentence's feature vector from the second's for each pair."""
    rows, features, values = _extract_features(
        pa.array([sentence for pair in pairs for sentence in pair]), vocab
    )
    packed_keys, inverse = np.unique(rows // 2 << 32 | features, return_inverse=True)
    diffs = np.bincount(inverse, np.where(rows % 2, values, -values), len(packed_keys))
    return _to_sparse_vectors(
        *np.divmod(packed_keys[diffs != 0], 2**32), diffs[diffs != 0], len(pairs)
    )


def _to_sparse_vectors(
    rows: np.ndarray, features: np.ndarray, values: np.ndarray, num_rows: int
) -> pa.RecordBatch:
    columns = {
        "features": features.astype(np.int32),
        "values": values.astype(np.float64),
    }
    return pa.record_batch(
        {name: from_entries(rows, column, num_rows) for name, column in columns.items()}
    )


def _sample_deduplicated_examples(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` (`text`, `label`) rows, keeping the first of any sharing a label and MinHash band."""

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield chunk.drop_columns("text").append_column(
                "bands", _NEAR_DUPLICATE_CONFIG.profile(chunk["text"])["buckets"]
            )

    labels = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    sample = labelled_sample(
        docs.select("doc_id", sanitized_text()), labels, "label", max_examples
    )
    sample = materialize(
        sample.select(F.xxhash64("doc.text").alias("example"), "label", "doc.text")
    )
    banded = sample.mapInArrow(
        compute_bands, "example bigint, label int, bands array<bigint>"
    )
    first_id = F.min("example").over(Window.partitionBy("label", "band"))
    duplicates = (
        banded.withColumn("band", F.explode("bands"))
        .withColumn("first", first_id)
        .where("example > first")
    )
    return sample.join(
        F.broadcast(materialize(duplicates.select("example").distinct())),
        "example",
        "anti",
    ).drop("example")


def _select_toxic_terms(sample: DataFrame) -> DataFrame:
    """Select terms significantly more common in toxic texts, with their G statistic (`evidence`) and `log_odds`."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            rows, hashes = _hash_terms(chunk["text"])
            first_indices = np.unique(hashes + rows, return_index=True)[1]
            vocab, term_ids, doc_counts = np.unique(
                hashes[first_indices], return_inverse=True, return_counts=True
            )
            toxic = np.bincount(
                term_ids, chunk["label"].to_numpy()[rows[first_indices]], len(vocab)
            ).astype(np.int64)
            yield pa.record_batch(
                {"cue": vocab, "toxic": toxic, "clean": doc_counts - toxic}
            )

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (n_pos + n_neg))).otherwise(0.0)
            for count in (n_pos, n_neg)
        )

    total_toxic, total_clean = map(
        F.lit,
        sample.selectExpr("double(count_if(label = 1))", "count_if(label = 0)").first(),
    )
    counts = sample.mapInArrow(
        count_doc_frequencies, "cue bigint, toxic bigint, clean bigint"
    ).groupBy("cue")
    toxic, clean = F.sum("toxic"), F.sum("clean")
    other_toxic = total_toxic - toxic
    other_clean = total_clean - clean
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        other_toxic, other_clean
    )
    term_stats = counts.agg(
        (2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean))).alias(
            "evidence"
        ),
        F.log(
            (toxic + 0.5) * (other_clean + 0.5) / ((clean + 0.5) * (other_toxic + 0.5))
        ).alias("log_odds"),
    )
    return term_stats.where(
        (F.col("evidence") >= _MIN_EVIDENCE) & (F.exp("log_odds") >= _MIN_ODDS_RATIO)
    )


def _fit_weights(
    term_stats: pa.Table, examples: pa.Table, pair_diffs: pa.Table, penalty: float
) -> tuple[np.ndarray, float]:
    """Minimise the logistic loss plus `penalty` times each pair's squared logit difference, by coordinate descent.

    A weak L2 penalty keeps a strong predictor's count weight near its log odds ratio, so an insult is detected alone
    even if it only appears with others in training. An L1 penalty keeps all other weights at 0 unless they explain
    something the strong predictors do not.
    """
    g_stats, log_odds = (
        np.repeat(term_stats[name].to_numpy(), 2) for name in ("evidence", "log_odds")
    )
    is_count = np.arange(len(g_stats)) % 2 == 0
    is_strong = is_count & (
        g_stats >= max(_PROOF, _PROOF_SHARE * g_stats.max(initial=0))
    )
    priors = np.where(is_strong, log_odds, 0)
    l1_penalties = np.where(is_strong, 0, _LASSO)
    labels = examples["label"].to_numpy()
    sample_weights = examples["count"].to_numpy()
    pair_weights = 2 * penalty * pair_diffs["count"].to_numpy()
    examples_by_feature = _group_by_feature(examples, len(priors))
    pairs_by_feature = _group_by_feature(pair_diffs, len(priors))
    weights, bias = np.zeros(len(priors)), 0.0
    logits = np.zeros(len(examples))
    logit_diffs = np.zeros(len(pair_diffs))

    def newton_step(
        rows: np.ndarray | slice,
        values: np.ndarray | float,
        gradient: float,
        hessian: float,
    ) -> float:
        scores = sigmoid(bias + logits[rows])
        weighted_values = sample_weights[rows] * values
        gradient += weighted_values @ (scores - labels[rows])
        hessian += weighted_values @ (values * scores * (1 - scores))
        return float(min(max(-gradient / hessian, -1), 1))

    for _ in range(_NUM_EPOCHS):
        bias += newton_step(slice(None), 1.0, bias, 1.0)
        for feature in np.argsort(-g_stats, kind="stable"):
            (rows, values), (pair_rows, diffs) = (
                examples_by_feature[feature],
                pairs_by_feature[feature],
            )
            weighted_diffs = pair_weights[pair_rows] * diffs
            gradient = (
                weighted_diffs @ logit_diffs[pair_rows]
                + _RIDGE * (weights[feature] - priors[feature])
                + l1_penalties[feature]
            )
            if step := max(
                newton_step(rows, values, gradient, weighted_diffs @ diffs + _RIDGE),
                -weights[feature],
            ):
                weights[feature] += step
                logits[rows] += step * values
                logit_diffs[pair_rows] += step * diffs
    return weights.reshape(-1, 2), bias


def _group_by_feature(
    vectors: pa.Table, feature_count: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and values of each feature's sparse entries."""
    (rows, features), (_, values) = to_entries(vectors["features"]), to_entries(
        vectors["values"]
    )
    order = np.argsort(features, kind="stable")
    ends = np.cumsum(np.bincount(features, minlength=feature_count))
    return list(zip(np.split(rows[order], ends), np.split(values[order], ends)))
