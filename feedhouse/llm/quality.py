"""A quality classifier: a factorisation machine over hashed words, structural text statistics and metadata."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from feedhouse.llm.arrays import (
    from_entries,
    from_matrix,
    sigmoid,
    to_entries,
    to_matrix,
)
from feedhouse.llm.factorization import FactorizationMachine, SparseRows, fit_machine
from feedhouse.llm.tables import labelled_sample
from feedhouse.llm.words import (
    WHITESPACE,
    byte_lookup_table,
    chunk_slices,
    sanitized_text,
    split_batches,
    split_words,
    text_bytes,
)

_WORD_BUCKETS = 2**14
_METADATA_BUCKETS = 2**10
_NUM_HASHED_FEATURES = _WORD_BUCKETS + _METADATA_BUCKETS
_BATCH_ROWS = 128

# Character classes whose relative frequency in a text is used as a structural feature.
_CHARACTER_CLASSES = [
    byte_lookup_table(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#$%&*+<=>@\\^_`|~",
        "()[]{}/-",
        "\n",
    )
]


class QualityModel(NamedTuple):
    """A fitted factorisation machine, its standardisation parameters, and the metadata columns it uses.

    If the training data lacks either class, `machine` is None and every text is scored as `base_rate`.
    """

    machine: FactorizationMachine | None
    mean: np.ndarray | None
    spread: np.ndarray | None
    metadata: tuple[str, ...]
    base_rate: float = 0.5


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    rank: int = 8,
    epochs: int = 5,
    min_steps: int = 400,
) -> QualityModel:
    """Train a classifier for the 0/1 column `label` of `labels` on the full text and `metadata` columns of `docs`.

    Features are extracted on the executors for a hash-based sample of at most `max_examples` documents, then collected
    to the driver. They take at most 100 kB per document, regardless of its length. Training runs for `epochs` epochs,
    or more if needed to reach `min_steps` steps.

    Null labels and labels with no matching document are ignored. Examples are deduplicated by id and by text. With only
    one class, the model predicts a constant score close to that class; with no examples, it predicts 0.5.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = _extract_features(batch["text"], batch["tags"])
            yield features.append_column("label", batch["label"]).append_column(
                "turn", batch["turn"]
            )

    input_df = docs.select(
        "doc_id", sanitized_text(), _hash_metadata(docs, metadata).alias("tags")
    )
    sample_df = labelled_sample(input_df, labels, label, max_examples)
    sample_df = sample_df.select(
        "doc.text",
        "doc.tags",
        F.col("label").cast("double"),
        F.xxhash64("doc.text").alias("turn"),
    )
    schema = "buckets array<smallint>, values array<float>, statistics array<double>, label double, turn bigint"
    examples = (
        sample_df.mapInArrow(featurize_batches, schema)
        .toArrow()
        .sort_by([("turn", "ascending"), ("label", "ascending")])
    )
    targets = examples["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        return QualityModel(
            None,
            None,
            None,
            tuple(metadata),
            float(targets.sum() + 1) / (len(targets) + 2),
        )

    statistics = to_matrix(examples["statistics"])
    mean = statistics.mean(axis=0)
    scale = statistics.std(axis=0) + 0.05
    minibatches = [
        examples.slice(start, _BATCH_ROWS)
        for start in range(0, len(examples), _BATCH_ROWS)
    ]
    num_epochs = max(epochs, math.ceil(min_steps / len(minibatches)))
    batches = (
        (_assemble_features(batch, mean, scale), batch["label"].to_numpy())
        for batch in minibatches * num_epochs
    )
    # Hashed features are numerous and sparse, so regularise them more strongly than the statistics and the bias.
    penalties = np.concatenate(
        [np.full(_NUM_HASHED_FEATURES, 3.0), np.full(len(mean) + 1, 0.05)]
    ) / len(examples)
    return QualityModel(
        fit_machine(batches, penalties, rank), mean, scale, tuple(metadata)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output: str = "score"
) -> DataFrame:
    """Add the probability that each document is high quality, based on its full text. Requires no shuffle.

    Null text is scored as an empty string, and null metadata is treated as a separate category. Identical rows get
    identical scores. Empty input returns no rows.
    """
    if model.machine is None:
        return docs.withColumn(output, F.lit(model.base_rate))

    @F.arrow_udf("double")
    def score(texts: pa.Array, hashed_metadata: pa.Array) -> pa.Array:
        logits = np.empty(len(texts))
        for chunk in chunk_slices(texts):
            logits[chunk] = model.machine.logits(
                _assemble_features(
                    _extract_features(texts[chunk], hashed_metadata[chunk]),
                    model.mean,
                    model.spread,
                )
            )
        return pa.array(sigmoid(logits))

    # Marked non-deterministic only to stop a downstream filter from evaluating the UDF a second time.
    return docs.withColumn(
        output,
        score.asNondeterministic()(
            sanitized_text(), _hash_metadata(docs, model.metadata)
        ),
    )


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Return the hash bucket of each metadata value. Numeric values are first binned on a signed log2 scale."""

    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.floor(F.log2(F.abs(value.cast("double")) + 1))
        return _WORD_BUCKETS + F.pmod(
            F.xxhash64(F.lit(name), value.cast("string")), F.lit(_METADATA_BUCKETS)
        )

    return F.array(*map(hash_column, metadata)).cast("array<bigint>")


def _extract_features(texts: pa.Array, hashed_metadata: pa.Array) -> pa.RecordBatch:
    """Extract hashed features and raw structural statistics for each text. Word features have unit L2 norm."""
    num_texts = len(texts)
    words = split_words(pc.utf8_lower(texts), WHITESPACE)
    word_counts = np.maximum(np.bincount(words.rows, minlength=num_texts), 1)
    flat_indices = words.rows * _WORD_BUCKETS + (words.hashes % _WORD_BUCKETS).astype(
        np.int64
    )
    flat_indices, occurrences = np.unique(flat_indices, return_counts=True)
    rows, buckets = np.divmod(flat_indices, _WORD_BUCKETS)
    term_frequencies = occurrences / word_counts[rows]

    data, offsets = text_bytes(texts)
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    statistics = [
        np.log(word_counts),
        np.log1p(np.bincount(words.rows, words.lengths, num_texts) / word_counts),
        np.bincount(words.rows, words.lengths <= 3, num_texts) / word_counts,
        np.bincount(rows, minlength=num_texts) / word_counts,
        np.sqrt(
            np.bincount(rows, term_frequencies * (occurrences - 1), num_texts)
            / word_counts
        ),
        np.bincount(words.rows[1:], is_adjacent_repeat, num_texts) / word_counts,
    ]
    for char_class in _CHARACTER_CLASSES:
        statistics.append(
            np.sqrt(
                np.diff(np.searchsorted(np.flatnonzero(char_class[data]), offsets))
                / np.diff(offsets)
            )
        )

    metadata_rows, metadata_buckets = to_entries(hashed_metadata)
    rows = np.concatenate([rows, metadata_rows])
    order = np.argsort(rows, kind="stable")
    buckets = np.concatenate([buckets, metadata_buckets]).astype(np.int16)
    values = np.concatenate(
        [np.sqrt(term_frequencies), np.ones(len(metadata_rows))]
    ).astype(np.float32)
    return pa.record_batch(
        {
            "buckets": from_entries(rows[order], buckets[order], num_texts),
            "values": from_entries(rows[order], values[order], num_texts),
            "statistics": from_matrix(np.column_stack(statistics)),
        }
    )


def _assemble_features(
    features: pa.RecordBatch | pa.Table, mean: np.ndarray, scale: np.ndarray
) -> SparseRows:
    """Concatenate the hashed features, standardised statistics and a bias term into a sparse matrix."""
    rows, buckets = to_entries(features["buckets"])
    standardised = np.clip((to_matrix(features["statistics"]) - mean) / scale, -5, 5)
    dense = np.column_stack([standardised, np.ones(len(features))])
    dense_rows, dense_columns = np.indices(dense.shape).reshape(2, -1)
    return SparseRows(
        len(features),
        np.concatenate([rows, dense_rows]),
        np.concatenate([buckets, _NUM_HASHED_FEATURES + dense_columns]),
        np.concatenate([to_entries(features["values"])[1], dense.ravel()]),
    )
