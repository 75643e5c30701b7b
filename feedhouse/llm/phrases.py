"""Exact counts of frequent phrases (n-grams) in a corpus, using one FM-index per shard.

A single shard cannot determine which phrases are globally frequent, but most phrases occur only once, and shuffling
them all as text would move many times the size of the corpus. Each shard's phrases are enumerated in two passes:

1. Emit a four-byte update for every phrase: a hashed counter index and an increment. Hash collisions can only inflate
   a counter, so a phrase whose counter is below the threshold is guaranteed to be rare. The counters scale with the
   corpus and are partitioned into banks across tasks. Each shard receives only the frequent counters it updated.
2. Emit only the phrases with frequent counters, as text, for Spark to aggregate. Collisions never affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.arrays import from_entries, to_entries
from feedhouse.llm.fm_index import BOUNDARY, FmIndex, PhraseIntervals
from feedhouse.llm.tables import repartition_small_input
from feedhouse.llm.words import (
    byte_lookup_table,
    sanitized_text,
    mix64,
    split_batches,
    split_words,
    text_bytes,
)
from feedhouse.sources.scratch import materialize

SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"

_ENDS_PIECE = byte_lookup_table(SEGMENT_DELIMITERS)
_ENDS_WORD = byte_lookup_table(SEGMENT_DELIMITERS + b" \t")
# Each update in `votes` packs a counter's offset within its bank, followed by a count that saturates at `_MAX_COUNT`.
_BANK_BITS, _COUNT_BITS = 20, 11
_MAX_COUNT = 2**_COUNT_BITS - 1
_COUNTS_DDL = "group string, phrase string, length int, count bigint"
_SHARD_DDL = "n_words bigint, size bigint, ids binary, vocabulary binary"
# By default, Parquet would buffer 100 of these large rows in memory before its first size check.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(2**24),
}


class _Shard(NamedTuple):
    """Texts dictionary-encoded as word `ids`. Id n maps to the `group` and `word` in row n - 1 of `vocabulary`."""

    ids: np.ndarray
    vocabulary: pa.RecordBatch

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch) -> _Shard:
        data, offsets = text_bytes(pc.ascii_lower(batch["text"]))
        is_delimiter = _ENDS_WORD[data]
        boundaries = np.flatnonzero(np.diff(is_delimiter, prepend=True)).astype(
            np.int32
        )
        starts = boundaries[::2]
        ends = np.cumsum(np.r_[0, boundaries[1::2] - boundaries[::2]], dtype=np.int32)
        words = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(ends), pa.py_buffer(data[~is_delimiter])
        )
        words = words.dictionary_encode()
        groups = batch["group"].dictionary_encode()

        # Assign ids per (group, word) pair so that a shard can contain any mix of groups.
        group_ids = np.repeat(
            groups.indices.to_numpy().astype(np.int64),
            np.diff(np.searchsorted(starts, offsets)),
        )
        entries = pa.array(
            group_ids << 32 | words.indices.to_numpy()
        ).dictionary_encode()
        group_ids, word_indices = np.divmod(entries.dictionary.to_numpy(), 2**32)
        vocabulary = {
            "group": pa.DictionaryArray.from_arrays(
                group_ids.astype(np.int32), groups.dictionary
            ),
            "word": words.dictionary.take(word_indices),
        }
        # Frequent words get small ids, which compress well.
        by_frequency = np.argsort(
            -np.bincount(entries.indices.to_numpy()), kind="stable"
        )
        ids = (by_frequency.argsort() + 1).astype(np.int32)[entries.indices.to_numpy()]
        segment_ends = np.searchsorted(starts, np.flatnonzero(_ENDS_PIECE[data]))
        segment_ends = segment_ends[np.diff(segment_ends, prepend=-1) != 0]
        return cls(
            np.insert(ids, segment_ends, BOUNDARY),
            pa.record_batch(vocabulary).take(by_frequency),
        )

    @classmethod
    def unpacked(cls, serialized: pa.RecordBatch | pa.Table) -> Iterator[_Shard]:
        for size, ids, vocabulary in zip(
            serialized["size"], serialized["ids"], serialized["vocabulary"]
        ):
            planes = np.frombuffer(
                pa.decompress(ids.as_buffer(), 4 * size.as_py(), "zstd"), np.uint8
            ).reshape(4, -1)
            yield cls(
                planes.T.ravel().view(np.int32),
                pa.ipc.open_stream(vocabulary.as_buffer()).read_next_batch(),
            )

    def packed(self) -> pa.RecordBatch:
        """Serialize the shard to one row. Ids are compressed as byte planes because most of their high bytes are 0."""
        sink = pa.BufferOutputStream()
        write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(
            sink, self.vocabulary.schema, options=write_options
        ) as writer:
            writer.write_batch(self.vocabulary)
        row = {
            "n_words": int(np.count_nonzero(self.ids)),
            "size": len(self.ids),
            "ids": pa.compress(
                self.ids.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
            ),
            "vocabulary": sink.getvalue().to_pybytes(),
        }
        return pa.RecordBatch.from_pylist([row])

    def word_hashes(self) -> np.ndarray:
        """Return a hash of each id's group and word that is consistent across shards."""
        groups = self.vocabulary["group"]
        group_hashes = np.array(
            [xxhash.xxh64_intdigest(group) for group in groups.dictionary.to_pylist()],
            np.uint64,
        )
        token_hashes = split_words(self.vocabulary["word"], _ENDS_WORD).hashes
        return np.insert(
            token_hashes + group_hashes[groups.indices.to_numpy()], BOUNDARY, 0
        )


def count_phrases(
    docs: DataFrame,
    group: Column | None = None,
    max_words: int = 4,
    min_count: int = 30,
    shard_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Return a materialized table of phrases of 1 to `max_words` words occurring at least `min_count` times per group.

    Each row has a `group`, a space-joined `phrase`, its `length` and its `count`; occurrences may overlap. Each group
    with any words also gets an empty phrase of length 0 holding its total word count. ASCII letters are lowercased,
    words are split on spaces and tabs, and phrases never span `SEGMENT_DELIMITERS` or document boundaries.

    Null texts and groups are treated as empty strings. All rows are counted, including duplicates, and other columns
    are ignored. Empty input returns no rows. `shard_bytes` controls memory per task and does not affect the result;
    a text that exceeds it is still indexed in full.
    """
    if min(max_words, min_count) < 1:
        raise ValueError("A phrase needs at least one word and one occurrence.")
    texts = docs.select(
        F.coalesce(F.lit(group).cast("string"), F.lit("")).alias("group"),
        sanitized_text(),
    )
    # Materialize the generated ids before use so that task retries cannot change them.
    shards = _build_shards(repartition_small_input(texts), shard_bytes).withColumn(
        "shard", F.monotonically_increasing_id()
    )
    shards = materialize(shards, options=_LARGE_ROW_WRITE_OPTIONS)

    # Target an average counter value of `min_count` / 10 (clamped to 1-4), so collisions rarely reach the threshold.
    max_occurrences = max_words * (shards.agg(F.sum("n_words")).first()[0] or 1)
    num_banks = math.ceil(
        max_occurrences / min(max(min_count / 10, 1), 4) / 2**_BANK_BITS
    )
    frequent_counters = _find_frequent_counters(
        _build_partial_counters(shards, max_words, num_banks), min_count
    )
    counts = _count_candidate_phrases(
        shards, frequent_counters, max_words, num_banks
    ).groupBy("group", "phrase", "length")
    return materialize(
        counts.agg(F.sum("count").alias("count")).where(
            f"count >= {min_count} OR length = 0"
        )
    )


def _build_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Encode texts into shards within each input partition, without a shuffle."""

    def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in split_batches(batches):
            buffer = [*buffer, batch]
            buffered_bytes = buffered_bytes + batch.nbytes
            if buffered_bytes >= shard_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            shard.packed()
            for shard in map(_Shard.of_texts, coalesce_batches(batches))
            if len(shard.vocabulary)
        )

    return texts.mapInArrow(encode, _SHARD_DDL)


def _counter_indices(
    phrases: PhraseIntervals, word_hashes: np.ndarray, num_banks: int
) -> np.ndarray:
    hashes = np.zeros(len(phrases.counts), np.uint64)
    for word_ids in phrases.words.T:
        hashes = mix64(hashes + word_hashes[word_ids])
    return (hashes % np.uint64(num_banks << _BANK_BITS)).view(np.int64)


def _build_partial_counters(
    shards: DataFrame, max_words: int, num_banks: int
) -> DataFrame:
    """Return one row of packed counter updates (`votes`) for each shard and each bank it updates."""

    def compute_updates(shard: _Shard) -> np.ndarray:
        hashes = shard.word_hashes()
        levels = FmIndex(shard.ids, max_words).phrases()
        updates = [
            _counter_indices(level, hashes, num_banks) << _COUNT_BITS
            | level.counts.clip(0, _MAX_COUNT)
            for level in levels
        ]
        return np.sort(np.concatenate(updates))

    def emit_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, updates in zip(
                batch["shard"], map(compute_updates, _Shard.unpacked(batch))
            ):
                bank_ids = updates >> _BANK_BITS + _COUNT_BITS
                starts = np.flatnonzero(np.diff(bank_ids, prepend=-1))
                by_bank = pa.ListArray.from_arrays(
                    np.r_[starts, len(updates)], (updates & 2**31 - 1).astype(np.int32)
                )
                yield pa.record_batch(
                    {
                        "shard": [shard_id] * len(starts),
                        "bank": bank_ids[starts],
                        "votes": by_bank,
                    }
                )

    return shards.mapInArrow(
        emit_updates, "shard bigint, bank bigint, votes array<int>"
    )


def _find_frequent_counters(partial_counters: DataFrame, min_count: int) -> DataFrame:
    """For each shard and bank, return the offsets (`places`) of the shard's counters that reach the threshold."""

    def aggregate_bank(bank: pa.Table) -> pa.Table:
        rows, updates = to_entries(bank["votes"])
        offsets = updates >> _COUNT_BITS
        is_frequent = (
            np.bincount(offsets, updates & _MAX_COUNT) >= min(min_count, _MAX_COUNT)
        )[offsets]
        frequent_offsets = from_entries(
            rows[is_frequent], offsets[is_frequent], len(bank)
        )
        return bank.select(["shard", "bank"]).append_column("places", frequent_offsets)

    frequent_counters = partial_counters.groupBy("bank").applyInArrow(
        aggregate_bank, "shard bigint, bank bigint, places array<int>"
    )
    return frequent_counters.where(F.size("places") > 0)


def _count_candidate_phrases(
    shards: DataFrame, frequent_counters: DataFrame, max_words: int, num_banks: int
) -> DataFrame:
    """Return per-shard counts of the phrases that hash to a frequent counter, plus total word counts by group."""

    def count_shard(serialized: pa.Table, shard_counters: pa.Table) -> pa.Table:
        (shard,), (rows, offsets) = _Shard.unpacked(serialized), to_entries(
            shard_counters["places"]
        )
        counters = pa.array(
            shard_counters["bank"].to_numpy()[rows] << _BANK_BITS | offsets
        )
        hashes = shard.word_hashes()
        groups = shard.vocabulary["group"].dictionary_decode()
        words = shard.vocabulary["word"]

        def is_candidate(phrases: PhraseIntervals) -> np.ndarray:
            return pc.is_in(
                _counter_indices(phrases, hashes, num_banks), counters
            ).to_numpy(zero_copy_only=False)

        def build_counts_table(
            phrase_groups: pa.Array, texts: pa.Array, length: int, counts: np.ndarray
        ) -> pa.Table:
            lengths = np.full(len(counts), length, np.int32)
            return pa.table(
                {
                    "group": phrase_groups,
                    "phrase": texts,
                    "length": lengths,
                    "count": counts.astype(np.int64),
                }
            )

        totals = pa.table({"group": groups, "n": np.bincount(shard.ids)[1:]})
        totals = totals.group_by("group", use_threads=False).aggregate([("n", "sum")])
        tables = [
            build_counts_table(
                totals["group"],
                pa.repeat("", len(totals)),
                0,
                totals["n_sum"].to_numpy(),
            )
        ]
        for length, phrases in enumerate(
            FmIndex(shard.ids, max_words).phrases(is_candidate), start=1
        ):
            texts = pc.binary_join_element_wise(
                *(words.take(ids - 1) for ids in phrases.words.T), " "
            )
            tables.append(
                build_counts_table(
                    groups.take(phrases.words[:, 0] - 1), texts, length, phrases.counts
                )
            )
        return pa.concat_tables(tables)

    return (
        shards.groupBy("shard")
        .cogroup(frequent_counters.groupBy("shard"))
        .applyInArrow(count_shard, _COUNTS_DDL)
    )
