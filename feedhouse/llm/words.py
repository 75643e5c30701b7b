"""Vectorized word splitting and hashing for batches of text, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_BYTES = 2**19


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for `members`."""
    return np.isin(np.arange(256), list(members))


WHITESPACE = byte_lookup_table(b" \t\n\v\f\r")
NOT_ALPHANUMERIC = byte_lookup_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Parallel arrays of each word's row index, hash, byte length and first eight bytes, in input order."""

    rows: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about 512 KiB of text, so intermediate arrays stay small regardless of batch size."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 64)
        // _CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by applying `chunk_slices` to their `text` column."""
    return (batch[rows] for batch in batches for rows in chunk_slices(batch["text"]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, each newline-terminated, and their boundary offsets."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def split_words(texts: pa.Array, separators: np.ndarray) -> Words:
    """Split one or more texts into hashed words. `separators` is a `byte_lookup_table` that must include newline."""
    data, offsets = text_bytes(texts)
    boundaries = np.flatnonzero(np.diff(separators[data], prepend=True))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))

    # Read each word in eight-byte blocks. Its hash is the sum of the blocks, each mixed with its position.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    block_counts = (lengths + 7) // 8
    first_block_indices = np.cumsum(block_counts) - block_counts
    word_indices = np.repeat(np.arange(len(starts)), block_counts)
    block_offsets = 8 * (
        np.arange(len(word_indices)) - first_block_indices[word_indices]
    )
    remaining_bytes = lengths[word_indices] - block_offsets
    blocks = (
        uint64_view[starts[word_indices] + block_offsets]
        & PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes = np.add.reduceat(
        mix64(mix64(blocks) + remaining_bytes.astype(np.uint64)), first_block_indices
    )
    return Words(rows, hashes, lengths, blocks[first_block_indices])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
