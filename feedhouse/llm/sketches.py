"""MinHash signatures of word shingles, encoded as LSH band keys and an odd sketch.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches", 2014)
flips one bit for each MinHash value. Values that two texts share cancel in the XOR of their sketches, so its population
count depends only on the few that differ, and high similarities are estimated precisely from few bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedhouse.llm.arrays import from_matrix
from feedhouse.llm.words import WHITESPACE, mix64, split_words

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024
PROFILE_COLUMNS = (
    "n_shingles bigint, digest binary, buckets array<bigint>, sketch array<bigint>"
)

# Maximum probability that a pair exactly at the threshold shares no band, and the sketch tolerance in standard errors.
_BAND_MISS_PROBABILITY = 1e-5
_SKETCH_MARGIN = 5

# Multiplying by an odd number permutes the 32-bit integers.
_PERMUTATIONS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)


class SimilarityConfig(NamedTuple):
    """Near-duplicate criteria: the shingle length in words and the minimum Jaccard similarity of the shingle sets."""

    shingle_words: int
    threshold: Fraction

    def shingles(self, text: str) -> set[bytes]:
        """Return the text's full shingle set. Only A to Z are lowercased, and only ASCII whitespace separates words."""
        words = text.encode().lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def holds(self, left: set[bytes], right: set[bytes]) -> bool:
        overlap = len(left & right)
        return (
            overlap * self.threshold.denominator
            >= (len(left) + len(right) - overlap) * self.threshold.numerator
        )

    def band_rows(self) -> int:
        """Return the most rows per LSH band that keep the false-negative rate within `_BAND_MISS_PROBABILITY`, or 1."""
        miss_rates = {
            rows: (1 - float(self.threshold) ** rows) ** (NUM_PERMUTATIONS // rows)
            for rows in range(1, NUM_PERMUTATIONS + 1)
        }
        return max(
            (
                rows
                for rows, miss_rate in miss_rates.items()
                if miss_rate <= _BAND_MISS_PROBABILITY
            ),
            default=1,
        )

    def max_sketch_distance(self) -> int:
        """Return the maximum plausible Hamming distance between the sketches of near-duplicate texts."""
        threshold = float(self.threshold)
        load = 8 * NUM_PERMUTATIONS * (1 - threshold) / SKETCH_BITS
        sampling_variance = threshold * (1 - threshold) / NUM_PERMUTATIONS
        collision_variance = (
            SKETCH_BITS * (math.expm1(load) - load) / (4 * NUM_PERMUTATIONS) ** 2
        )
        min_similarity = threshold - _SKETCH_MARGIN * math.sqrt(
            sampling_variance + collision_variance
        )
        return max(
            bits
            for bits in range(SKETCH_BITS + 1)
            if estimate_similarity(bits) >= min_similarity
        )

    def profile(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute `PROFILE_COLUMNS` for each text: shingle set size and 128-bit digest, band keys, and odd sketch."""
        shingle_sets = list(shingle_hashes(texts, self.shingle_words))
        signatures = mix64(
            np.stack(list(map(_minhash_signature, shingle_sets)))
            + (np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << 32)
        )
        rows_per_band = self.band_rows()
        buckets = (
            signatures[:, : NUM_PERMUTATIONS // rows_per_band * rows_per_band]
            .reshape(len(shingle_sets), -1, rows_per_band)
            .sum(axis=2)
        )
        bit_indices = (signatures % SKETCH_BITS).astype(
            np.int64
        ) + SKETCH_BITS * np.arange(len(shingle_sets))[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(shingle_sets) * SKETCH_BITS)
            % 2
            == 1
        )
        return {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets]
            ),
            "buckets": from_matrix(buckets.view(np.int64)),
            "sketch": from_matrix(
                np.packbits(parities).view(np.int64).reshape(len(shingle_sets), -1)
            ),
        }


def estimate_similarity(hamming_distance: int) -> float:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    if 2 * hamming_distance >= SKETCH_BITS:
        return 0.0
    return max(
        1
        + SKETCH_BITS
        / (4 * NUM_PERMUTATIONS)
        * math.log1p(-2 * hamming_distance / SKETCH_BITS),
        0.0,
    )


def shingle_hashes(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles."""
    words = split_words(pc.ascii_lower(texts), WHITESPACE)
    hashes = words.hashes.copy()
    for offset in range(1, shingle_words):
        same_text = words.rows[offset:] == words.rows[:-offset]
        np.copyto(
            hashes[:-offset],
            mix64(hashes[:-offset]) + words.hashes[offset:],
            where=same_text,
        )
    for text_hashes in np.split(
        hashes, np.searchsorted(words.rows, np.arange(1, len(texts)))
    ):
        sorted_hashes = np.sort(
            text_hashes[: max(len(text_hashes) - shingle_words, 0) + 1]
        )
        yield np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )


def _minhash_signature(hashes: np.ndarray) -> np.ndarray:
    signature = np.full(NUM_PERMUTATIONS, 2**32 - 1, np.uint32)
    values = hashes.astype(np.uint32) | np.uint32(1)
    for start in range(0, len(values), 256):
        np.minimum(
            signature,
            np.multiply.outer(values[start : start + 256], _PERMUTATIONS).min(axis=0),
            out=signature,
        )
    return signature
