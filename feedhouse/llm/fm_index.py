"""A bidirectional FM-index over one shard's word ids, for counting all its short phrases (n-grams) in bulk.

The occurrences of a phrase form one interval in the suffix array of the text, and one of the same size in that of the
reversed text. The Burrows-Wheeler transform (BWT) lists the word before each suffix, so LF-mapping an interval's rows
to the suffixes that begin one word earlier splits it into the intervals of all its extensions on that side.
Their sizes, in order, also split the other interval, so the next word may be added on either side (Lam et al., "High
Throughput Short Read Alignment via Bi-directional BWT", 2009).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Sentinel id that terminates each text segment. It never appears in a phrase.
BOUNDARY = 0
LEFT, RIGHT = 0, 1


class PhraseIntervals(NamedTuple):
    """Distinct phrases of equal length, each with a row of word ids, a count, and forward and reverse interval starts."""

    words: np.ndarray
    counts: np.ndarray
    starts: np.ndarray

    def where(self, mask: np.ndarray) -> PhraseIntervals:
        rows = np.flatnonzero(mask)
        return PhraseIntervals(
            self.words.take(rows, axis=0),
            self.counts[rows],
            self.starts.take(rows, axis=1),
        )


class FmIndex:
    """Index over `ids` for phrases of up to `depth` words. `ids` must end with a `BOUNDARY`."""

    def __init__(self, ids: np.ndarray, depth: int):
        self.depth = depth
        self._occurrences = np.bincount(ids).astype(np.int32)
        self._first_words = np.repeat(
            np.arange(len(self._occurrences), dtype=np.int32), self._occurrences
        )
        # The longest phrases are never extended, so sorting suffixes by their first `depth - 1` words is enough.
        self._one_earlier = [
            _last_to_first(text, depth - 1) for text in (ids, ids[::-1])
        ]

    def single_words(self) -> PhraseIntervals:
        counts = self._occurrences
        starts = np.cumsum(counts, dtype=np.int32) - counts
        words = np.arange(len(counts), dtype=np.int32)
        return PhraseIntervals(
            words[:, None], counts, np.stack([starts, starts])
        ).where((counts > 0) & (words != BOUNDARY))

    def extend(self, phrases: PhraseIntervals, side: int) -> PhraseIntervals:
        """Return every one-word extension of `phrases` on `side` (`LEFT` or `RIGHT`) that occurs in the text."""
        offsets = np.cumsum(phrases.counts, dtype=np.int32) - phrases.counts
        parents = np.repeat(np.arange(len(offsets)), phrases.counts)
        rows = (
            np.arange(len(parents), dtype=np.int32)
            + (phrases.starts[side] - offsets)[parents]
        )
        lf_rows = np.sort(parents << 32 | self._one_earlier[side][rows]).astype(
            np.int32
        )
        added_words = self._first_words[lf_rows]

        is_run_start = np.diff(added_words, prepend=-1) != 0
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start).astype(np.int32)
        parents = parents[run_starts]
        added_words = added_words[run_starts]
        starts = np.empty((2, len(run_starts)), np.int32)
        starts[side], starts[1 - side] = (
            lf_rows[run_starts],
            (phrases.starts[1 - side] - offsets)[parents] + run_starts,
        )
        parent_words = phrases.words.take(parents, axis=0)
        words = np.column_stack(
            [added_words, parent_words] if side == LEFT else [parent_words, added_words]
        )
        return PhraseIntervals(
            words, np.diff(run_starts, append=np.int32(len(lf_rows))), starts
        ).where(added_words != BOUNDARY)

    def phrases(
        self, predicate: Callable[[PhraseIntervals], np.ndarray] | None = None
    ) -> Iterator[PhraseIntervals]:
        """Yield the phrases of each length, extending on alternate sides. Phrases that fail `predicate` are pruned."""
        phrases = self.single_words()
        for length in range(1, self.depth + 1):
            if predicate:
                phrases = phrases.where(predicate(phrases))
            yield phrases
            if length < self.depth:
                phrases = self.extend(phrases, RIGHT if length % 2 else LEFT)


def _last_to_first(text: np.ndarray, sort_depth: int) -> np.ndarray:
    """Build the LF mapping from each row of the sorted rotations to the rotation that begins one word earlier."""
    base = int(text.max()) + 1
    keys = np.zeros(len(text), np.int64)
    for offset in range(sort_depth):
        if (int(keys.max()) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + np.roll(text, -offset)
    bwt = np.roll(text, 1)[keys.argsort()].astype(np.int64)
    rows = np.arange(len(text), dtype=np.int32)
    mapping = np.empty(len(text), np.int32)
    mapping[np.sort(bwt << 32 | rows).astype(np.int32)] = rows
    return mapping
