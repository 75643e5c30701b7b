"""Token counters for text columns."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

TokenCounter = Callable[[Column], Column]

# Pre-tokenization pattern for GPT-2-style byte-level BPE. The trailing-whitespace alternative does not change the
# splits, but matches a run of any length without backtracking.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# Positions where SPLIT_PATTERN always starts a pre-token: the last whitespace before other text, and punctuation after
# a letter or digit. Unlike tiktoken, Python treats the four ASCII information separators as whitespace.
_PIECE_START = re.compile(r"[^\S\x1c-\x1f](?=[\S\x1c-\x1f])|(?<=[0-9A-Za-z])[,.;:/]")
_CHUNK_CHARS = 20_000


def count_words(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"\S+"))


def byte_pair_counter(ranks_file: str | Path) -> TokenCounter:
    """Create a token counter from a byte-level BPE vocabulary in tiktoken format.

    The vocabulary is read on the driver and serialized with the tasks. Special tokens are encoded as ordinary text.
    Counts are exact regardless of text length or content.
    """
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, _read_lines(ranks_file))
    }

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            "counter", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        for texts in batches:
            chunked_texts = (_chunk_text(text.as_py() or "") for text in texts)
            yield pa.array(
                [
                    sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
                    for chunks in chunked_texts
                ],
                pa.int64(),
            )

    return count


def _chunk_text(text: str) -> Iterator[str]:
    """Split long text at pre-token boundaries to avoid holding all of its tokens in memory."""
    start = 0
    while boundary := _PIECE_START.search(text, start + _CHUNK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _read_lines(path: str | Path) -> list[str]:
    return Path(path).read_text().strip().splitlines()
