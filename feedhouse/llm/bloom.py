"""A Bloom filter built from DataFrame functions, used to drop non-matching rows at scan time, before a join's shuffle.

All bits for a member are in one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). Building takes one aggregation, and a membership test is one lookup in a size-bounded broadcast table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.sources.scratch import materialize

_BITS_PER_MEMBER = 6
# This load factor gives a false positive rate of about 1 in 2,000.
_MEMBERS_PER_WORD = 2


class BloomFilter(NamedTuple):
    """A filter of `size` 64-bit words, stored as a materialized table of the non-zero words."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, members: DataFrame, column: str, max_bytes: int) -> BloomFilter:
        """Build a filter from a column of 64-bit hashes. Hitting the `max_bytes` cap raises the false positive rate."""
        distinct_count = members.agg(F.approx_count_distinct(column)).first()[0]
        size = max(min(distinct_count // _MEMBERS_PER_WORD, max_bytes // 8), 1)
        words = members.groupBy(_word_index(column, size).alias("_word_no")).agg(
            F.bit_or(_bit_mask(column)).alias("_word")
        )
        return cls(materialize(words), size)

    def flag(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Flag rows whose hash in `column` may be in the filter, with no false negatives and no shuffle."""
        joined = df.join(
            F.broadcast(self.words),
            _word_index(column, self.size) == F.col("_word_no"),
            "left",
        )
        all_bits_set = (
            F.bitwise_not("_word").bitwiseAND(_bit_mask(column)).eqNullSafe(0)
        )
        return joined.withColumn(output_col, all_bits_set).drop("_word_no", "_word")


def _word_index(column: str, size: int) -> Column:
    return F.shiftrightunsigned(column, 6 * _BITS_PER_MEMBER) % size


def _bit_mask(column: str) -> Column:
    bit_positions = (
        f"int(shiftright(`{column}`, {6 * bit}) & 63)"
        for bit in range(_BITS_PER_MEMBER)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
