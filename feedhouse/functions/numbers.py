"""Strict numeric parsing for crawled data. Invalid values become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedhouse.functions import column_function
from feedhouse.functions.text import strip

# A plain cast would also accept 'nan', 'inf', '1d' and hexadecimal floats.
_NUMBER_PATTERN = (
    r"(?U)\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
# Fast path: nearly all input values match this pattern, need no trimming and cannot overflow.
_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]{1,18}+(?:\.[0-9]*+)?\z"
_BIGINT_OVERFLOW_DIGITS = 20


@column_function
def to_number(text: Column) -> Column:
    """Parse `text` as a finite double. ' 4.5', '.5' and '1e3' are valid; '4,5', '29k' and 'nan' become null."""
    value = strip(text).try_cast("double")
    is_finite = text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf)
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double")).when(
        is_finite, value
    )


@column_function
def to_whole_number(text: Column) -> Column:
    """Parse `text` as a bigint, truncating toward zero. Values outside the 64-bit range become null.

    Uses string operations, because casting to double would corrupt ids above 2^53 and casting to decimal would round.
    """
    plain_digits = F.substring_index(text, ".", 1)
    digits = F.when(text.rlike(_PLAIN_NUMBER_PATTERN), plain_digits).when(
        text.rlike(_NUMBER_PATTERN), _integer_part(text)
    )
    return digits.try_cast("bigint")


def _integer_part(number: Column) -> Column:
    """Return the signed integer part as a string, after applying the exponent."""
    significand = F.replace(
        F.regexp_extract(number, r"\A[^1-9eE]*+([0-9.]*+)", 1), F.lit(".")
    )
    scale = F.length(F.regexp_extract(number, r"\.([0-9]*+)", 1))
    exponent = F.concat(
        F.regexp_extract(number, r"[eE]([+-]?[0-9]++)", 1), F.lit(".0")
    ).try_cast("double")
    num_digits = F.greatest(F.length(significand) - scale + exponent, F.lit(0))
    digits = F.rpad(
        significand,
        F.least(num_digits, F.lit(_BIGINT_OVERFLOW_DIGITS)).cast("int"),
        "0",
    )
    return F.concat(F.when(strip(number).startswith("-"), "-0").otherwise("0"), digits)
