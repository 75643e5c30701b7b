"""Text normalization (whitespace, case and accents) and tokenization."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedhouse.functions import column_function

# All characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

_LETTER = r"[\p{L}\p{M}]"


@column_function
def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.regexp_replace(strip(text), r"(?U)\s+", " ")


@column_function
def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


@column_function
def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name, preserving internal whitespace, accents and Unicode normalization form."""
    return strip(F.lower(name))


def fold(text: Column) -> Column:
    """Fold case and accents and normalize Unicode form and whitespace: ' Phở  Đà' becomes 'pho da'.

    Spark has no built-in Unicode normalization, so that step uses an Arrow UDF.
    """
    decompose = F.arrow_udf(lambda batch: pc.utf8_normalize(batch, "NFD"), "string")
    unaccented = F.regexp_replace(decompose(F.lower(text)), r"\p{M}+", "")
    return normalize_whitespace(F.replace(unaccented, F.lit("đ"), F.lit("d")))


@column_function
def words(text: Column) -> Column:
    """Tokenize text into distinct lowercase words. In Vietnamese these are syllables."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(f"({_LETTER}++)"))
    )


@column_function
def words_and_pairs(text: Column) -> Column:
    """Return the distinct unigrams and bigrams. Bigrams capture negations and most Vietnamese compound words."""
    bigram_pattern = rf"(?=({_LETTER}++ {_LETTER}++)){_LETTER}++|{_LETTER}++"
    bigrams = F.array_remove(
        F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(bigram_pattern))), ""
    )
    return F.concat(words(text), bigrams)


@column_function
def spaced_words(text: Column) -> Column:
    """Return lowercase words separated by one space if they form a `words_and_pairs` bigram, and by more otherwise."""
    return F.regexp_replace(F.lower(text), f"[^{_LETTER} ]++", "  ")
