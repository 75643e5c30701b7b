"""Normalize Vietnamese addresses and district names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedhouse.functions import column_function
from feedhouse.functions.text import normalize_whitespace, strip
from feedhouse.platforms import HO_CHI_MINH_CITY

# Abbreviations for district, ward and street, followed by three street names. Expanded in this order.
ADDRESS_ABBREVIATIONS = {
    "q.": "quận",
    "p.": "phường",
    "d.": "đường",
    "cmtt": "cách mạng tháng tám",
    "lvt": "lê văn thiêm",
    "lvd": "lê văn duyệt",
}

# Abbreviated and full administrative prefixes for towns, rural districts and urban districts.
DISTRICT_TITLES = {"tp.": "thành phố", "h.": "huyện", "q.": "quận"}

# U+10000 is already a letter. Listing it forces Java's lookbehind to use code points instead of UTF-16 code units.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"


@column_function
def normalize_address(address: Column) -> Column:
    """Lowercase the address, normalize whitespace and expand abbreviations at word boundaries."""
    text = normalize_whitespace(F.lower(address))
    for abbrev, expansion in ADDRESS_ABBREVIATIONS.items():
        end_boundary = f"(?!{_WORD_CHARACTER})" if abbrev[-1].isalnum() else ""
        # Match the abbreviation first to avoid evaluating the lookbehind at every position.
        escaped = re.escape(abbrev)
        text = F.regexp_replace(
            text, f"{escaped}(?<!{_WORD_CHARACTER}{escaped}){end_boundary}", expansion
        )
    return text


@column_function
def expand_district_title(district: Column, city: str) -> Column:
    """Write out the title of a lower-case district name: 'h.đông anh' gives 'huyện đông anh'.

    A bare number is an urban district if the column `city` names Ho Chi Minh City. A name that already starts with
    an urban title and a space is left alone, even if the title is the short one.
    """
    result = F.when(district.rlike(r"\A(?:quận|q\.) "), district)
    is_numbered_district = (F.col(city) == HO_CHI_MINH_CITY) & district.rlike(
        r"\A[0-9]+\z"
    )
    result = result.when(is_numbered_district, F.concat(F.lit("quận "), district))
    for abbrev, expansion in DISTRICT_TITLES.items():
        name = strip(F.replace(F.replace(district, F.lit(abbrev)), F.lit(expansion)))
        result = result.when(
            district.startswith(abbrev) | district.startswith(expansion),
            F.concat(F.lit(f"{expansion} "), name),
        )
    return result.otherwise(district)
