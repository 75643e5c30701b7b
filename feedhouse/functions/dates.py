"""Parse review dates in multiple formats, independently of the system clock and session time zone."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedhouse.functions import column_function
from feedhouse.functions.text import empty_to_null

# Date formats in priority order; ambiguous dates are parsed month first.
DEFAULT_DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
)

# Vietnamese phrases for minutes, hours, days, weeks and months "ago", in priority order.
RELATIVE_UNITS = {
    "phút trước": timedelta(minutes=1),
    "giờ trước": timedelta(hours=1),
    "ngày trước": timedelta(days=1),
    "tuần trước": timedelta(weeks=1),
    "tháng trước": timedelta(days=30),
}

_MIN_DATETIME = datetime(1000, 1, 1)
_FIELD_PATTERNS = {
    "yyyy": "[1-9][0-9]{3}",
    "M": "1[0-2]|0?[1-9]",
    "d": "3[01]|[12][0-9]|0?[1-9]",
}
_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


@column_function
def day_first_date(text: Column) -> Column:
    """Parse the entire string as d/M/yyyy, returning null for invalid dates."""
    return _parse_with_formats(text, ("d/M/yyyy",))


@column_function
def general_date(
    text: Column, layouts: tuple[str, ...] = DEFAULT_DATE_FORMATS
) -> Column:
    """Parse the leading date in `text`, ignoring surrounding whitespace and anything after a space or 'T'."""
    return _parse_with_formats(text, layouts, before=r"\s*+", after=r"(?:[ T].*|\s*+)")


@column_function
def resolve_relative_date(text: Column, as_of: datetime) -> Column:
    """Normalize a primary-platform review time to dd/MM/yyyy, or null if it cannot be parsed.

    For values like '18:30 25/04/2025', the second token is returned without validation. Relative times like
    '3 ngày trước' are subtracted from the crawl time `as_of`. Anything else is parsed with `general_date`.
    """
    has_time_and_date = text.contains(":") & text.contains("/") & text.contains(" ")
    date_token = F.substring_index(F.substring_index(text, " ", 2), " ", -1)
    unit_seconds = F.coalesce(
        *(
            F.when(text.contains(phrase), unit.total_seconds())
            for phrase, unit in RELATIVE_UNITS.items()
        )
    )
    amount = F.when(text.rlike("[0-9]"), F.regexp_extract(text, "[0-9]+", 0)).try_cast(
        "double"
    )
    parsed_date = F.when(unit_seconds.isNull(), general_date(text)).otherwise(
        _date_seconds_before(as_of, amount * unit_seconds)
    )
    return F.when(has_time_and_date, empty_to_null(date_token)).otherwise(
        _format_day_first(parsed_date)
    )


@column_function
def normalize_date(
    text: Column, layouts: tuple[str, ...] = DEFAULT_DATE_FORMATS
) -> Column:
    """Normalize a secondary-platform review time to day/month/year.

    Empty strings and 'NaT' become null. Other unparseable values are returned unchanged.
    """
    return (
        F.when(text.rlike(_DAY_FIRST_PATTERN), text)
        .when(text.isin("", "NaT"), None)
        .otherwise(F.coalesce(_format_day_first(general_date(text, layouts)), text))
    )


def _parse_with_formats(
    text: Column, layouts: tuple[str, ...], before: str = "", after: str = ""
) -> Column:
    """Parse `text` using the first format whose fields are all in range.

    A single regex rewrites every format to year-month-day. Trying each format in turn would throw an
    exception inside Spark for every row and format that do not match.
    """
    field_regex = "|".join(_FIELD_PATTERNS)
    format_regex = "|".join(map(re.escape, layouts))
    alternatives = re.sub(
        field_regex, lambda match: f"({_FIELD_PATTERNS[match[0]]})", format_regex
    )
    pattern = rf"(?sU)\A{before}(?:{alternatives}){after}\z"
    # Capture groups from unmatched formats are empty, so all groups for a field can be concatenated.
    groups = list(enumerate(re.findall(field_regex, format_regex), start=1))
    replacement = "-".join(
        "".join(f"${index}" for index, name in groups if name == field)
        for field in _FIELD_PATTERNS
    )
    return F.when(
        text.rlike(pattern), F.regexp_replace(text, pattern, replacement)
    ).try_cast("date")


def _date_seconds_before(as_of: datetime, seconds: Column) -> Column:
    days = (F.lit((as_of - _MIN_DATETIME).total_seconds()) - seconds) / timedelta(
        days=1
    ).total_seconds()
    return F.when(
        days >= 0,
        F.date_add(
            F.lit(_MIN_DATETIME.date().isoformat()).cast("date"), days.try_cast("int")
        ),
    )


def _format_day_first(date: Column) -> Column:
    # Avoid date_format: it casts to a timestamp in the session time zone, where some dates do not exist.
    return F.array_join(F.reverse(F.split(date.cast("string"), "-")), "/")
