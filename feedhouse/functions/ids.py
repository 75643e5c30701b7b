"""Build and repair string ids. All functions propagate nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedhouse.functions import column_function

_FLOAT_SUFFIX = ".0"


def add_prefix(prefix: str, raw_id: Column | str) -> Column:
    """Namespace an id with a platform prefix."""
    return F.concat(F.lit(prefix), raw_id)


def strip_prefix(prefix: str, prefixed_id: Column | str) -> Column:
    """Remove the prefix added by `add_prefix`."""
    return F.substr(prefixed_id, F.lit(len(prefix) + 1))


def composite_key(first_id: Column | str, second_id: Column | str) -> Column:
    """Concatenate two ids with '_'. Unlike `concat_ws`, the result is null if either id is null."""
    return F.concat(first_id, F.lit("_"), second_id)


@column_function
def has_float_suffix(text_id: Column) -> Column:
    """Check whether the id has a trailing '.0' from a float conversion, e.g. '12.0'."""
    return text_id.endswith(_FLOAT_SUFFIX)


@column_function
def drop_float_suffix(text_id: Column) -> Column:
    """Remove one trailing '.0'."""
    stripped_id = F.left(text_id, F.length(text_id) - len(_FLOAT_SUFFIX))
    return F.when(has_float_suffix(text_id), stripped_id).otherwise(text_id)
