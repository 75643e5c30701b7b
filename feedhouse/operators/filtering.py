"""Filters for rows with nulls in required columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_complete(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all `columns` are non-null. Empty strings count as non-null."""
    return F.expr(
        " AND ".join(f"`{column}` IS NOT NULL" for column in columns) or "true"
    )


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Intended for columns that were just parsed from strings.

    Predicate pushdown inlines the parsing expressions into a plain filter. Each value is then parsed twice and the
    generated method exceeds the JVM's compilation size limit, which together more than doubles the scan time.
    Exploding an array that is null for incomplete rows gives the same result but is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(is_complete(columns), F.expr("array(true)")))
    ).drop("_kept")
