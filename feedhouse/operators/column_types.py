"""Type inference for string columns, using a full scan so that casting loses no values.

Sampling would miss a single '29k' among a billion prices, and a plain cast would turn it into null. Inferring float
for anything that parses as one rounds long IDs, strips leading zeros from phone numbers, and turns 12 into 12.0 as
soon as one ID is missing. Instead, every value is classified and the type is chosen from the counts of each kind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.numbers import to_number, to_whole_number
from feedhouse.functions.text import strip

KINDS = ("missing", "booleans", "integers", "long_integers", "decimals", "texts")

_INTEGER = r"\A[+-]?[0-9]++(?:\.0*+)?\z"
_LEADING_ZERO = r"\A[+-]?0[0-9]"
_LARGEST_EXACT_IN_DOUBLE = 2**53


def profile_types(
    df: DataFrame, columns: Sequence[str], row_no: str = "row_no"
) -> DataFrame:
    """Return each string column's 1-based `position`, `column_name`, inferred `data_type` and value counts by kind.

    Surrounding whitespace is ignored. `integers` may end in '.0', and `long_integers` need a bigint to be represented
    exactly. Numbers with a leading zero and integers that overflow bigint are `texts`; `first_text` is the lowest
    `row_no` of that kind. The type is the first of boolean, bigint, double and string that can represent every value.
    A column without values is a string, even for empty input. `decimals` may be rounded to the nearest double.

    The input is scanned once, and each task shuffles at most one row per column and kind.
    """
    names = F.lit(list(columns)).cast("array<string>")
    values = F.array(*(quoted_column(name) for name in columns)).cast("array<string>")
    cells = df.select(F.col(row_no).alias("row_no"), F.posexplode(values)).withColumn(
        "col", strip("col")
    )
    kind_stats = cells.groupBy("pos", _classify_value(F.col("col")).alias("kind"))
    kind_stats = kind_stats.agg(
        F.count("*").alias("count"), F.min("row_no").alias("first")
    )
    column_positions = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS pos"
    )

    def get_kind_stat(kind: str, stat: str) -> Column:
        return F.max(F.when(F.col("kind") == KINDS.index(kind), F.col(stat)))

    counts = (
        F.coalesce(get_kind_stat(kind, "count"), F.lit(0)).alias(kind) for kind in KINDS
    )
    profile = kind_stats.unionByName(
        column_positions, allowMissingColumns=True
    ).groupBy("pos")
    return profile.agg(
        *counts, get_kind_stat("texts", "first").alias("first_text")
    ).select(
        (F.col("pos") + 1).alias("position"),
        F.get(names, "pos").alias("column_name"),
        *(_narrowest_type().alias("data_type"), *KINDS, "first_text"),
    )


def strict_cast(name: str, data_type: str) -> Column:
    """Cast a string column to `data_type`, raising an error that reports an invalid value instead of returning null."""
    text = quoted_column(name)
    if data_type == "string":
        return text
    parsers = {
        "bigint": F.when(strip(text).rlike(_INTEGER), to_whole_number(text)),
        "double": to_number(text),
    }
    value = (
        parsers[data_type] if data_type in parsers else strip(text).try_cast(data_type)
    )
    cast_error = F.raise_error(
        F.concat(
            F.lit(f"The column {name} holds a value that is no {data_type}: "), text
        )
    )
    return F.when(text.isNotNull(), F.coalesce(value, cast_error)).alias(name)


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def _classify_value(text: Column) -> Column:
    """Classify a trimmed value and return its index in `KINDS`."""
    missing, boolean, integer, long_integer, decimal, other = range(len(KINDS))
    int_part = F.substring_index(text, ".", 1).try_cast("bigint")
    is_exact = int_part.between(-_LARGEST_EXACT_IN_DOUBLE, _LARGEST_EXACT_IN_DOUBLE)
    return (
        F.when(text.isNull(), missing)
        .when(text.rlike(_LEADING_ZERO), other)
        .when(
            text.rlike(_INTEGER),
            F.when(is_exact, integer)
            .when(int_part.isNotNull(), long_integer)
            .otherwise(other),
        )
        .when(text.rlike(r"(?i)\A(?:true|false)\z"), boolean)
        .when(to_number(text).isNotNull(), decimal)
        .otherwise(other)
    )


def _narrowest_type() -> Column:
    non_null_count = sum(map(F.col, KINDS[1:]))

    def contains_only(*kinds: str) -> Column:
        return (non_null_count > 0) & (sum(map(F.col, kinds)) == non_null_count)

    return (
        F.when(contains_only("booleans"), "boolean")
        .when(contains_only("integers", "long_integers"), "bigint")
        .when(contains_only("integers", "decimals"), "double")
        .otherwise("string")
    )
