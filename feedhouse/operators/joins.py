"""Join and union helpers for lookups, value mapping and referential integrity checks.

None of these force a broadcast. Spark chooses between a broadcast and a shuffle based on each side's size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames, adding each one's name as a leading `tag_col` column."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that the rows of a hot key are split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A side just aggregated by the join key, as most lookup
    tables are, violates the first condition, and a later aggregation by that key violates the second. Adding the
    key's hash as an extra join key gives the join its own partitioning, so both conditions always hold. Outer, semi
    and anti joins split `rows`; inner joins split either side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.expr(
        "xxhash64({})".format(", ".join(f"string(`{key}`)" for key in keys))
    )
    joined = rows.withColumn("_route", key_hash).join(
        other.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join shuffles both sides regardless of their estimated size.

    Spark estimates a stored table's size from its files. Repeated IDs compress to a byte or less on disk but take a
    hundred in a hash table, so broadcasting files that look small can exhaust driver memory.
    """
    return df.hint("merge")


def shuffle_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `skew_join` without broadcasting, for when both sides scale with the input and could exhaust the driver."""
    return skew_join(rows, force_shuffle_join(other), on, how)


def recode(
    rows: DataFrame, column: str, mapping: DataFrame, otherwise: Column | None = None
) -> DataFrame:
    """Replace values in `column` using a two-column mapping from unique old values to new values.

    A new value may be null. Unmapped values are left unchanged, or set to `otherwise` if it is provided.
    """
    replacements = mapping.toDF(column, "_new").withColumn("_listed", F.lit(True))
    value = F.when(F.col("_listed"), F.col("_new")).otherwise(
        F.col(column) if otherwise is None else otherwise
    )
    return (
        skew_join(rows, replacements, column, "left")
        .withColumn(column, value)
        .select(*rows.columns)
    )


def flag_references(
    child: DataFrame, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true where the child's key exists in `parent`. Duplicate parent keys cause no join fan-out."""
    parent_keys = parent.select(key).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(child, parent_keys, key, "left").select(
        *child.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def drop_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Drop child rows whose key has no match in `parent`."""
    return semi_join(child, parent, [key])


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows that match at least one row of `other` on all `keys`."""
    # Spark would push a native semi join into each branch of a union and sort the right side's keys once per branch.
    return skew_join(rows, other.select(*keys).distinct(), keys).select(*rows.columns)


def repair_foreign_key(
    child: DataFrame, parent: DataFrame, key: str, default: int | str
) -> DataFrame:
    """Replace foreign keys that have no match in `parent` with `default`."""
    flagged = flag_references(child, parent, key, "_known")
    return flagged.withColumn(
        key, F.when(F.col("_known"), F.col(key)).otherwise(default)
    ).drop("_known")
