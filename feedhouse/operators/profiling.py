"""Data quality metrics for tables.

Each operator takes several named tables and unions them before aggregating, so that a whole warehouse is
profiled with one shuffle of a few columns. Empty tables are reported with zero counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import union_all, union_tagged
from feedhouse.operators.ranking import top_k_per_group
from feedhouse.schemas import ForeignKey, Table
from feedhouse.sources.literal import create_literal_table


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def totals_per_group(
    df: DataFrame,
    group: Sequence[str],
    expected_groups: Iterable[Sequence[str]],
    **measures: Column,
) -> DataFrame:
    """Aggregate by `group`, returning a row for each of `expected_groups` even if it is empty.

    A placeholder row with null non-key columns is added for each expected group, so the measures must ignore nulls.
    """
    placeholder_df = create_literal_table(
        df.sparkSession, ", ".join(f"{c} string" for c in group), expected_groups
    )
    return (
        union_all([df, placeholder_df])
        .groupBy(*group)
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )


def totals_per_table(
    df: DataFrame, tables: Iterable[Table], **measures: Column
) -> DataFrame:
    return totals_per_group(
        df, ["table_name"], [(table.name,) for table in tables], **measures
    )


def row_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the rows in each table."""
    rows_df = union_tagged(
        {table.name: df.select() for table, df in tables.items()}, "table_name"
    )
    return totals_per_table(
        rows_df.withColumn("present", F.lit(True)), tables, row_count=F.count("present")
    )


def key_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the rows and distinct non-null keys in each table."""
    keys_df = union_tagged(
        {table.name: df.select(key_text(table)) for table, df in tables.items()},
        "table_name",
    )
    per_key_df = keys_df.groupBy("table_name", "key").count()
    return totals_per_table(
        per_key_df, tables, row_count=total("count"), distinct_keys=F.count("key")
    )


def key_turnover(
    old_tables: Mapping[Table, DataFrame], new_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count the distinct non-null keys in two versions of each table, and how many were `added` and `dropped`.

    The versions are unioned and aggregated instead of joined, so only keys are shuffled, and partial aggregation
    reduces a hot key to one row per task.
    """
    keys_df = union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            key_text(table),
            F.lit(is_new).alias("is_new"),
        )
        for is_new, tables in ((False, old_tables), (True, new_tables))
        for table, df in tables.items()
    )
    per_key_df = keys_df.dropna().groupBy("table_name", "key")
    per_key_df = per_key_df.agg(
        F.bool_or(~F.col("is_new")).alias("in_old"), F.bool_or("is_new").alias("in_new")
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    return totals_per_table(
        per_key_df,
        {*old_tables, *new_tables},
        keys_before=F.count_if(in_old),
        keys_after=F.count_if(in_new),
        added=F.count_if(in_new & ~in_old),
        dropped=F.count_if(in_old & ~in_new),
    )


def control_totals(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute the `key_counts` metrics plus each table's null count and total string length in code points."""

    def select_row_metrics(table: Table, df: DataFrame) -> DataFrame:
        string_columns = [
            name for name, data_type in table.types.items() if data_type == "string"
        ]
        null_count_sql = " + ".join(f"int(`{name}` IS NULL)" for name in table.columns)
        length_sql = " + ".join(
            ["0L", *(f"coalesce(length(`{name}`), 0)" for name in string_columns)]
        )
        return df.select(
            key_text(table),
            F.expr(null_count_sql).alias("nulls"),
            F.expr(length_sql).alias("length"),
        )

    metrics_df = union_tagged(
        {table.name: select_row_metrics(table, df) for table, df in tables.items()},
        "table_name",
    )
    per_key_df = metrics_df.groupBy("table_name", "key").agg(
        F.count("*").alias("rows"),
        F.sum("nulls").alias("nulls"),
        F.sum("length").alias("length"),
    )
    return totals_per_table(
        per_key_df,
        tables,
        row_count=total("rows"),
        distinct_keys=F.count("key"),
        null_cells=total("nulls"),
        text_length=total("length"),
    )


def key_text(table: Table) -> Column:
    """Cast the table's key to a string column named `key`, so that tables with different key types can be unioned."""
    return F.col(table.key).cast("string").alias("key")


def null_profile(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per column that contains nulls, with its null count and the table's row count."""
    count_dfs = {table.name: _count_values(df) for table, df in tables.items()}
    columns_df = union_tagged(count_dfs, "table_name").select(
        "*", F.explode("filled").alias("column_name", "values")
    )
    null_count = (F.col("table_rows") - F.col("values")).alias("null_count")
    return columns_df.select(
        "table_name", "column_name", null_count, "table_rows"
    ).where("null_count > 0")


def _count_values(df: DataFrame) -> DataFrame:
    counts_sql = ", ".join(f"'{column}', count(`{column}`)" for column in df.columns)
    return df.selectExpr("count(*) AS table_rows", f"map({counts_sql}) AS filled")


def duplicate_key_profile(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count each table's null keys, duplicate keys, and duplicate keys with conflicting content.

    Content is every column except the table's order columns. It is compared by a 64-bit hash to avoid shuffling long
    strings; a hash collision hides a conflict with probability 2^-64.
    """
    dfs = {
        table.name: df.select(key_text(table), _content_hash(table).alias("hash"))
        for table, df in tables.items()
    }
    per_key_df = (
        union_tagged(dfs, "table_name")
        .groupBy("table_name", "key")
        .agg(
            F.count("*").alias("rows"),
            (F.min("hash") != F.max("hash")).alias("conflicting"),
        )
    )
    has_key = F.col("key").isNotNull()
    row_count = F.col("rows")
    return totals_per_table(
        per_key_df,
        tables,
        row_count=total(row_count),
        null_keys=total(F.when(~has_key, row_count)),
        distinct_keys=F.count("key"),
        repeated_keys=F.count_if(has_key & (row_count > 1)),
        surplus_rows=total(F.when(has_key, row_count - 1)),
        conflicting_keys=F.count_if(has_key & F.col("conflicting")),
    )


def _content_hash(table: Table) -> Column:
    # xxhash64 skips nulls, so without the null flags ('a', null) and (null, 'a') would have the same hash.
    hash_inputs = (
        f"`{column}`, isnull(`{column}`)"
        for column in table.columns
        if column not in table.order
    )
    return F.expr(f"xxhash64({', '.join(hash_inputs)})")


def foreign_key_audit(
    tables: Mapping[Table, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count child rows, orphan rows and keys, and unreferenced parent rows for each foreign key.

    Both sides are unioned and counted per key instead of joined, so partial aggregation reduces a hot key to one
    row per task before the shuffle.
    """
    group_columns = ["child_table", "parent_table"]
    table_pairs = [
        (foreign_key.child.name, foreign_key.parent.name)
        for foreign_key in foreign_keys
    ]
    keys_df = union_all(
        tables[table].select(
            F.lit(foreign_key.child.name).alias("child_table"),
            F.lit(foreign_key.parent.name).alias("parent_table"),
            key_text(foreign_key.parent),
            F.lit(is_child).alias("is_child"),
        )
        for foreign_key in foreign_keys
        for table, is_child in ((foreign_key.child, True), (foreign_key.parent, False))
    )
    per_key_df = keys_df.groupBy(*group_columns, "key").agg(
        F.count_if("is_child").alias("children"),
        F.count_if(~F.col("is_child")).alias("parents"),
    )
    is_orphan = F.expr("children > 0 AND (parents = 0 OR key IS NULL)")
    return totals_per_group(
        per_key_df,
        group_columns,
        table_pairs,
        child_rows=total("children"),
        orphan_rows=total(F.when(is_orphan, F.col("children"))),
        orphan_keys=F.count(F.when(is_orphan, F.col("key"))),
        unused_parents=total(
            F.when(F.expr("children = 0 OR key IS NULL"), F.col("parents"))
        ),
    )


def first_examples(
    violations_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` violations of each check, ranked, with the check's total count in `violations`."""
    totals_df = violations_df.groupBy(*group_by).agg(F.count("*").alias("violations"))
    return top_k_per_group(violations_df, group_by, order_by, limit).join(
        totals_df, list(group_by)
    )
