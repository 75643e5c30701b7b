"""Create small DataFrames from literal values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedhouse.schemas import Table


def create_literal_table(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from one or more literal rows.

    Unlike `createDataFrame`, a VALUES clause needs no Python worker and gives the optimizer an accurate size estimate.
    """
    names, types = zip(*(field.split() for field in ddl.split(",")))
    # Use named parameters because Spark 4.1 binds positional ones incorrectly when there are more than four.
    sql_args, row_exprs = {}, []
    for row_no, row in enumerate(rows):
        parameters = [f"{name}_{row_no}" for name in names]
        sql_args.update(zip(parameters, row, strict=True))
        row_exprs.append(
            ", ".join(
                f"CAST(:{parameter} AS {dtype})"
                for parameter, dtype in zip(parameters, types)
            )
        )
    return spark.sql(
        "VALUES " + ", ".join(f"({row_expr})" for row_expr in row_exprs), sql_args
    ).toDF(*names)


def create_empty_table(spark: SparkSession, table: Table) -> DataFrame:
    return create_literal_table(spark, table.ddl, [[None] * len(table.columns)]).limit(
        0
    )
