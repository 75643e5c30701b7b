"""Consecutive row numbers and surrogate keys for tables and dimensions of any size."""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import union_all
from feedhouse.operators.ranking import Order
from feedhouse.sources.literal import create_literal_table
from feedhouse.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize

# monotonically_increasing_id stores the row index within a partition in the lower 33 bits and the partition id above.
_ROW_BITS = 33


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Number the rows 1..n by `order_by`, which must have no ties.

    An unpartitioned window would move all rows to a single task. Instead, each task numbers one range partition, and
    only the partition sizes are collected to compute offsets. Range boundaries are sampled, so the partitions are
    materialized to keep sizes and row numbers consistent even if an executor is lost. This also tells Spark the
    result's size, so it broadcasts a small dimension up front instead of first shuffling the other side of the join.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id()),
        options=COMPACT_PARQUET_OPTIONS,
    )
    offset = F.lit(1)
    if len(indexed_df.inputFiles()) > 1:
        partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
        sizes = dict(indexed_df.groupBy(partition_id).count().collect())
        offsets = list(
            accumulate(
                (sizes.get(index, 0) for index in range(max(sizes, default=0))),
                initial=1,
            )
        )
        offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    return indexed_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )


def ids_by_sort(df: DataFrame, column: str, id_col: str) -> DataFrame:
    """Assign ids to the distinct values in descending code-point order, nulls last."""
    return number_rows(
        df.select(column).distinct(), [F.desc_nulls_last(column)], id_col
    ).select(id_col, column)


def ids_by_first_seen(
    df: DataFrame, column: str, position_col: str, id_col: str
) -> DataFrame:
    """Assign ids to the distinct values in order of first occurrence, as given by `position_col`."""
    first_seen = df.groupBy(column).agg(F.min(position_col).alias(position_col))
    return number_rows(first_seen, [position_col], id_col).select(id_col, column)


def ids_by_frequency(
    df: DataFrame,
    column: str,
    id_col: str,
    count_col: str,
    reserved: Mapping[str, int],
    filler: str,
) -> DataFrame:
    """Assign ids to the distinct non-null values by descending frequency, then by name, and include their row counts.

    `reserved` values keep their ids and are included even if absent from `df`; other values are numbered after them.
    The placeholder value `filler` gets id 0 if present.
    """
    reserved_df = create_literal_table(
        df.sparkSession, f"{column} string, {id_col} bigint", reserved.items()
    )
    members = _count_members(df, column, reserved_df, id_col, count_col)
    members = members.withColumn(
        id_col, F.when(F.col(column) == filler, 0).otherwise(F.col(id_col))
    )
    return _number_new_members(
        members, reserved_df, id_col, [F.desc(count_col), column]
    ).drop("is_new")


def extend_dimension(
    df: DataFrame, column: str, existing_df: DataFrame, id_col: str, count_col: str
) -> DataFrame:
    """Add values missing from `existing_df`, numbered by name from its maximum id + 1. Existing ids never change."""
    members = _count_members(df, column, existing_df, id_col, count_col)
    return _number_new_members(members, existing_df, id_col, [column]).select(
        column, id_col, "is_new", count_col
    )


def _count_members(
    df: DataFrame, column: str, existing_df: DataFrame, id_col: str, count_col: str
) -> DataFrame:
    occurrences = df.select(column, F.lit(True).alias("_seen")).dropna()
    members = union_all([occurrences, existing_df.select(column, id_col)]).groupBy(
        column
    )
    return members.agg(F.min(id_col).alias(id_col), F.count("_seen").alias(count_col))


def _number_new_members(
    members: DataFrame, existing_df: DataFrame, id_col: str, order_by: Order
) -> DataFrame:
    numbered = number_rows(
        members.withColumn("is_new", F.isnull(id_col)),
        [F.desc("is_new"), *order_by],
        "_number",
    )
    max_existing_id = existing_df.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return numbered.withColumn(
        id_col, F.coalesce(id_col, max_existing_id + F.col("_number"))
    ).drop("_number")
