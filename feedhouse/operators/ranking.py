"""Ordered deduplication and top-k selection, globally and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_col`.

    Spark plans a filter on a row number as a window group limit on both sides of the shuffle. Each task therefore sends
    at most `k` rows per group, and no task ever receives all rows of a skewed group. This applies for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1,000 by default.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.where(F.col(rank_col) <= k)


def keep_first(df: DataFrame, key_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by `key_cols`, keeping the first row by `order_by`. `dropDuplicates` would keep an arbitrary one."""
    return top_k_per_group(df, key_cols, order_by, 1, "_rank").drop("_rank")


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows overall, numbered from 1 in a new leading `rank` column."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def suppress_dominant(
    counts: DataFrame, is_placeholder: Column, count_col: str, factor: float
) -> DataFrame:
    """Drop a placeholder group, such as 'Unknown', if it is more than `factor` times as large as every other group."""
    max_other_count = counts.agg(
        F.max(F.when(~is_placeholder, F.col(count_col)))
    ).scalar()
    return counts.where(
        ~F.coalesce(
            is_placeholder & (F.col(count_col) > max_other_count * factor), F.lit(False)
        )
    )
