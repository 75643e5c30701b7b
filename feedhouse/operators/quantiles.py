"""Exact quantiles per group, computed without moving a whole group to a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.operators.joins import skew_join
from feedhouse.operators.profiling import total
from feedhouse.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_WHISKER_IQR_FACTOR = 1.5
_FENCE_TOLERANCE = 1e-9


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each non-null group's `size` and one linearly interpolated quantile per entry of `probabilities`.

    Spark's `percentile` holds all of a group's distinct values in one task's memory. Here the values are instead
    counted, range-partitioned, and ranked one partition at a time.
    """
    return _quantiles(_histogram(df, group_col, value_col), group_col, probabilities)


def box_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute box plot statistics for each non-null group: size, quartiles, whiskers and outlier count."""
    histogram = _histogram(df, group_col, value_col)
    q1 = F.col("q1")
    q3 = F.col("q3")
    value = F.col("_value")
    margin = (q3 - q1) * _WHISKER_IQR_FACTOR
    is_low_outlier = value < q1 - margin - _FENCE_TOLERANCE
    is_high_outlier = value > q3 + margin + _FENCE_TOLERANCE
    return (
        skew_join(histogram, _quantiles(histogram, group_col, QUARTILES), group_col)
        .groupBy(group_col, "size", *QUARTILES)
        .agg(
            F.least(F.min(F.when(~is_low_outlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(~is_high_outlier, value)), q3).alias(
                "whisker_high"
            ),
            total(F.when(is_low_outlier | is_high_outlier, F.col("_rows"))).alias(
                "outliers"
            ),
        )
    )


def _histogram(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Count rows per group and value, tagging each count with its range partition id."""
    grouped = df.dropna(subset=[group_col, value_col]).groupBy(
        group_col, F.col(value_col).alias("_value")
    )
    value_counts = grouped.agg(F.count("*").alias("_rows")).repartitionByRange(
        group_col, "_value"
    )
    return materialize(value_counts.withColumn("_range", F.spark_partition_id()))


def _quantiles(
    histogram: DataFrame, group_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    group_window = Window.partitionBy(group_col)
    partition_offsets = (
        histogram.groupBy(group_col, "_range")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            group_col,
            "_range",
            (
                F.sum("_rows").over(group_window.orderBy("_range")) - F.col("_rows")
            ).alias("_earlier"),
            F.sum("_rows").over(group_window).alias("size"),
        )
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(group_col, "_range").orderBy("_value")
    )
    ranked = histogram.join(partition_offsets, [group_col, "_range"]).withColumn(
        "_up_to", F.col("_earlier") + running_count
    )
    return ranked.groupBy(group_col, "size").agg(
        *(
            _interpolate(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def _interpolate(probability: float) -> Column:
    position = (F.col("size") - 1) * probability
    lower = F.min(F.when(F.col("_up_to") > F.floor(position), F.col("_value")))
    upper = F.min(F.when(F.col("_up_to") > F.ceil(position), F.col("_value")))
    return lower + (upper - lower) * (position - F.floor(position))
