"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import recode, skew_join
from feedhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves get no row. Uses the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014): alternating large-star and small-star steps preserve connectivity and reduce each component to a star in
    about log(n) iterations. Neither step adds edges or collects a node's neighbours, so the algorithm scales to both
    high-degree nodes and long chains.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).where("high != low")
    edges = materialize(edges.distinct())
    while not _is_all_stars(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), replacing=edges)
    return edges.toDF("node", "root")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest neighbour, if it has a smaller one."""
    return recode(edges, "low", _smallest_neighbours(edges))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_join(edges, _smallest_neighbours(edges), "high")
        .select(new_high, "smallest")
        .toDF("high", "low")
    )


def _is_all_stars(edges: DataFrame) -> bool:
    """Check whether every component is a star, i.e. every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_smaller)"
    )
    node_status = endpoints.groupBy("node").agg(
        (F.bool_or("has_smaller") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.where("unsettled").isEmpty()
