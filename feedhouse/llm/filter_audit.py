"""Audit a filter pipeline: what each step removes, and how much that depends on the filter order.

For any order, a document's outcome depends only on its *mask*, the set of filters that it fails. The corpus is
therefore scanned once and aggregated to weights per part and mask. An order is stored as its inverse permutation, the
position of each filter. The minimum over filters of position plus (0 if failed, else infinity), a min-plus product,
gives the step that removes each mask in each order. The metrics come from a scatter-add of the weights by that step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.arrays import to_matrix

_METRICS = ("kept", "removed", "redundant", "unique_fails", "shapley")
# Maximum number of masks, and of orders, in each block of the min-plus product.
_BLOCK_SIZE = 256


def audit_filters(
    docs: DataFrame,
    failure_conditions: Mapping[str, Column],
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Return metrics per `part`, `filter_order` and 1-based `step`, including zeros. Audits all orders by default.

    `failure_conditions` maps each filter name to its failure condition. The metrics count the part's documents:

    - `kept`: remaining after this step.
    - `removed`: removed at this step.
    - `redundant`: failing this step's filter, but removed earlier.
    - `unique_fails`: failing this step's filter and no other.
    - `shapley`: removed by this step's filter, summed over all possible orders, audited or not.
    - each name in `losses`: removed at this step and matching that condition, or weighted by that integer expression.

    Null conditions are treated as false, and a null part as an empty string. All rows count, including duplicates.
    Only the given expressions are evaluated, so other column names and text length have no effect. Empty input
    returns no rows.
    """
    filter_names, losses = list(failure_conditions), dict(losses or {})
    orders = [
        list(order)
        for order in (permutations(filter_names) if orders is None else orders)
    ]
    valid_orders = {
        tuple(order) for order in orders if sorted(order) == sorted(filter_names)
    }
    if not filter_names or len(valid_orders) < len(orders):
        raise ValueError(
            "There must be a filter, and the orders must differ and each name every filter once."
        )
    positions = np.array(
        [[order.index(name) for name in filter_names] for order in orders]
    )
    metrics = [*_METRICS, *losses]

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask_batch, block_start in product(
                _split_batch_by_part(batch), range(0, len(orders), _BLOCK_SIZE)
            ):
                block = slice(block_start, block_start + _BLOCK_SIZE)
                counts = step_counts(
                    to_matrix(mask_batch["mask"]),
                    to_matrix(mask_batch["weights"]),
                    positions[block],
                )
                order_indices, steps = np.indices(counts.shape[:2]).reshape(2, -1)
                keys = [
                    pa.repeat(mask_batch["part"][0], len(steps)),
                    pa.array(orders[block]).take(order_indices),
                ]
                columns = [
                    *keys,
                    pa.array(steps + 1, pa.int32()),
                    *counts.reshape(len(steps), -1).T,
                ]
                yield pa.record_batch(
                    columns, ["part", "filter_order", "step", *metrics]
                )

    part = F.coalesce(F.lit(part).cast("string"), F.lit("")).alias("part")
    mask_cols = [
        F.coalesce(cond, F.lit(False)).alias(f"fails_{i}")
        for i, cond in enumerate(failure_conditions.values())
    ]
    weights = [
        F.sum(F.coalesce(weight.cast("bigint"), F.lit(0)))
        for weight in (F.lit(1), *losses.values())
    ]
    masks = docs.groupBy(part, *mask_cols).agg(F.array(*weights).alias("weights"))
    masks = masks.select(
        "part", F.array(*masks.columns[1:-1]).alias("mask"), "weights"
    ).sortWithinPartitions("part")

    # Every metric is additive over masks, so a part does not have to be shuffled into a single task.
    schema = ", ".join(
        [
            "part string, filter_order array<string>, step int",
            *(f"`{name}` bigint" for name in metrics),
        ]
    )
    partial_counts = masks.mapInArrow(audit_batches, schema).groupBy(
        "part", "filter_order", "step"
    )
    return partial_counts.agg(*(F.sum(f"`{name}`").alias(name) for name in metrics))


def removal_steps(masks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the 0-based step that removes each mask in each order, or the number of filters if none does."""
    filter_count = masks.shape[1]
    return (np.where(masks, 0, filter_count)[:, None, :] + positions[None, :, :]).min(
        axis=2
    )


def step_counts(
    masks: np.ndarray, weights: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute the `_METRICS` and losses for each order and step. A mask's first weight is its document count."""
    order_count, filter_count = positions.shape
    steps = removal_steps(masks, positions)
    doc_counts = weights[:, 0]
    step_totals = np.zeros((order_count, filter_count + 1, weights.shape[1]), np.int64)
    np.add.at(step_totals, (np.arange(order_count), steps), weights[:, None, :])
    removed = step_totals[:, :-1, 0]
    losses = step_totals[:, :-1, 1:]

    failure_counts = masks.sum(axis=1)
    filter_at_step = positions.argsort(axis=1)
    is_redundant = masks[:, filter_at_step] & (
        steps[:, :, None] < np.arange(filter_count)
    )
    # Each of a mask's failed filters comes first in an equal share of all orders. Use Python ints to avoid overflow.
    contributions = (
        doc_counts.astype(object)
        * math.factorial(filter_count)
        // np.maximum(failure_counts, 1)
    )
    kept = doc_counts.sum() - removed.cumsum(axis=1)
    redundant = np.tensordot(doc_counts, is_redundant, 1)
    unique_fails = (doc_counts * (failure_counts == 1)) @ masks
    shapley = (contributions @ masks).astype(np.int64)
    return np.dstack(
        [
            kept,
            removed,
            redundant,
            unique_fails[filter_at_step],
            shapley[filter_at_step],
            losses,
        ]
    )


def _split_batch_by_part(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    part_ids = batch["part"].dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(
        (np.diff(part_ids, prepend=-1) != 0)
        | (np.arange(len(part_ids)) % _BLOCK_SIZE == 0)
    ).tolist()
    return (
        batch[start:end] for start, end in zip(starts, [*starts[1:], len(part_ids)])
    )
