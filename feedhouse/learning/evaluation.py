"""Holdout splitting and model evaluation."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5
QUALITY_DDL = (
    "model string, metric string, held_out bigint, score double, baseline double"
)


class EvaluationResult(NamedTuple):
    """A model's `score` and a naive `baseline` on `held_out` examples; both are None if the holdout set is empty."""

    model: str
    metric: str
    held_out: int
    score: float | None
    baseline: float | None


class Predictions(NamedTuple):
    rows: DataFrame
    quality: EvaluationResult


def is_held_out(row_no: Column) -> Column:
    """Flag every fifth record to be scored but excluded from training. The split is deterministic."""
    return row_no % HOLD_OUT_EVERY == 0


def measure(
    model: str, metric: str, held_out: DataFrame, score: Column, baseline: Column
) -> EvaluationResult:
    """Compute and log the model and baseline scores on the holdout set."""
    result = EvaluationResult(
        model, metric, *held_out.agg(F.count("*"), score, baseline).first()
    )
    log.info("%s", result)
    return result
