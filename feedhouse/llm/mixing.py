"""Resample a corpus to match target source and domain weights, using only DataFrame functions.

A document has exactly one source, but its domain membership is soft, given by a classifier's posterior, so per-group
sampling rates cannot meet the targets. Instead each document gets its own rate. The rates minimise

    the sum over groups of (expected tokens - target tokens)^2 / current tokens in the group

by accelerated projected gradient descent (Beck and Teboulle, 2009). Rates, totals and gradients all stay in DataFrames,
so there may be as many sources as documents. Each step runs one join and one aggregation, and returns only a few
convergence metrics and the per-domain totals to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedhouse.llm.domains import UNKNOWN, DomainClassifier, predict_domains
from feedhouse.llm.tables import (
    join_lookup,
    collection_literal,
    is_broadcastable,
    deterministic_uniform,
)
from feedhouse.operators.joins import skew_join, union_all
from feedhouse.sources.scratch import materialize

OUTPUT_COLUMNS = ("n_tokens", "posterior", "rate", "copies")

_STEPS_PER_CHECKPOINT = 8
# Stop early once the totals have barely changed for this many consecutive steps.
_EARLY_STOPPING_STEPS = 3
_GROUP_KEY = ["kind", "name"]
_log = logging.getLogger(__name__)

# A mapping from name to weight, or a DataFrame of (name, weight) rows.
Weights = Mapping[str, float] | DataFrame


class Targets(NamedTuple):
    """Relative token weights for `sources` and `domains`. Unlisted groups get weight 0.

    If weights are omitted, a group's weight is its current token count raised to the power `flattening`. `budget` is
    the size of the mixture relative to the corpus, and `max_rate` caps each document's sampling rate.
    """

    sources: Weights | None = None
    domains: Weights | None = None
    flattening: float = 0.5
    budget: float = 1.0
    max_rate: float = 4.0


class Mixture(NamedTuple):
    """Fit result. `groups` holds `present`, `target` and `expected` tokens per `kind` ('source' or 'domain') and `name`.

    `gap` is the largest deviation from a target, relative to the group's size. `outcome` is 'met' if that is within the
    tolerance, 'out_of_reach' if the fit converged to the closest feasible rates, and 'stopped' if it hit the step limit.
    """

    documents: DataFrame
    groups: DataFrame
    gap: float
    outcome: str


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Targets = Targets(),
    tolerance: float = 1e-3,
    max_steps: int | None = None,
    outputs: Sequence[str] = OUTPUT_COLUMNS,
) -> Mixture:
    """Fit sampling rates and add the `outputs` columns: `n_tokens` (words), per-domain `posterior`, `rate` and `copies`.

    `copies` is the rate after hash-based stochastic rounding, so its expected value is the rate. The fit runs until
    every group is within `tolerance` of its target, relative to its size, or it stops improving.

    A null source is treated as `UNKNOWN`. Null or blank text has no tokens and gets rate 0, and long texts are counted
    in full. Duplicate rows each count and get the same result. Empty input returns no rows.
    """
    if min(targets.budget, targets.max_rate, tolerance) <= 0:
        raise ValueError(
            "The budget, the largest rate and the tolerance must be above 0."
        )
    source = F.coalesce(F.col("source").cast("string"), F.lit(UNKNOWN))
    domains = classifier.domains
    content_hash = F.xxhash64("text", source).alias("content")
    scored_docs = materialize(
        predict_domains(
            docs.select("doc_id", content_hash, source.alias("source"), "text"),
            classifier,
        )
    )
    sizes = materialize(
        _expected_token_counts(scored_docs, F.lit(1.0), domains)
        .groupBy(*_GROUP_KEY)
        .agg(F.sum("expected").alias("present"))
    )
    groups = _with_targets(sizes, "source", targets.sources, targets)
    groups = groups.union(
        _with_targets(sizes, "domain", targets.domains, targets, known=domains)
    )
    fitted = _fit_rates(scored_docs, groups, domains, targets, tolerance, max_steps)
    if fitted.outcome != "met":
        _log.warning(
            "The mix misses its targets by up to %.2g of a group: %s.",
            fitted.gap,
            fitted.outcome,
        )

    join_key = F.struct("doc_id", "content")
    annotations_df = fitted.documents.withColumns(
        {
            "posterior": F.map_from_arrays(
                collection_literal(domains, "array<string>"), "posterior"
            ),
            "copies": F.floor(
                F.col("rate") + deterministic_uniform(join_key, F.lit("copies"))
            ).cast("int"),
        }
    )
    payload_bytes = (
        sum(24 + len(domain.encode()) for domain in domains)
        if "posterior" in outputs
        else 0
    )
    annotations_df = materialize(annotations_df.select(join_key.alias("key"), *outputs))
    return fitted._replace(
        documents=join_lookup(
            docs, F.struct("doc_id", content_hash), annotations_df, payload_bytes
        )
    )


def repeat_documents(docs: DataFrame) -> DataFrame:
    """Replicate each row `copies` times."""
    exploded = docs.select(
        F.struct("*").alias("doc"), F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return exploded.select("doc.*")


def _expected_token_counts(
    scored_docs: DataFrame, rate: Column, domains: list[str]
) -> DataFrame:
    """Compute the `expected` tokens that each document contributes to each of its groups at the given sampling rate."""
    weighted = scored_docs.select(
        "source",
        (rate * F.col("n_tokens") * F.col("repeats")).alias("tokens"),
        F.array_append("posterior", 1.0).alias("shares"),
    )
    domain_name = F.get(collection_literal(domains, "array<string>"), "pos")
    return weighted.select("source", "tokens", F.posexplode("shares")).select(
        F.when(F.col("pos") < len(domains), "domain").otherwise("source").alias("kind"),
        F.coalesce(domain_name, "source").alias("name"),
        (F.col("tokens") * F.col("col")).alias("expected"),
    )


def _with_targets(
    sizes: DataFrame,
    kind: str,
    weights: Weights | None,
    targets: Targets,
    known: list[str] | None = None,
) -> DataFrame:
    """Return `present` and `target` tokens for each group of `kind`, including groups that appear only in `weights`."""
    groups = sizes.where(F.col("kind") == kind).drop("kind")
    if weights is None:
        groups = groups.withColumn(
            "weight",
            F.when(F.col("present") > 0, F.col("present") ** targets.flattening),
        )
    else:
        groups = groups.join(_validate_weights(sizes, weights, known), "name", "full")
    groups = groups.fillna(0.0)
    scale = groups.agg(
        F.try_divide(F.sum("present") * targets.budget, F.sum("weight"))
    ).scalar()
    target = F.coalesce(F.col("weight") * scale, F.lit(0.0))
    return groups.select(
        F.lit(kind).alias("kind"), "name", "present", target.alias("target")
    )


def _validate_weights(
    sizes: DataFrame, weights: Weights, known: list[str] | None
) -> DataFrame:
    if not isinstance(weights, DataFrame):
        weights = sizes.sparkSession.range(1).select(
            F.explode(collection_literal(dict(weights), "map<string, double>"))
        )
    weights = weights.toDF("name", "weight").selectExpr(
        "string(name) AS name", "double(weight) AS weight"
    )
    name = F.col("name")
    is_known = (
        name.isNotNull()
        if known is None
        else F.array_contains(collection_literal(known, "array<string>"), name)
    )
    is_valid = F.coalesce(is_known & F.col("weight").between(0, 1e300), F.lit(False))
    if not weights.agg(F.bool_and(is_valid) & (F.max("weight") > 0)).first()[0]:
        raise ValueError(
            "Weights must be non-negative, not all 0, and for known groups."
        )
    return weights.groupBy("name").agg(F.sum("weight").alias("weight"))


def _fit_rates(
    scored_docs: DataFrame,
    groups: DataFrame,
    domains: list[str],
    targets: Targets,
    tolerance: float,
    max_steps: int | None,
) -> Mixture:
    """Fit each document's sampling `rate`.

    Rates are checkpointed only every few steps. In between, `groups` stores each step's residual as a column, from
    which the document rates are recomputed.
    """
    max_rate = F.when(F.col("n_tokens") > 0, float(targets.max_rate)).otherwise(0.0)
    initial_rate = float(min(targets.budget, targets.max_rate))
    checkpoint, base = scored_docs, scored_docs.withColumns(
        dict.fromkeys(["rate", "last_rate"], F.least(F.lit(initial_rate), max_rate))
    )
    groups, metrics = _checkpoint_groups(
        groups.withColumns(
            dict.fromkeys(["expected", "last"], F.col("present") * initial_rate)
        ),
        initial_rate,
    )
    can_broadcast = is_broadcastable(
        groups, F.octet_length("name") + 8 * _STEPS_PER_CHECKPOINT
    )
    updates, momentum_steps, stalled_steps, use_large_step = {}, 0, 0, True

    def compute_rates(groups: DataFrame) -> DataFrame:
        sources = groups.where("kind = 'source'").select(
            F.col("name").alias("source"), *updates
        )
        joined = (
            base.join(F.broadcast(sources), "source")
            if can_broadcast
            else skew_join(base, sources, "source")
        )
        return reduce(
            lambda df, update: df.withColumns(update), updates.values(), joined
        ).drop(*updates)

    for step in count():
        if (
            metrics["gap"] <= tolerance
            or stalled_steps == _EARLY_STOPPING_STEPS
            or step == max_steps
        ):
            break
        if len(updates) == _STEPS_PER_CHECKPOINT:
            checkpoint = base = materialize(compute_rates(groups), replacing=checkpoint)
            updates = {}

        momentum, residual_col = (
            momentum_steps / (momentum_steps + 3),
            f"excess_{len(updates)}",
        )
        residual = _lookahead_residual(
            momentum, *map(F.col, ("expected", "last", "target"))
        ) / F.greatest("present", F.lit(1.0))
        domain_residuals = {
            name: _lookahead_residual(momentum, *totals) / max(size, 1)
            for name, size, *totals in metrics["domains"]
        }
        gradient = _weighted_sum([domain_residuals[name] for name in domains]) + F.col(
            residual_col
        )
        lookahead_rate = F.col("rate") + momentum * (F.col("rate") - F.col("last_rate"))
        # A document's shares sum to 2 (1 for domains, 1 for sources), which bounds the Lipschitz constant by 2.
        # It is 1 when the two are independent, so use double the step size as long as each step halves the gap.
        projected_rate = F.least(
            F.greatest(
                lookahead_rate - gradient / (1 if use_large_step else 2), F.lit(0.0)
            ),
            max_rate,
        )
        updates[residual_col] = {"rate": projected_rate, "last_rate": F.col("rate")}

        passthrough_cols = ["present", "target", "last", *updates]
        prev_groups = groups.withColumns(
            {residual_col: residual, "last": F.col("expected")}
        ).select(*_GROUP_KEY, *passthrough_cols)
        totals = union_all(
            [
                prev_groups,
                _expected_token_counts(
                    compute_rates(prev_groups), F.col("rate"), domains
                ),
            ]
        ).groupBy(*_GROUP_KEY)
        totals = totals.agg(
            *(
                F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
                for name in ("expected", *passthrough_cols)
            )
        )
        prev_gap = metrics["gap"]
        groups, metrics = _checkpoint_groups(
            totals, initial_rate, F.col(residual_col), replacing=groups
        )
        momentum_steps = (
            momentum_steps + 1 if metrics["slope"] <= 0 and not use_large_step else 0
        )
        use_large_step = use_large_step and metrics["gap"] < prev_gap / 2
        stalled_steps = (
            stalled_steps + 1 if metrics["movement"] <= tolerance / 100 else 0
        )

    outcome = (
        "met"
        if metrics["gap"] <= tolerance
        else "out_of_reach" if stalled_steps == _EARLY_STOPPING_STEPS else "stopped"
    )
    return Mixture(
        compute_rates(groups),
        groups.select(*_GROUP_KEY, "present", "target", "expected"),
        metrics["gap"],
        outcome,
    )


def _lookahead_residual(
    momentum: float,
    expected: Column | float,
    previous: Column | float,
    target: Column | float,
) -> Column | float:
    """Return the residual at the momentum lookahead point. Totals are linear in the rates, so no extra pass is needed."""
    return expected + momentum * (expected - previous) - target


def _weighted_sum(domain_values: list[float]) -> Column:
    weighted = F.zip_with(
        "posterior",
        collection_literal(domain_values, "array<double>"),
        lambda prob, value: prob * value,
    )
    return F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)


def _checkpoint_groups(
    groups: DataFrame,
    initial_rate: float,
    residual: Column | float = 0.0,
    replacing: DataFrame | None = None,
) -> tuple[DataFrame, dict]:
    """Materialize `groups` and collect convergence metrics in the same pass."""
    size = F.greatest(F.col("present") * initial_rate, F.lit(1.0))
    delta = F.col("expected") - F.col("last")
    domain_totals = F.when(
        F.col("kind") == "domain",
        F.struct("name", "present", "expected", "last", "target"),
    )
    observation = Observation()
    observed = groups.observe(
        observation,
        F.coalesce(
            F.max(F.abs(F.col("expected") - F.col("target")) / size), F.lit(0.0)
        ).alias("gap"),
        F.max(F.abs(delta) / size).alias("movement"),
        F.sum(delta * residual).alias("slope"),
        F.collect_list(domain_totals).alias("domains"),
    )
    return materialize(observed, replacing), observation.get
