"""Quarantine orphan rows so that the warehouse can be loaded with foreign key constraints enabled."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.concurrency import run_concurrently
from feedhouse.jobs import reports as report
from feedhouse.operators import profiling
from feedhouse.operators.joins import shuffle_join, skew_join, union_all, union_tagged
from feedhouse.operators.sieve import sift, unknown_keys
from feedhouse.plans import constraints
from feedhouse.schemas import Table
from feedhouse.sources.folders import TableFolder
from feedhouse.sources.scratch import materialize

_PARENT_TABLES = {
    table: [
        foreign_key.parent
        for foreign_key in schemas.FOREIGN_KEYS
        if foreign_key.child == table
    ]
    for table in schemas.EXPORT_TABLES
}
# Text-heavy child tables, and parent tables with too many keys to broadcast.
_WIDE_CHILDREN = (schemas.FINAL_DISH, schemas.FINAL_REVIEW)
_LARGE_PARENTS = (schemas.FINAL_RESTAURANT, schemas.USER, schemas.FINAL_REVIEW)


def enforce_foreign_keys(warehouse: TableFolder, output: TableFolder) -> DataFrame:
    """Copy the ten related tables without their orphan rows, and return the foreign key violations.

    Parents are validated before their children, so removals cascade from a restaurant to its dishes, ratings and
    reviews, and from a review to its labels. Each removed row is written once, unchanged, to the `quarantine` subfolder.
    In the report, `cause` is 'missing' if the parent was never in the warehouse and 'quarantined' if it was removed.
    Labels are reported under the ids they would get in a full warehouse export.
    """
    warehouse = warehouse.released()
    warehouse.require(*_PARENT_TABLES)
    output.require_apart_from(warehouse)
    flagged: dict[Table, DataFrame] = {}
    sorter = TopologicalSorter(_PARENT_TABLES)
    sorter.prepare()
    while tables := sorter.get_ready():
        tasks = (
            partial(_flag_broken_references, table, warehouse.read(table), flagged)
            for table in tables
        )
        flagged.update(zip(tables, run_concurrently(output.spark, *tasks)))
        sorter.done(*tables)

    quarantined = {
        table: flagged[table].where("size(broken) > 0")
        for table, parents in _PARENT_TABLES.items()
        if parents
    }
    violations = {
        table.name: df.select("child_id", F.inline("broken"))
        for table, df in quarantined.items()
    }
    with output.next_release() as staging:
        valid_tables, _, violation_report = run_concurrently(
            output.spark,
            lambda: staging.write_all(
                {table: df.where("size(broken) = 0") for table, df in flagged.items()}
            ),
            lambda: staging.subfolder("quarantine").save_all(quarantined),
            lambda: staging.subfolder("reports").write(
                report.BROKEN_REFERENCES, union_tagged(violations, "child_table")
            ),
        )
        if (
            failure := profiling.foreign_key_audit(valid_tables, schemas.FOREIGN_KEYS)
            .where("orphan_rows > 0")
            .first()
        ):
            raise ValueError(
                f"The kept tables for {output.root} still have orphans: {failure.asDict()}"
            )
    return violation_report


def _flag_broken_references(
    table: Table, rows: DataFrame, judged: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add `broken`, an array of references to missing or quarantined parents, and a `child_id` for rows that have any.

    Dishes and reviews that pass the key-only precheck are not shuffled or materialized again.
    """
    if not _PARENT_TABLES[table]:
        return rows.withColumn("broken", F.array())
    if table not in _WIDE_CHILDREN:
        return _join_parent_keys(table, rows, judged)
    orphan_keys = (
        unknown_keys(rows, judged[parent].where("size(broken) = 0"), parent.key)
        for parent in _PARENT_TABLES[table]
    )
    orphan_candidates, valid_rows = sift(rows, *orphan_keys)
    return union_all(
        [
            _join_parent_keys(table, orphan_candidates, judged),
            valid_rows.withColumn("broken", F.array()),
        ]
    )


def _join_parent_keys(
    table: Table, rows: DataFrame, judged: Mapping[Table, DataFrame]
) -> DataFrame:
    if table == schemas.FEEDBACK_LABEL:
        rows = constraints.number_labels(rows, "child_id")
    rows = rows.withColumn("child_id", F.col(table.key or "child_id").cast("string"))

    violations = []
    for parent in _PARENT_TABLES[table]:
        status_column = f"{parent.name}_is_kept"
        parent_status = (
            judged[parent]
            .groupBy(parent.key)
            .agg(F.bool_or(F.size("broken") == 0).alias(status_column))
        )
        join = shuffle_join if parent in _LARGE_PARENTS else skew_join
        rows = join(rows, parent_status, parent.key, "left")
        cause = F.when(F.isnull(status_column), "missing").when(
            ~F.col(status_column), "quarantined"
        )
        reference = F.lit(parent.name).alias("parent_table"), F.col(parent.key).cast(
            "string"
        ).alias("parent_id")
        violations.append(
            F.when(cause.isNotNull(), F.struct(*reference, cause.alias("cause")))
        )
    return materialize(
        rows.select(
            *table.columns,
            "child_id",
            F.array_compact(F.array(*violations)).alias("broken"),
        )
    )
