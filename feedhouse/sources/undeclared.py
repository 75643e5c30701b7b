"""Read CSV files with no declared schema, taking column names from headers and inferring types from all values."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.column_types import strict_cast, profile_types
from feedhouse.sources.csv import RECORD_FACTS, scan_csv
from feedhouse.sources.scratch import materialize


class InferredTable(NamedTuple):
    """The typed `rows`, and the `profile` from `profile_types` that explains each column's inferred type."""

    rows: DataFrame
    profile: DataFrame


def infer_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    numbered_as: str | None = None,
    latin1_fallback: bool = False,
) -> InferredTable:
    """Read a CSV file or folder of any size with `scan_csv`, inferring a schema for the union of all headers.

    `types` overrides the inferred type of selected columns with any Spark type. A value that cannot be cast to its
    override raises an error when read. `numbered_as` names an optional leading column of 1-based row numbers,
    ordered by file name and position, matching the numbering used by the profile's `first_text`.

    Raises ValueError if a file ends inside a quoted field or no file has a header. Fields are parsed only once.
    """
    records, files = scan_csv(spark, path, None, latin1_fallback)
    columns, types = records.columns[len(RECORD_FACTS) :], dict(types or {})
    if not columns:
        raise ValueError(f"No file at {path} has a header.")
    if unknown_columns := sorted(set(types) - set(columns)):
        raise ValueError(
            f"No file at {path} has the columns {', '.join(unknown_columns)}."
        )
    if numbered_as and numbered_as.lower() in map(str.lower, columns):
        raise ValueError(f"The files at {path} already have a column {numbered_as}.")
    if truncated_file := files.where("is_cut_off").agg(F.min("file")).first()[0]:
        raise ValueError(f"{truncated_file} ends inside a quoted field.")

    records = records.withColumn(
        "_record_no", F.col("_records_before") + F.col("_record_no")
    )
    records = materialize(records.drop(*set(RECORD_FACTS) - {"_record_no"}))
    profile = materialize(profile_types(records, columns, "_record_no"))
    types = dict(profile.select("column_name", "data_type").collect()) | types
    row_no_cols = [F.col("_record_no").alias(numbered_as)] if numbered_as else []
    return InferredTable(
        records.select(
            *row_no_cols, *(strict_cast(name, types[name]) for name in columns)
        ),
        profile,
    )
