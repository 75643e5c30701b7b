"""Read and audit folders of manual CSV exports whose encoding, line endings and column order vary by file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.sources.csv import scan_csv

LISTING_COLUMNS = (
    "restaurant_id",
    "restaurant_name",
    "address",
    "merchant_category_id",
    "merchant_category_name",
)


def read_exports(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per data record in the folder: `file_name`, 1-based `record_no`, `encoding` and `columns`.

    A file is decoded as UTF-8 if fully valid, otherwise as Latin-1. Columns missing from its header are null.
    """
    records = scan_csv(spark, folder, columns, latin1_fallback=True).records
    return records.select(
        _extract_file_name("_file"),
        F.col("_record_no").alias("record_no"),
        _get_encoding_name("_is_utf8"),
        *columns,
    )


def audit_exports(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Report issues that `read_exports` silently ignores, with one row for each file that has a header.

    `records` counts all data records. `short_records` have fewer fields than the header and would be padded with
    nulls. `long_records` have more, e.g. when an unquoted comma shifts values into the next column. `first_misfit` is
    the number of the first short or long record. `absent_columns` lists the `columns` missing from the header, and
    `is_cut_off` flags a file that ends inside a quoted field. Record fields are only counted, not parsed.
    """
    records, files = scan_csv(spark, folder, columns, latin1_fallback=True)
    field_count_diff = F.col("_surplus")
    count_exprs = {
        "records": F.count("*"),
        "short_records": F.count_if(field_count_diff < 0),
        "long_records": F.count_if(field_count_diff > 0),
    }
    record_counts = records.groupBy(F.col("_file").alias("file")).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min(F.when(field_count_diff != 0, F.col("_record_no"))).alias("first_misfit"),
    )
    missing_columns = F.array_except(F.lit(list(columns)), "header").alias(
        "absent_columns"
    )
    file_stats = files.join(record_counts, "file", "left").fillna(0, list(count_exprs))
    return file_stats.select(
        _extract_file_name("file"),
        _get_encoding_name("is_utf8"),
        *count_exprs,
        "first_misfit",
        missing_columns,
        "is_cut_off",
    )


def _extract_file_name(path_col: str) -> Column:
    # Spark percent-encodes file paths. Escape literal plus signs so that url_decode does not turn them into spaces.
    return F.url_decode(
        F.replace(F.substring_index(path_col, "/", -1), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")


def _get_encoding_name(is_utf8_col: str) -> Column:
    return F.when(F.col(is_utf8_col), "utf-8").otherwise("latin-1").alias("encoding")
