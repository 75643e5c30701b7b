"""Test CSV schema inference against a pure Python reference implementation. All test data is synthetic."""

import csv
import io
import math
import random
import re
from datetime import date

import pytest
from pyspark.errors import PySparkException

from feedhouse import cli
from feedhouse.operators.column_types import profile_types
from feedhouse.queries import quality, sql
from feedhouse.sources.undeclared import infer_csv
from tests.compare import assert_matches_sql, rows, measure_shuffle_bytes, table
from tests.test_sources import write_files


def parse_value(text: str) -> bool | int | float | str:
    stripped = text.strip()
    if re.match(r"[+-]?0[0-9]", stripped):
        return text
    if re.fullmatch(r"[+-]?[0-9]+(\.0*)?", stripped):
        int_value = int(stripped.partition(".")[0])
        return int_value if -(2**63) <= int_value < 2**63 else text
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
    ) and math.isfinite(float(stripped)):
        return float(stripped)
    return {"true": True, "false": False}.get(stripped.lower(), text)


def infer_and_cast(raw_values: list) -> tuple[str, list]:
    values = [None if text is None else parse_value(text) for text in raw_values]
    types = {type(value) for value in values if value is not None}
    if types in ({bool}, {int}):
        return "boolean" if bool in types else "bigint", values
    if types in ({float}, {int, float}) and all(
        abs(value) <= 2**53 for value in values if isinstance(value, int)
    ):
        return "double", values
    return "string", raw_values


def test_infers_common_type_for_value_pairs(spark):
    literals = [
        None,
        "",
        "0",
        "-0",
        "+7",
        "7.",
        "7.00",
        "07",
        "0.5",
        ".5",
        "1e3",
        "1e999",
        "inf",
        "4,5",
        "0x1F",
        "1d",
    ]
    literals += [
        "TRUE",
        " false",
        "yes",
        "\u00a012 ",
        "１２",
        *map(str, (2**53, 2**53 + 1, -(2**63), 2**63)),
    ]
    rng = random.Random(0)
    columns = [
        [first, second]
        for first in literals
        for second in (None, "1", "1.5", rng.choice(literals))
    ]
    names = [f"column_{index}" for index in range(len(columns))]
    schema = ", ".join(["row_no bigint", *(f"{name} string" for name in names)])
    inferred = rows(
        profile_types(table(spark, schema, zip([1, 2], *columns)), names),
        "position",
        "data_type",
    )
    assert [(columns[pos - 1], dtype) for pos, dtype in inferred] == [
        (col, infer_and_cast(col)[0]) for col in columns
    ]


def test_preserves_columns_with_empty_duplicate_or_special_character_names(
    spark, tmp_path
):
    write_files(
        tmp_path,
        {
            "a.csv": b',name,Name,name,a.b,x`y,"two\nlines",pos,text\n0,a,b,c,1,2,3,4,5\n'
        },
    )
    inferred_df = infer_csv(spark, str(tmp_path)).rows
    assert inferred_df.columns == [
        "Unnamed: 0",
        "name",
        "Name.1",
        "name.2",
        "a.b",
        "x`y",
        "two\nlines",
        "pos",
        "text",
    ]
    assert rows(inferred_df) == [(0, "a", "b", "c", 1, 2, 3, 4, 5)]


def test_explicit_types_override_inference_and_report_invalid_values(
    spark, tmp_path, capsys
):
    write_files(
        tmp_path / "files", {"a.csv": b"id,day,rating\n12.0,2025-04-03,4.5\n13,NA,4\n"}
    )
    path_args = [
        "--exports",
        str(tmp_path / "files"),
        "--output",
        str(tmp_path / "table"),
    ]
    cli.main(
        [
            "import-csv",
            *path_args,
            "--type",
            "id=string",
            "--type",
            "day=date",
            "--number-as",
            "row_no",
        ]
    )
    assert rows(spark.read.parquet(path_args[-1])) == [
        (1, "12.0", date(2025, 4, 3), 4.5),
        (2, "13", None, 4.0),
    ]
    assert "double" in capsys.readouterr().out
    with pytest.raises(
        PySparkException, match="rating holds a value that is no bigint: 4.5"
    ):
        infer_csv(spark, path_args[1], {"rating": "bigint"}).rows.collect()


def test_type_profiling_shuffles_only_counts(spark):
    df = spark.range(0, 200_000, 1, 4).selectExpr(
        "id AS row_no", "string(id) AS number", "md5(string(id)) AS word"
    )
    assert (
        measure_shuffle_bytes(spark, profile_types(df, ["number", "word"]).collect)
        < 5000
    )


def test_profiles_dirty_and_empty_feeds(spark, awkward_dir, empty_dir):
    for data_dir in (awkward_dir, empty_dir):
        assert_matches_sql(
            quality.feed_column_types(spark, data_dir),
            sql.build_statement("feed_column_types"),
            data_dir,
        )
