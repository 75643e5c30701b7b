"""Tests for file readers and writers. The garbled strings and bytes are synthetic test data."""

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.operators.ranking import keep_first
from feedhouse.schemas import Table
from feedhouse.sources.folders import (
    CsvFolder,
    DeliveredCsvFolder,
    ParquetFolder,
    PlainCsvFolder,
)
from feedhouse.sources.literal import create_literal_table
from feedhouse.sources.rules import read_rules
from feedhouse.sources.scratch import materialize, create_scratch_folder
from feedhouse.sources.versioned import VersionedTable
from tests.compare import rows, table

NOTES = Table("notes", "row_no bigint, note string", "note", ("row_no",))
PAIRS = Table("pairs", "first string, row_no bigint, last string")


def write_files(folder: Path, files: dict[str, bytes]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)


def test_raw_csv_without_row_numbers_is_numbered_by_file_and_position(
    spark, tmp_path, many_tasks
):
    csv_body = "".join(f"x,b{i}\r\n" for i in range(500))
    write_files(
        tmp_path / "notes.csv",
        {"b": f"extra,note\r\n{csv_body}".encode(), "a": b'extra,note\nx,"a\n1"\nx\n'},
    )
    expected = ["a\n1", None, *(f"b{i}" for i in range(500))]
    assert rows(DeliveredCsvFolder(spark, tmp_path).read(NOTES)) == list(
        enumerate(expected, start=1)
    )


def test_feed_files_may_differ_in_column_order_and_count(spark, tmp_path):
    wide_csv = (
        "".join(f"x{i}," for i in range(300)) + "note,row_no\n" + "," * 300 + "c,3\n"
    )
    files = {
        "a": b"row_no,note\n" + b"1,a\n" * 999,
        "b": b"note,row_no\r\nb,2\r\n",
        "c": wide_csv.encode(),
        "d": b"",
    }
    write_files(tmp_path / "notes.csv", files)
    assert rows(DeliveredCsvFolder(spark, tmp_path).read(NOTES)) == [
        *[(1, "a")] * 999,
        (2, "b"),
        (3, "c"),
    ]
    write_files(tmp_path / "notes.csv", {"e": b"note\ne\n"})
    with pytest.raises(ValueError, match="lacks the columns row_no"):
        DeliveredCsvFolder(spark, tmp_path).read(NOTES)


def test_plain_csv_preserves_row_order_across_part_files(spark, tmp_path, many_tasks):
    notes = [(7 * i - 50, f"line\n{i}") for i in range(200)]
    stored_df = PlainCsvFolder(spark, tmp_path).write(
        NOTES, table(spark, NOTES.ddl, notes)
    )
    assert rows(stored_df) == [
        (row_no, note) for row_no, (_, note) in enumerate(notes, start=1)
    ]
    assert [
        file.read_text().split()[0] for file in tmp_path.glob("notes.csv-*/part-*")
    ] == ["note"] * 8


def test_category_encoding_is_detected_per_file(spark, tmp_path):
    header = "restaurant_id,merchant_category_id,merchant_category_name\n"
    files = {
        "a": f"{header}1,2,phở\n".encode(),
        "b": f"{header}3,4,café\n".encode("latin-1") + "5,6,é\n".encode(),
    }
    write_files(tmp_path / "primary_categories.csv", files)
    categories_df = DeliveredCsvFolder(spark, tmp_path).read(schemas.PRIMARY_CATEGORIES)
    assert rows(categories_df) == [
        (1, "1", "2", "phở"),
        (2, "3", "4", "café"),
        (3, "5", "6", "Ã©"),
    ]


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    content = "restaurant_id,merchant_category_id,merchant_category_name,note\n1,2,phở,ở\n".encode(
        "utf-8-sig"
    )
    write_files(
        tmp_path,
        {
            "primary_categories.csv": content,
            "notes.csv": "note\nở\n".encode("utf-8-sig"),
        },
    )
    folder = DeliveredCsvFolder(spark, tmp_path)
    assert rows(folder.read(schemas.PRIMARY_CATEGORIES)) == [(1, "1", "2", "phở")]
    assert rows(folder.read(NOTES)) == [(1, "ở")]


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    write_files(tmp_path, {"notes.csv": b"row_no,remark\n1,x\n"})
    spark.range(1).toDF("row_no").write.parquet(str(tmp_path / "notes.parquet"))
    with pytest.raises(FileNotFoundError, match="pairs"):
        DeliveredCsvFolder(spark, tmp_path).require(NOTES, PAIRS)
    with pytest.raises(ValueError, match="lacks the columns note"):
        DeliveredCsvFolder(spark, tmp_path).read(NOTES)
    with pytest.raises(ValueError, match="lacks the columns note"):
        ParquetFolder(spark, tmp_path).require(NOTES)


def test_rejects_partially_written_table(spark, tmp_path):
    (tmp_path / "notes.csv" / "_temporary").mkdir(parents=True)
    with pytest.raises(ValueError, match="half-written"):
        CsvFolder(spark, tmp_path).require(NOTES)


@pytest.mark.parametrize("kind", [ParquetFolder, CsvFolder])
def test_write_can_overwrite_its_source_table(spark, tmp_path, kind):
    folder = kind(spark, tmp_path / "with space")
    stored_df = folder.write(NOTES, table(spark, NOTES.ddl, [(1, "a"), (2, "b")]))
    assert rows(folder.write(NOTES, stored_df.withColumn("note", F.upper("note")))) == [
        (1, "A"),
        (2, "B"),
    ]
    assert rows(stored_df) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("rules", [schemas.KNOWN_DISTRICTS, schemas.PLACE_RULES])
def test_built_in_rules_match_sample_crawl(spark, tmp_path, data_root, rules):
    built_in_df = read_rules(ParquetFolder(spark, tmp_path), rules)
    stored_df = ParquetFolder(spark, data_root / "sf0.001").read(rules)
    assert (built_in_df.dtypes, rows(built_in_df)) == (
        stored_df.dtypes,
        rows(stored_df),
    )


def test_literal_table_preserves_values_and_order(spark):
    records = [(i, f"it's \\ {i}") for i in range(12)] + [(12, None)]
    assert rows(create_literal_table(spark, NOTES.ddl, records)) == records


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_materialize_deletes_only_replaced_scratch_files(spark, tmp_path):
    source_df = ParquetFolder(spark, tmp_path).write(
        NOTES, table(spark, NOTES.ddl, [(1, "a")])
    )
    materialized_df = materialize(source_df, replacing=source_df)
    scratch_files = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
    assert (
        rows(materialize(materialized_df, replacing=materialized_df))
        == rows(source_df)
        == [(1, "a")]
    )
    assert scratch_files and not any(file.exists() for file in scratch_files)


@pytest.fixture
def notes(spark, tmp_path):
    return VersionedTable(
        spark, tmp_path, NOTES, lambda df: keep_first(df, ["note"], ["row_no"])
    )


def test_small_upserts_are_compacted_without_rewriting_large_segment(spark, notes):
    assert rows(notes.read()) == []
    base_rows = [(i, f"note {i}") for i in range(100, 5000)]
    for batch in (
        base_rows,
        [(5, "a")],
        [(1, "a"), (9000, "note 100")],
        [(7, "c")],
        [(2, "c")],
        [(3, "note 101")],
    ):
        notes.upsert(table(spark, NOTES.ddl, batch))
    assert rows(notes.read()) == [
        (1, "a"),
        (2, "c"),
        (3, "note 101"),
        base_rows[0],
        *base_rows[2:],
    ]
    assert rows(notes.read(version=1)) == [(5, "a"), *base_rows]
    # Version 2 is larger than version 1, so writing version 3 compacts both.
    superseded = [Path(folder).name for folder in notes.superseded_folders()]
    assert superseded == [
        "versions-000000001-000000001",
        "versions-000000002-000000002",
    ]


def test_failed_upsert_leaves_table_unchanged_and_retry_is_idempotent(
    spark, tmp_path, notes
):
    notes.upsert(table(spark, NOTES.ddl, [(5, "a")]))
    with pytest.raises(PySparkException):
        notes.upsert(
            spark.range(2).selectExpr(
                "id AS row_no", "string(raise_error('stop')) AS note"
            )
        )
    write_files(
        tmp_path / "notes" / "versions-000000001-000000001",
        {"part-0.parquet": b"PAR1 cut off"},
    )
    assert rows(notes.read()) == [(5, "a")]

    notes.upsert(table(spark, NOTES.ddl, [(1, "b")]), version=1)
    notes.upsert(table(spark, NOTES.ddl, [(2, "replayed")]), version=1)
    assert rows(notes.read()) == [(1, "b"), (5, "a")]
