"""Test parallel reads of large CSV files against Python's csv reader. The garbled strings are synthetic test data."""

import csv
import io
import random

import pytest

from feedhouse import cli
from feedhouse.sources.exports import LISTING_COLUMNS, audit_exports
from feedhouse.sources.folders import DeliveredCsvFolder
from tests.compare import assert_same_rows, rows
from tests.test_sources import NOTES, write_files


def make_csv_bytes(records, line_terminator: str = "\n") -> bytes:
    """Serialize records to CSV bytes, quoting every field that is not alphanumeric."""

    def format_field(text):
        return text if text.isalnum() else '"{}"'.format(text.replace('"', '""'))

    return "".join(
        ",".join(map(format_field, record)) + line_terminator for record in records
    ).encode()


def compute_reference_audit(file_name, content: bytes) -> list[tuple]:
    """Return a list with the file's expected `audit_exports` row, or an empty list if it has no header."""
    try:
        text, encoding = content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        text, encoding = content.decode("latin-1"), "latin-1"

    def parse_csv(csv_text: str) -> list[list[str]]:
        return [
            record for record in csv.reader(io.StringIO(csv_text, newline="")) if record
        ]

    if not parse_csv(text):
        return []
    header, *records = parse_csv(text)
    field_count_diffs = [len(record) - len(header) for record in records]
    record_counts = (
        len(records),
        sum(diff < 0 for diff in field_count_diffs),
        sum(diff > 0 for diff in field_count_diffs),
    )
    first_malformed_row = next(
        (row_no for row_no, diff in enumerate(field_count_diffs, start=1) if diff), None
    )
    missing_columns = [column for column in LISTING_COLUMNS if column not in header]
    return [
        (
            file_name,
            encoding,
            *record_counts,
            first_malformed_row,
            missing_columns,
            parse_csv(f"{text}\nend")[-1] != ["end"],
        )
    ]


def test_quoted_field_with_embedded_records_can_span_input_splits(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    single_line_notes = [(f"note {i}",) for i in range(1000)]
    notes = [
        *single_line_notes,
        (make_csv_bytes(single_line_notes).decode(),),
        ("1\n2\n" * 2000,),
        *single_line_notes,
    ]
    write_files(tmp_path, {"notes.csv": make_csv_bytes([("note",), *notes])[:-1]})
    assert (
        len(list(csv.reader(io.StringIO((tmp_path / "notes.csv").read_text())))) == 2003
    )
    assert rows(DeliveredCsvFolder(spark, tmp_path).read(NOTES)) == [
        (n, *note) for n, note in enumerate(notes, 1)
    ]


def test_audit_malformed_record_counts_match_python_csv_reader(
    spark, tmp_path, settings, capsys
):
    settings({"spark.sql.files.maxPartitionBytes": "997"})
    rng = random.Random(0)
    header = ",".join(LISTING_COLUMNS)
    fields = ["a", '5" pizza', '""', '"a,b"', '"\n,\r\n"', '"a,""\n""b"', "", "ở"]
    ragged_csv = "".join(
        ",".join(rng.choices(fields, k=rng.choice([3, 5, 5, 5, 9]))) + "\r\n"
        for _ in range(300)
    )
    files = {
        "ragged.csv": f"{header}\n{ragged_csv}".encode(),
        "sound.csv": f'{header}\n1,"a,b",,,\n'.encode(),
        "wider.csv": f'{header},"extra, quoted"\n1,2,3,4,5,6\n'.encode(),
        "only_header.csv": b"address,caf\xe9",
        "cut_off.csv": f'{header}\n1,2,3,4,"five\n6,7'.encode(),
        "empty.csv": b"",
    }
    write_files(tmp_path / "files", files)
    cli.main(
        [
            "check-csv",
            "--exports",
            str(tmp_path / "files"),
            "--save",
            str(tmp_path / "audit"),
        ]
    )
    expected = [
        row
        for name, content in files.items()
        for row in compute_reference_audit(name, content)
    ]
    assert_same_rows(rows(spark.read.parquet(str(tmp_path / "audit"))), expected)
    stdout = capsys.readouterr().out
    assert [name for name in files if name in stdout] == [
        "ragged.csv",
        "only_header.csv",
        "cut_off.csv",
    ]


def test_feed_audit_reports_only_required_columns_as_missing(spark, tmp_path, capsys):
    assert rows(audit_exports(spark, str(tmp_path), LISTING_COLUMNS)) == []
    write_files(
        tmp_path,
        {"menus.csv": b"dish_id,dish_name,restaurant_id,dish_type_id,dish_type_name\n"},
    )
    cli.main(["check-csv", "--exports", str(tmp_path), "--feed", "secondary_dishes"])
    assert "[price]" in capsys.readouterr().out
