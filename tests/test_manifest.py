"""Tests for export manifests and deliveries with simulated corruption."""

import csv
import shutil
import zlib

import pytest

from feedhouse import schemas
from feedhouse.jobs.manifest import delivery_summary, verify_delivery, write_manifest
from feedhouse.sources.checksums import compute_file_checksums
from tests.compare import rows

REVIEWS = schemas.EXPORT_TABLES[schemas.FINAL_REVIEW]
LABELS = schemas.EXPORT_TABLES[schemas.FEEDBACK_LABEL]


def compute_reference_checksum(content: bytes) -> str:
    return str(
        sum(
            line_no * zlib.crc32(line)
            for line_no, line in enumerate(content.split(b"\n"), start=1)
        )
    )


def test_checksum_ignores_file_splits_but_depends_on_line_order(
    spark, tmp_path, settings
):
    lines = [f"{number},ở\r".encode() * (number % 4) for number in range(3000)]
    contents = [b"\n".join(lines), b"\n".join(reversed(lines)), b"\xff\n\n"]
    for number, content in enumerate(contents):
        (tmp_path / f"{number}.csv").write_bytes(content)
    settings({"spark.sql.files.maxPartitionBytes": "3001"})
    actual = [row[1:] for row in rows(compute_file_checksums(spark, [str(tmp_path)]))]
    assert actual == [
        (len(content), compute_reference_checksum(content)) for content in contents
    ]
    assert actual[0] != actual[1]
