"""Tests for the storage size of intermediate job output. The text data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from feedhouse.operators.numbering import number_rows
from feedhouse.sources.folders import ParquetFolder
from feedhouse.sources.scratch import materialize
from tests.compare import rows
from tests.test_sources import NOTES


def measure_parquet_bytes(folder) -> int:
    return sum(file.stat().st_size for file in Path(folder).rglob("part-*.parquet"))


def test_saved_tables_compress_better_than_with_default_codec(spark, tmp_path):
    notes_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS row_no", "concat('ngon ', hash(id)) AS note"
    )
    notes_df.write.parquet(str(tmp_path / "default"))
    assert rows(
        ParquetFolder(spark, tmp_path / "saved").write(NOTES, notes_df)
    ) == rows(notes_df)
    assert measure_parquet_bytes(tmp_path / "saved") < 0.7 * measure_parquet_bytes(
        tmp_path / "default"
    )


def test_number_rows_stores_less_than_one_byte_per_row(spark):
    numbered_df = number_rows(spark.range(100_000), ["id"], "number")
    assert numbered_df.where("number = id + 1").count() == 100_000
    assert (
        sum(Path(urlparse(uri).path).stat().st_size for uri in numbered_df.inputFiles())
        < 100_000
    )
