"""Distributed checksums for text files of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.sources.records import BLOCK, read_lines

# Bypass Hadoop's checksum verification on local disks, which would prevent reading a corrupted file.
_RAW_FILESYSTEM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def compute_file_checksums(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the size in `bytes` and the `checksum` of each non-empty `file` at the given paths.

    The checksum is the sum of each line's CRC-32 multiplied by its 1-based line number. Unlike a whole-file digest,
    it can be aggregated from blocks read by different tasks, shuffling only one row per block. It detects accidental
    corruption such as changed bytes or swapped lines, but not deliberate tampering.
    """
    crc = F.crc32(F.col("line").cast("binary")).cast("decimal(10, 0)")
    block_stats = (
        read_lines(spark, paths, **_RAW_FILESYSTEM_OPTIONS)
        .groupBy(*BLOCK, F.col("file_size").alias("bytes"))
        .agg(
            F.count("*").alias("lines"),
            F.min("serial").alias("first"),
            F.sum(crc).alias("plain"),
            F.sum(crc * F.col("serial")).alias("weighted"),
        )
    )
    first_line_no = (
        F.sum("lines").over(Window.partitionBy("file").orderBy("block"))
        - F.col("lines")
        + 1
    )
    partial_checksums = block_stats.withColumn(
        "share", F.col("weighted") + F.col("plain") * (first_line_no - F.col("first"))
    )
    return partial_checksums.groupBy("file", "bytes").agg(
        F.sum("share").cast("string").alias("checksum")
    )
