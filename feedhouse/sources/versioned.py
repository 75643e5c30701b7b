"""Versioned Parquet tables that support upserts and stay readable after an interrupted write."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedhouse.schemas import Table
from feedhouse.sources.files import StoragePath
from feedhouse.sources.literal import create_empty_table


class _Segment(NamedTuple):
    """A folder containing the merged rows of versions `first` through `last`."""

    first: int
    last: int


class VersionedTable:
    """A merge-on-read table stored as segments, each covering one or more consecutive versions.

    `merge` reduces rows to one per key and must be associative and commutative. An upsert normally writes only its
    own rows, which are merged with the rest at read time. When the combined size of newer segments exceeds that of
    an older one, the next upsert compacts them all. This keeps the segment count low, and each row is rewritten
    only about once each time the table doubles in size.

    A segment is visible only once Spark writes its `_SUCCESS` marker, and is never modified or deleted afterwards.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | StoragePath,
        table: Table,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.table = table
        self.root = StoragePath(spark, str(folder)) / table.name
        self._merge = merge

    def next_version(self) -> int:
        segments = self._parts()
        return segments[-1].last + 1 if segments else 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (the latest by default). The result is empty before the first write."""
        segments = self._live_parts(version)
        return (
            self._merged(self._scan(segments))
            if len(segments) > 1
            else self._scan(segments)
        )

    def unmerged(self, version: int | None = None) -> DataFrame:
        """Read the stored rows without merging, so callers can filter them before the merge shuffle."""
        return self._scan(self._live_parts(version))

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Merge `df` into the table. Existing versions are not rewritten, so replaying a batch is idempotent."""
        version = self.next_version() if version is None else version
        segments_to_compact = self._outweighed(self._live_parts(version - 1))
        if segments_to_compact:
            df = self._scan(segments_to_compact).unionByName(
                df.select(*self.table.columns)
            )
        self._commit(
            _Segment(
                segments_to_compact[0].first if segments_to_compact else version,
                version,
            ),
            df,
        )

    def replace(self, df: DataFrame, version: int) -> None:
        self._commit(_Segment(0, version), df)

    def superseded_folders(self) -> list[str]:
        """Return folders used by neither the latest nor the previous version, for a retention job to delete."""
        retained = {*self._live_parts(None), *self._live_parts(self.next_version() - 2)}
        return [
            str(self._path(segment))
            for segment in self._parts()
            if segment not in retained
        ]

    def _commit(self, segment: _Segment, df: DataFrame) -> None:
        if segment.last >= self.next_version():
            writer = self._merged(df).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(str(self._path(segment)), mode="overwrite")

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df.select(*self.table.columns)).selectExpr(*self.table.casts)

    def _path(self, segment: _Segment) -> StoragePath:
        return self.root / f"versions-{segment.first:09d}-{segment.last:09d}"

    def _parts(self) -> list[_Segment]:
        names = (
            marker.split("/")[0].split("-")
            for marker in self.root.glob("versions-*-*/_SUCCESS")
        )
        return sorted(
            (_Segment(int(first), int(last)) for _, first, last in names),
            key=lambda segment: segment.last,
        )

    def _live_parts(self, version: int | None) -> list[_Segment]:
        """Return the segments that make up a version, oldest first."""
        live: list[_Segment] = []
        for segment in reversed(self._parts()):
            if (version is None or segment.last <= version) and (
                not live or segment.last < live[0].first
            ):
                live.insert(0, segment)
        return live

    def _outweighed(self, segments: list[_Segment]) -> list[_Segment]:
        """Select segments to compact: the oldest that is smaller than all newer ones combined, and all newer ones."""
        sizes = [self._path(segment).extent().size for segment in segments]
        return next(
            (
                segments[index:]
                for index, size in enumerate(sizes)
                if size < sum(sizes[index + 1 :])
            ),
            [],
        )

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return create_empty_table(self.spark, self.table)
        return self.spark.read.schema(self.table.ddl).parquet(
            *(str(self._path(segment)) for segment in segments)
        )
