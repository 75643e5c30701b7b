"""Read and write named tables in a folder.

An externally supplied table is the file or subfolder `<name>.parquet` or `<name>.csv`. Tables written by this module
are published atomically through `releases`, so a failed or killed write leaves the existing data unchanged.
"""

from __future__ import annotations

import copy
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from feedhouse import schemas
from feedhouse.concurrency import run_concurrently
from feedhouse.schemas import Table
from feedhouse.sources import csv
from feedhouse.sources.files import ManagedFolder, StoragePath
from feedhouse.sources.releases import Release, ReleaseStore
from feedhouse.sources.scratch import COMPACT_PARQUET_OPTIONS, create_scratch_folder


class TableSource(ABC):
    """Base class for sources that read tables using their declared schemas."""

    spark: SparkSession

    @abstractmethod
    def path(self, table: Table) -> StoragePath:
        """Return the file or folder containing the table's current data."""

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table with exactly its declared columns."""

    def intact_path(self, table: Table) -> StoragePath:
        """Return the `path` to read from, raising if a published table fails its integrity check."""
        return self.path(table)

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Read the tables concurrently, since reading raw CSV splits its records eagerly."""
        tables = list(tables)
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *(partial(self.read, table) for table in tables)
                ),
            )
        )

    def require(self, *tables: Table) -> None:
        """Fail fast if any table is missing, corrupt or partially written."""
        if missing := [table.name for table in tables if not self.has(table)]:
            raise FileNotFoundError(f"{self} lacks the tables {', '.join(missing)}.")
        if incomplete := [
            table.name
            for table in tables
            if not _is_write_complete(self.intact_path(table))
        ]:
            raise ValueError(
                f"{self} holds half-written tables: {', '.join(incomplete)}."
            )


class TableFolder(TableSource):
    """Reads and writes the tables of one format in a folder, ignoring other files."""

    suffix: str

    def __init__(self, spark: SparkSession, root: str | StoragePath):
        self.spark = spark
        self.root = StoragePath(spark, str(root))
        self.releases = ReleaseStore(self.root)
        self._prefix = ""
        self._pinned: Release | None = None

    def __str__(self) -> str:
        return f"{self.root} ({self.suffix})"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create a temporary folder on shared storage that is removed when the application exits."""
        return cls(spark, create_scratch_folder(spark))

    def subfolder(self, name: str) -> Self:
        """Return a subfolder whose tables, such as reports, are published and rolled back with this folder's."""
        child = copy.copy(self)
        child.root, child._prefix = self.root / name, f"{self._prefix}{name}/"
        return child

    # Reading

    @property
    def release(self) -> Release:
        return self._pinned or self.releases.current()

    def released(self, number: int | None = None) -> Self:
        """Return a snapshot with only the tables of the given (or current) release, unaffected by later releases."""
        pinned = copy.copy(self)
        pinned._pinned = (
            self.release if number is None else self.releases.numbered(number)
        )
        if not pinned._pinned.number:
            raise FileNotFoundError(f"{self.root} holds no finished release.")
        return pinned

    def path(self, table: Table) -> StoragePath:
        if relative_path := self.release.tables.get(self._entry(table)):
            return self.releases.root / relative_path
        if self._pinned:
            raise FileNotFoundError(
                f"Release {self._pinned.number} of {self} lacks the table {table.name}."
            )
        return self.root / f"{table.name}.{self.suffix}"

    def intact_path(self, table: Table) -> StoragePath:
        release, name = self.release, self._entry(table)
        if name not in release.tables:
            return self.path(table)
        self.releases.require_intact(release, [name])
        return self.releases.root / release.tables[name]

    def has(self, table: Table) -> bool:
        return (
            not self._pinned or self._entry(table) in self._pinned.tables
        ) and self.path(table).exists()

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Read the tables, using a single release snapshot if all of them are published."""
        tables, release = list(tables), self.release
        all_released = release.number and all(
            self._entry(table) in release.tables for table in tables
        )
        return TableSource.read_all(self.released() if all_released else self, tables)

    # Writing

    def require_apart_from(self, *inputs: TableFolder) -> None:
        """Raise if this output folder is also one of the job's read-only inputs."""
        if any(self.root.is_same(folder.root) for folder in inputs):
            raise ValueError(
                f"{self.root} is an input of this job; name another output folder."
            )

    def save(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table. This is safe even if `df` is derived from it."""
        self.save_all({table: df})

    def save_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Stage the tables concurrently, then publish them atomically."""
        staging_folders = {
            table: ManagedFolder(self.root, f"{table.name}.{self.suffix}")
            for table in tables
        }

        def stage_table(table: Table) -> None:
            self._save(
                tables[table].selectExpr(*table.casts), str(staging_folders[table])
            )

        with _cleanup_on_failure(*staging_folders.values()):
            run_concurrently(
                self.spark, *(partial(stage_table, table) for table in tables)
            )
        self._publish(
            {self._entry(table): folder for table, folder in staging_folders.items()}
        )

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Save the table and return the stored version."""
        self.save(table, df)
        return self.read(table)

    def write_all(self, tables: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        self.save_all(tables)
        return self.read_all(tables)

    @contextmanager
    def next_release(self) -> Iterator[Self]:
        """Yield an empty staging folder for a multi-step job and publish its tables if the block succeeds.

        On a snapshot from `released`, publishing fails if another release has been published in the meantime.
        """
        folder = ManagedFolder(self.root, "release")
        staging = type(self)(self.spark, folder)
        with _cleanup_on_failure(folder):
            yield staging
        if staging.release.tables:
            self.publish(staging)
        else:
            folder.remove()

    def publish(self, staging: TableFolder, replacing: Release | None = None) -> None:
        """Atomically publish all tables of a staging folder nested in this one, without copying or moving files.

        Raises if a staged table fails its integrity check, or if `replacing` is not the current release.
        """
        staged = staging.release
        staging.releases.require_intact(staged, staged.tables)
        self._publish(
            {
                self._prefix + name: staging.root / path
                for name, path in staged.tables.items()
            },
            replacing,
        )

    def _publish(
        self, tables: Mapping[str, StoragePath], replacing: Release | None = None
    ) -> None:
        release = self.releases.publish(tables, based_on=replacing or self._pinned)
        if self._pinned:
            self._pinned = release

    def _entry(self, table: Table) -> str:
        return f"{self._prefix}{table.name}.{self.suffix}"

    @abstractmethod
    def _save(self, df: DataFrame, path: str) -> None:
        """Write `df` to the empty folder at `path`."""


class ParquetFolder(TableFolder):
    """Parquet tables for exchanging data between jobs: typed, splittable and columnar."""

    suffix = "parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(str(self.intact_path(table)))

    def require(self, *tables: Table) -> None:
        super().require(*tables)
        run_concurrently(
            self.spark,
            *(
                partial(_require_parquet_columns, self.path(table), table)
                for table in tables
            ),
        )

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, mode="append", compression="zstd")


class IntermediateFolder(ParquetFolder):
    """Intermediate tables between stages. No external tool reads them, so newer Parquet encodings are safe."""

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path, mode="append")


class CsvFolder(TableFolder):
    """CSV tables for publishing. Values round-trip losslessly, and only published tables can be read."""

    suffix = "csv"

    def read(self, table: Table) -> DataFrame:
        if self._entry(table) not in self.release.tables:
            raise FileNotFoundError(
                f"{self.root} holds no finished release of the table {table.name}."
            )
        return csv.read_own_csv(self.spark, str(self.intact_path(table)), table)

    def _save(self, df: DataFrame, path: str) -> None:
        csv.write_csv(df, path)


class DeliveredCsvFolder(CsvFolder):
    """Raw CSV feeds from crawlers, with arbitrary column order and null markers such as 'NA'."""

    def read(self, table: Table) -> DataFrame:
        return _read_raw_csv(self.intact_path(table), table)


class PlainCsvFolder(DeliveredCsvFolder):
    """CSV feeds for external tools. `row_no` is omitted and implied by file and record order."""

    def _save(self, df: DataFrame, path: str) -> None:
        csv.write_csv(df.orderBy("row_no").drop("row_no"), path)


class NamedInputs(TableSource):
    """Input tables with explicit paths. Tables without one are looked up in `fallback`.

    A path can be a file or folder with any name. Its format (Parquet or raw CSV) is detected from the content.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str | StoragePath],
        fallback: TableSource | None = None,
    ):
        if unknown_tables := sorted(
            set(paths) - {table.name for table in schemas.INPUT_TABLES}
        ):
            raise ValueError(
                f"There are no input tables named {', '.join(unknown_tables)}."
            )
        self.spark = spark
        self._paths = {
            name: StoragePath(spark, str(path)) for name, path in paths.items()
        }
        self._others = fallback
        # Fail early so that a mistyped path is not treated as an omitted optional input.
        if missing_paths := [
            str(path) for path in self._paths.values() if not path.exists()
        ]:
            raise FileNotFoundError(f"There is nothing at {', '.join(missing_paths)}.")

    def __str__(self) -> str:
        return "The list of inputs" + (
            f", with {self._others}," if self._others else ""
        )

    def path(self, table: Table) -> StoragePath:
        if table.name in self._paths:
            return self._paths[table.name]
        if not self._others:
            raise FileNotFoundError(f"{self} lacks the table {table.name}.")
        return self._others.path(table)

    def intact_path(self, table: Table) -> StoragePath:
        return (
            self._others.intact_path(table)
            if self._others and table.name not in self._paths
            else self.path(table)
        )

    def has(self, table: Table) -> bool:
        return table.name in self._paths or bool(
            self._others and self._others.has(table)
        )

    def read(self, table: Table) -> DataFrame:
        path = self.intact_path(table)
        first_file = next(path.data_files(), None)
        if first_file is None or first_file.read_bytes(4) != b"PAR1":
            return _read_raw_csv(path, table)
        _require_parquet_columns(path, table)
        return self.spark.read.schema(table.ddl).parquet(str(path))


def open_folder(
    spark: SparkSession, root: str, csv_folder_cls: type[CsvFolder] = CsvFolder
) -> TableFolder:
    """Open a folder as Parquet if it has Parquet tables, otherwise as CSV. Published tables take precedence."""
    parquet = ParquetFolder(spark, root)
    names = [
        name for name in parquet.release.tables if "/" not in name
    ] or parquet.root.glob("*.parquet")
    return (
        parquet
        if any(name.endswith(".parquet") for name in names)
        else csv_folder_cls(spark, root)
    )


def _read_raw_csv(path: StoragePath, table: Table) -> DataFrame:
    # Only the category export is known to use other encodings.
    latin1_fallback = table.name == schemas.PRIMARY_CATEGORIES.name
    return csv.read_delivered_csv(
        path.spark, str(path), table, latin1_fallback=latin1_fallback
    )


def _require_parquet_columns(path: StoragePath, table: Table) -> None:
    # With an explicit schema, Spark would silently fill a missing column with nulls.
    table.require_columns(path.spark.read.parquet(str(path)).columns, str(path))


def _is_write_complete(path: StoragePath) -> bool:
    """Return whether a write finished. A killed Spark job leaves `_temporary`; a failed one leaves no data files."""
    return (
        not (path / "_temporary").exists() and next(path.data_files(), None) is not None
    )


@contextmanager
def _cleanup_on_failure(*folders: ManagedFolder) -> Iterator[None]:
    try:
        yield
    except Exception:
        for folder in folders:
            folder.remove()
        raise
