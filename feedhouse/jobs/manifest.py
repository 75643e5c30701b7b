"""Export manifests, which define the database load order and are used to verify the integrity of a copy.

A manifest is a single plain CSV file in the export root, named after its release. It has one row per data file, so it
is no larger than the file listings Spark already holds for its tables. The data files are read on the executors.
"""

from __future__ import annotations

import csv
import io
from collections import Counter
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.concurrency import run_concurrently
from feedhouse.operators.joins import union_all
from feedhouse.sources.checksums import compute_file_checksums
from feedhouse.sources.files import ManagedFolder, StoragePath
from feedhouse.sources.folders import CsvFolder
from feedhouse.sources.literal import create_literal_table

# Ordered from most to least severe.
FAULT_TYPES = MISSING, CHANGED, UNLISTED = (
    "missing_file",
    "changed_file",
    "unlisted_file",
)

_TABLES = list(schemas.EXPORT_TABLES.values())
_PARENT_TABLES = {
    exported.name: sorted(
        schemas.EXPORT_TABLES[key.parent].name
        for key in schemas.FOREIGN_KEYS
        if key.child == table
    )
    for table, exported in schemas.EXPORT_TABLES.items()
}


class ManifestEntry(NamedTuple):
    """A data file with one header and complete records. Files with the same `load_step` can be loaded in parallel."""

    load_step: int
    table_name: str
    path: str
    records: int
    bytes: int
    checksum: str


class ManifestFault(NamedTuple):
    """A file that does not match the manifest. `table_name` is None if the file is outside every table folder."""

    status: str
    table_name: str | None
    path: str


def write_manifest(export: CsvFolder) -> StoragePath:
    """Write the manifest for the export's current release, parent tables first, and return its path.

    Incomplete exports are rejected, and data files are never modified. Releases are immutable, so an existing
    manifest is not overwritten; regenerating it could record the checksums of files that have since been corrupted.
    """
    export = export.released()
    path = _manifest_path(export)
    if not path.exists():
        export.require(*_TABLES)
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(
            [ManifestEntry._fields, *_build_manifest_entries(export)]
        )
        staging = ManagedFolder(export.root, "_manifest")
        (staging / path.name).write_bytes(buffer.getvalue().encode())
        staging.hand_over(path.name, path)
        staging.remove()
    return path


def read_manifest(export: CsvFolder) -> list[ManifestEntry]:
    """Return the current release's entries in load order. Raise FileNotFoundError if it has no manifest."""
    path = _manifest_path(export.released())
    if not path.exists():
        raise FileNotFoundError(f"{export.root} lacks its manifest {path.name}.")
    _, *records = csv.reader(io.StringIO(path.read_bytes().decode()))
    return [
        ManifestEntry(int(step), name, file, int(rows), int(size), checksum)
        for step, name, file, rows, size, checksum in records
    ]


def verify_delivery(delivery: CsvFolder) -> list[ManifestFault]:
    """Check a copy of an export against its own manifest and return all missing, changed and unlisted data files.

    Files from the export's other releases are not part of the delivery and are ignored.
    """
    delivery = delivery.released()
    expected = {entry.path: entry for entry in read_manifest(delivery)}
    table_by_folder = {
        _parent_folder(entry.path): entry.table_name for entry in expected.values()
    }
    other_release_folders = delivery.releases.all_folders() - set(table_by_folder)
    actual_paths = {
        file.relative_to(delivery.root) for file in delivery.root.data_files()
    }
    actual_paths = {
        path
        for path in actual_paths
        if _parent_folder(path) not in other_release_folders
    }
    actual_paths -= set(delivery.root.glob("manifest-*.csv"))

    file_stats = _get_sizes_and_checksums(
        delivery,
        sorted({_parent_folder(path) for path in actual_paths & set(expected)}),
    )
    faults = [
        ManifestFault(UNLISTED, table_by_folder.get(_parent_folder(path)), path)
        for path in actual_paths - set(expected)
    ]
    for path, entry in expected.items():
        if file_stats.get(path) != (entry.bytes, entry.checksum):
            faults.append(
                ManifestFault(
                    CHANGED if path in actual_paths else MISSING, entry.table_name, path
                )
            )
    return sorted(
        faults, key=lambda fault: (FAULT_TYPES.index(fault.status), fault.path)
    )


def delivery_summary(delivery: CsvFolder, faults: list[ManifestFault]) -> DataFrame:
    """Return each table's `parents`, `load_step`, manifest file and row counts, and most severe fault or 'ok'."""
    file_counts, row_counts = Counter(), Counter()
    for entry in read_manifest(delivery):
        file_counts[entry.table_name] += 1
        row_counts[entry.table_name] += entry.records

    def summarize_table(name: str) -> tuple:
        status = min(
            (fault.status for fault in faults if fault.table_name == name),
            key=FAULT_TYPES.index,
            default="ok",
        )
        return (
            name,
            _PARENT_TABLES[name],
            load_step(name),
            file_counts[name],
            row_counts[name],
            status,
        )

    schema = "table_name string, parents array<string>, load_step int, files bigint, row_count bigint, status string"
    return create_literal_table(
        delivery.spark,
        schema,
        map(summarize_table, sorted(_PARENT_TABLES, key=load_step)),
    )


@cache
def load_step(table_name: str) -> int:
    """Return 1 for an exported table without parents, otherwise its parents' highest load step plus one."""
    return 1 + max(map(load_step, _PARENT_TABLES[table_name]), default=0)


def _manifest_path(export: CsvFolder) -> StoragePath:
    return export.root / f"manifest-{export.release.number:06d}.csv"


def _parent_folder(path: str) -> str:
    return path.rpartition("/")[0]


def _build_manifest_entries(export: CsvFolder) -> list[ManifestEntry]:
    table_by_folder = {
        export.path(table).relative_to(export.root): table.name for table in _TABLES
    }
    source_files = union_all(
        df.select(F.col("_metadata.file_path"))
        for df in export.read_all(_TABLES).values()
    )
    counts_per_file, file_stats = run_concurrently(
        export.spark,
        source_files.groupBy("file_path").count().collect,
        lambda: _get_sizes_and_checksums(export, list(table_by_folder)),
    )
    row_counts = {export.root.way_to(file): count for file, count in counts_per_file}
    table_by_path = {path: table_by_folder[_parent_folder(path)] for path in file_stats}
    return sorted(
        ManifestEntry(
            load_step(name), name, path, row_counts.get(path, 0), *file_stats[path]
        )
        for path, name in table_by_path.items()
    )


def _get_sizes_and_checksums(
    export: CsvFolder, folders: list[str]
) -> dict[str, tuple[int, str]]:
    """Return the size and checksum of each file in the given subfolders, keyed by relative path."""
    paths = [str(export.root / folder) for folder in folders]
    file_stats = compute_file_checksums(export.spark, paths).collect() if paths else []
    return {
        export.root.way_to(file): (size, checksum)
        for file, size, checksum in file_stats
    }
