"""Track the current version of each table in a folder.

Data files are never modified or deleted. Each table version is written to its own subfolder and becomes visible
only when a release references it. A release is an atomically committed manifest of all tables, so readers see a
consistent snapshot even if the writer fails. It also records each table's file count and size in bytes, so a file
that goes missing later raises an error instead of silently dropping rows.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

from feedhouse.sources.commits import CommitLog
from feedhouse.sources.files import PathStats, StoragePath


class Release(NamedTuple):
    """A release manifest. `tables` maps names such as 'dish.csv' or 'reports/null_report.csv' to subfolders.

    `number` is 0 before the first release, and `issued` is the highest number assigned so far. `previous` is the log
    entry with the final state of the preceding release. `extents` holds each table's file count and size in bytes.
    """

    number: int
    issued: int
    previous: int | None
    tables: Mapping[str, str]
    extents: Mapping[str, list[int]] = {}


_EMPTY_RELEASE = Release(0, 0, None, {})
# Matches staging folder names: a warehouse run folder, or any name with a random suffix.
_STAGING_NAME_PATTERN = re.compile(r"run-[0-9]{6}|.+-[0-9a-f]{32}")


class ReleaseStore:
    """Stores a folder's releases under `_releases`. Paths are relative, so the folder can be copied."""

    def __init__(self, root: StoragePath):
        self.root = root
        self._log = CommitLog(root / "_releases")
        self._turn = threading.Lock()

    def current(self) -> Release:
        return self._at(self._log.last_number())

    def numbered(self, number: int) -> Release:
        """Return the given release with its latest reports, even if it was superseded or rolled back."""
        for entry_no in range(self._log.last_number(), 0, -1):
            if (release := self._at(entry_no)).number == number:
                return release
        raise FileNotFoundError(f"{self.root} has no release {number}.")

    def publish(
        self, tables: Mapping[str, StoragePath], based_on: Release | None = None
    ) -> Release:
        """Publish a release that adds or replaces `tables` and carries over the rest of the current release.

        Publishing only auxiliary tables (those in subfolders, such as reports) amends the current release instead.
        Republishing current tables is a no-op. If the tables were derived from the release `based_on`, it must
        still be current, to avoid mixing inconsistent table versions.
        """
        added = {name: path.relative_to(self.root) for name, path in tables.items()}
        added_stats = {name: list(path.extent()) for name, path in tables.items()}
        replaced = {_strip_extension(name) for name in added}

        def add_tables(current: Release, entry_no: int) -> Release:
            if added.items() <= current.tables.items():
                return current
            if based_on is not None and based_on.number != current.number:
                raise ValueError(
                    f"{self.root} went from release {based_on.number} to {current.number} meanwhile."
                )
            retained = {
                name: path
                for name, path in current.tables.items()
                if _strip_extension(name) not in replaced
            }
            table_stats = {
                name: stats
                for name, stats in current.extents.items()
                if name in retained
            } | added_stats
            if all("/" in name for name in added):
                return current._replace(tables=retained | added, extents=table_stats)
            number = current.issued + 1
            return Release(
                number,
                number,
                entry_no if current.number else None,
                retained | added,
                table_stats,
            )

        return self._change(add_tables)

    def roll_back(self) -> Release:
        """Restore the previous release under its original number. This is a metadata-only operation."""

        def restore_previous(current: Release, entry_no: int) -> Release:
            if current.previous is None:
                raise ValueError(f"{self.root} has no earlier release.")
            previous = self._at(current.previous)
            self.require_intact(previous, previous.tables)
            return previous._replace(issued=current.issued)

        return self._change(restore_previous)

    def require_intact(self, release: Release, names: Iterable[str]) -> None:
        """Raise if a table is missing or its file count or size differs from the manifest. No files are opened."""
        for name in names:
            path = self.root / release.tables[name]
            expected = release.extents.get(name)
            if not path.exists():
                raise FileNotFoundError(
                    f"Release {release.number} of {self.root} has lost {name}."
                )
            if expected and (actual := path.extent()) != PathStats(*expected):
                raise ValueError(
                    f"{name} of release {release.number} is damaged: {path} holds {actual.files} files of {actual.size} "
                    f"bytes, but {expected[0]} files of {expected[1]} bytes were published."
                )

    def all_folders(self) -> set[str]:
        """Return the subfolders referenced by any release."""
        return {
            path for entry in self._log.read_all() for path in entry["tables"].values()
        }

    def superseded_folders(self) -> list[str]:
        """Return subfolders used by neither the current nor the previous release, for a retention job to delete."""
        current = self.current()
        return sorted(
            self.all_folders()
            - {*current.tables.values(), *self._at(current.previous).tables.values()}
        )

    def unreleased_folders(self) -> list[str]:
        """Return unpublished staging folders, whose writer was killed, blocked from publishing or is still running.

        Only subfolders with published tables are searched, so another job's nested output is never listed.
        """
        referenced = self.all_folders()

        def find_unreleased(prefix: str) -> Iterator[str]:
            for name in (self.root / prefix).glob("[^_.]*"):
                if any(path.startswith(f"{prefix}{name}/") for path in referenced):
                    yield from find_unreleased(f"{prefix}{name}/")
                elif (
                    prefix + name not in referenced
                    and _STAGING_NAME_PATTERN.fullmatch(name)
                ):
                    yield prefix + name

        return list(find_unreleased(""))

    def _at(self, entry_no: int | None) -> Release:
        return Release(**self._log.read(entry_no)) if entry_no else _EMPTY_RELEASE

    def _change(self, update_fn: Callable[[Release, int], Release]) -> Release:
        """Apply `update_fn` to the current release and commit, retrying against the latest release on conflict."""
        with self._turn:
            while True:
                entry_no = self._log.last_number()
                current = self._at(entry_no)
                release = update_fn(current, entry_no)
                if release == current or self._log.commit(
                    entry_no + 1, release._asdict()
                ):
                    return release


def _strip_extension(name: str) -> str:
    return name.rpartition(".")[0]
