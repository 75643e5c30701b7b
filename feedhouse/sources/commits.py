"""Commit log for publishing completed work atomically."""

from __future__ import annotations

import json

from feedhouse.sources.files import ManagedFolder, StoragePath

_ENTRY_FILE_NAME = "entry.json"


class CommitLog:
    """An append-only log of small, immutable JSON entries, each committed atomically under a unique version from 1.

    Commits rely on folder renames, which are atomic on HDFS and local disks. On an object store without atomic
    renames, partial entries are still never visible, but only one writer may run at a time.
    """

    def __init__(self, folder: StoragePath):
        self.folder = folder
        self._seen = 0
        self._entries: dict[int, dict] = {}

    def last_number(self) -> int:
        """Return the latest version, or 0 if empty. Versions are contiguous, so list once, then probe for the next."""
        version = self._seen or len(self.folder.glob(f"[0-9]*/{_ENTRY_FILE_NAME}"))
        while version and (self._path(version + 1) / _ENTRY_FILE_NAME).exists():
            version += 1
        self._seen = version
        return version

    def read(self, version: int) -> dict:
        if version not in self._entries:
            self._entries[version] = json.loads(
                (self._path(version) / _ENTRY_FILE_NAME).read_bytes()
            )
        return self._entries[version]

    def read_all(self) -> list[dict]:
        return [self.read(version) for version in range(1, self.last_number() + 1)]

    def commit(self, version: int, entry: dict) -> bool:
        """Append `entry` after `version` - 1. Return False and change nothing if another writer committed first."""
        staging_folder = ManagedFolder(self.folder, "_draft")
        (staging_folder / _ENTRY_FILE_NAME).write_bytes(
            json.dumps(entry, indent=1, sort_keys=True).encode()
        )
        if staging_folder.rename(self._path(version)):
            return True
        if not (self._path(version) / _ENTRY_FILE_NAME).exists():
            raise OSError(
                f"{self._path(version)} cannot be created, and holds no entry either."
            )
        return False

    def _path(self, version: int) -> StoragePath:
        return self.folder / f"{version:09d}"
