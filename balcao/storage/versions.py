"""The version log: numbered manifests that track a table's data files."""

import json
from dataclasses import asdict, dataclass, field
from typing import Any

from balcao.storage.files import Folder


@dataclass(frozen=True)
class Version:
    """A committed table version, where ``partitions`` maps each partition to its directory.

    ``rows_number`` is the latest version up to this one that changed data files; later ones only changed ``notes``.
    """

    number: int
    rows_number: int
    comment: str
    partitions: dict[str, str]
    notes: dict[str, Any] = field(default_factory=dict)


class Records:
    """An append-only log of small, immutable JSON files in one directory, numbered from 1."""

    def __init__(self, root: Folder, folder: str) -> None:
        self._files = root
        self._folder = folder

    def last_number(self) -> int:
        """Return the latest record number, or 0 if there is none. Uses binary search to avoid listing the directory."""
        low, high = 0, 1
        while self._files.has(self._name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._files.has(self._name(mid)) else (low, mid)
        return low

    def read(self, record_number: int) -> dict[str, Any]:
        """Return a record's content, or an empty dict for record 0."""
        return (
            json.loads(self._files.read_text(self._name(record_number)))
            if record_number
            else {}
        )

    def write(self, record_number: int, content: dict[str, Any]) -> None:
        """Write a new record. Raise ``FileExistsError`` if another writer has already used ``record_number``."""
        self._files.create_text(
            self._name(record_number), json.dumps(content, indent=1)
        )

    def _name(self, record_number: int) -> str:
        return f"{self._folder}/{record_number:010d}.json"


class VersionLog(Records):
    """The version history of one table."""

    def __init__(self, root: Folder, table_name: str) -> None:
        super().__init__(root, f"{table_name}/_versions")

    def get(self, version_number: int) -> Version | None:
        """Return the given version, or None for version 0."""
        return Version(**self.read(version_number)) if version_number else None

    def add(self, version: Version) -> None:
        """Append a version to the log."""
        self.write(version.number, asdict(version))

    def unused_folders(self, keep: int) -> list[str]:
        """List data directories used only by versions older than the latest ``keep`` versions."""
        folder_sets = [
            set(self.get(number).partitions.values())
            for number in range(self.last_number(), 0, -1)
        ]
        return sorted(
            set().union(*folder_sets) - set().union(*folder_sets[: max(keep, 1)])
        )
