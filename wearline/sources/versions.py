"""Atomic, versioned commits for tables, models and reports.

Every write goes to a new subdirectory and is committed only once a numbered manifest under
``_versions`` references it. An interrupted job leaves the previous version intact, and no files are
ever overwritten.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wearline.sources.files import Folder


@dataclass(frozen=True)
class Version:
    """A committed write: its version number, data directory and writer-supplied manifest."""

    number: int
    folder: str
    manifest: dict


class VersionLog:
    """The commit log of numbered versions under a path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = str(path).rstrip("/")
        self._manifests = Folder(spark, f"{self._path}/_versions")

    def has(self, number: int) -> bool:
        """Return whether version ``number`` has been committed."""
        return self._manifests.has(f"{number}.json")

    def get(self, number: int) -> Version:
        """Return the committed version ``number``."""
        entry = json.loads(self._manifests.read_text(f"{number}.json"))
        return Version(number, f"{self._path}/{entry['folder']}", entry["manifest"])

    def latest(self, before: int | None = None) -> Version | None:
        """Return the latest committed version (earlier than ``before``, if given), or ``None``."""
        number = self._latest_number(before)
        return None if number < 0 else self.get(number)

    def current(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        if (version := self.latest()) is None:
            raise FileNotFoundError(f"Nothing has been saved to {self._path}")
        return version

    def publish(self, write: Callable[[str], dict], number: int | None = None) -> None:
        """Call ``write`` with a new directory path, then commit the manifest it returns.

        Publishing an existing version ``number`` is a no-op, which makes batch replays idempotent.
        """
        if number is None:
            number = self._latest_number() + 1
        if not self.has(number):
            dir_name = f"v{number}-{uuid.uuid4().hex[:8]}"
            entry = {"folder": dir_name, "manifest": write(f"{self._path}/{dir_name}")}
            self._manifests.write_text(f"{number}.json", json.dumps(entry))

    def _latest_number(self, before: int | None = None) -> int:
        if before is not None:
            return next(filter(self.has, reversed(range(before))), -1)
        file_names = self._manifests.glob("*.json")
        return max((int(name.removesuffix(".json")) for name in file_names), default=-1)
