"""Atomic, versioned writes on plain directories.

Each write goes to a new numbered directory and becomes visible only once it has a commit marker.
A job that fails partway therefore leaves earlier versions readable, and readers keep the snapshot
they started with. Nothing is overwritten or deleted. Assumes a single writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import SparkSession

from reviewtide.sources import files

WriteMode = Literal["replace", "append", "upsert"]

COMMIT_MARKER = "_COMMITTED"
DEFAULT_FORMAT = "parquet"
VERSION_DIR_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>replace|append|upsert)(?:-(?P<format>\w+))?"
)


class Version(NamedTuple):
    """The write mode, directory and file format of a committed write."""

    kind: WriteMode
    folder: str
    file_format: str


@dataclass(frozen=True)
class VersionLog:
    """The log of numbered versions under ``path``."""

    spark: SparkSession
    path: str

    @contextmanager
    def write(self, mode: WriteMode = "replace") -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        folder = self.next_folder(mode)
        yield folder
        self.commit(folder)

    def next_folder(self, mode: WriteMode, file_format: str = DEFAULT_FORMAT) -> str:
        """Return the next unused version path, suffixed with the format unless it is the default."""
        version_no = 1 + max(
            (int(match["number"]) for match in self._names()), default=0
        )
        suffix = "" if file_format == DEFAULT_FORMAT else f"-{file_format}"
        return f"{self.path}/{version_no:08d}-{mode}{suffix}"

    def commit(self, folder: str) -> None:
        """Write the commit marker, making the version visible to readers."""
        files.touch(self.spark, f"{folder}/{COMMIT_MARKER}")

    def current(self) -> list[Version]:
        """Return the committed versions from the latest replace onward, oldest first."""
        newest_first = []
        for match in reversed(self._names()):
            folder = f"{self.path}/{match.string}"
            if files.exists(self.spark, f"{folder}/{COMMIT_MARKER}"):
                newest_first.append(
                    Version(match["kind"], folder, match["format"] or DEFAULT_FORMAT)
                )
                if match["kind"] == "replace":
                    break
        return newest_first[::-1]

    def latest(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        active_versions = self.current()
        return active_versions[-1].folder if active_versions else None

    def superseded(self) -> list[str]:
        """Return replaced and abandoned version directories, which a retention policy may delete."""
        active_folders = [version.folder for version in self.current()]
        all_folders = [f"{self.path}/{match.string}" for match in self._names()]
        latest_folder = max(active_folders, default="")
        return [
            folder
            for folder in all_folders
            if folder < latest_folder and folder not in active_folders
        ]

    def _names(self) -> list[re.Match]:
        matches = map(
            VERSION_DIR_PATTERN.fullmatch, files.list_directory(self.spark, self.path)
        )
        return [match for match in matches if match]
