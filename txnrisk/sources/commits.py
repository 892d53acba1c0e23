"""A commit log of versioned directories for atomic writes.

Each write goes to a new directory and is committed by adding a marker file. Readers ignore uncommitted
directories, so an interrupted write is never visible. Nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from txnrisk.sources import files

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_FOLDER_PATTERN = re.compile(r"(?P<version>\d{10})-(?P<kind>\w+)-\w+")


class Commit(NamedTuple):
    version: int
    kind: str
    folder: str


@dataclass(frozen=True)
class CommitLog:
    """Log of the committed writes under a path. Assumes a single writer at a time."""

    spark: SparkSession
    path: str

    def newest_first(
        self, before: int | None = None, kind: str | None = None
    ) -> Iterator[Commit]:
        """Yield commits in descending (version, kind) order, lazily checking markers of matching directories only."""
        for match in filter(
            None,
            map(
                _COMMIT_FOLDER_PATTERN.fullmatch,
                reversed(files.list_folder(self.spark, self.path)),
            ),
        ):
            commit = Commit(
                int(match["version"]), match["kind"], f"{self.path}/{match[0]}"
            )
            matches_filters = kind in (None, commit.kind) and (
                before is None or commit.version < before
            )
            if matches_filters and files.exists(
                self.spark, f"{commit.folder}/{_COMMIT_MARKER}"
            ):
                yield commit

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next((commit.version for commit in self.newest_first()), -1)

    @contextmanager
    def write(self, version: int, kind: str) -> Iterator[str]:
        """Yield a new directory path to write to, and commit it unless the block raises."""
        folder = f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield folder
        files.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def append(self, kind: str) -> int:
        """Append an empty commit of the given kind and return its version."""
        version = self.version() + 1
        with self.write(version, kind):
            return version
