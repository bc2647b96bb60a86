"""Versioned outputs that are safe against crashes and concurrent writers.

Each write goes to a hidden staging directory and is committed by a single rename to ``version=<number>``. If writers
race for a version, only one succeeds. Nothing is modified or deleted in place, so readers never see a partial write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shopshed.sources import folders

VERSION_PREFIX = "version="


@dataclass(frozen=True)
class VersionedPath:
    """The committed versions under ``path``, numbered from 1."""

    spark: SparkSession
    path: str

    def latest(self) -> int:
        """Return the latest version number, or 0 if there are no versions."""
        names = folders.children(self.spark, self.path)
        return max(
            (
                int(name.removeprefix(VERSION_PREFIX))
                for name in names
                if name.startswith(VERSION_PREFIX)
            ),
            default=0,
        )

    def folder(self, version: int) -> str:
        """Return the directory of the given version."""
        return f"{self.path}/{VERSION_PREFIX}{version}"

    def current(self) -> str:
        """Return the directory of the latest version."""
        return self.folder(self.latest())

    def add(
        self, write_fn: Callable[[str], None], version: int | None = None
    ) -> str | None:
        """Commit a new version written by ``write_fn``. Return its directory, or None if ``version`` already exists."""
        staging_dir = f"{self.path}/_draft-{uuid.uuid4().hex}"
        write_fn(staging_dir)
        while not folders.move_unless_taken(
            self.spark,
            staging_dir,
            version_dir := self.folder(version or self.latest() + 1),
        ):
            if version:
                return None
        return version_dir
