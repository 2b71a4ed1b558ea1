"""Atomic table commits on a plain file system.

Each write goes to a new version directory and becomes visible only once its commit marker exists.
The marker maps each partition to a version, so unchanged partitions stay in place. An interrupted
write leaves an uncommitted directory that readers ignore. Nothing is overwritten or deleted, so
in-flight reads are unaffected. Only one writer per table is supported at a time.
"""

import json
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from macroseries.warehouse.filesystem import FileSystem

_COMMIT_MARKER = "_COMMITTED"
_VERSION_DIR_PATTERN = re.compile(r"version=([0-9]{10})")


class Commit(NamedTuple):
    """A commit manifest: the partition-to-version mapping and the writer's metadata."""

    partitions: Mapping[str, str]
    notes: Mapping[str, int]


class VersionedDirectory:
    """Manages the versions of a table with ``partition_depth`` levels of partition directories."""

    def __init__(self, spark: SparkSession, path: str, partition_depth: int) -> None:
        self.path = path
        self._depth = partition_depth
        self._files = FileSystem(spark, path)

    def current(self) -> Commit | None:
        """Return the latest commit, or ``None`` if there are no commits."""
        for version in filter(self._is_committed, reversed(self._names())):
            return Commit(
                **json.loads(
                    self._files.read_text(f"{self.path}/{version}/{_COMMIT_MARKER}")
                )
            )
        return None

    def unused_name(self) -> str:
        """Return the directory name for the next version."""
        versions = self._names()
        return f"version={int(_VERSION_DIR_PATTERN.fullmatch(versions[-1])[1]) + 1 if versions else 1:010d}"

    def commit(
        self, version: str, retained: Mapping[str, str], notes: Mapping[str, int]
    ) -> None:
        """Commit a snapshot of the partitions written to ``version`` plus the ``retained`` ones."""
        written = dict.fromkeys(self.partitions_in(version), version)
        if conflicts := written.keys() & retained.keys():
            raise ValueError(
                f"Rows were written to partitions that were to be kept: {conflicts}."
            )
        manifest = json.dumps(
            Commit({**retained, **written}, notes)._asdict(), indent=1, sort_keys=True
        )
        self._files.commit(f"{self.path}/{version}/{_COMMIT_MARKER}", manifest)

    def partitions_in(self, version: str) -> list[str]:
        """The partitions written to a version, each like ``/source=PSA/year=2024``."""
        partitions = [""]
        for _ in range(self._depth):
            partitions = [
                f"{parent}/{name}"
                for parent in partitions
                for name in self._files.names_in(f"{self.path}/{version}{parent}")
                if "=" in name
            ]
        return partitions

    def superseded(self) -> list[str]:
        """List older directories unused by the latest commit, which a retention policy may expire."""
        versions = self._names()
        latest = next(
            (name for name in reversed(versions) if self._is_committed(name)), ""
        )
        active_partitions = self.current().partitions if latest else {}
        return [
            f"{self.path}/{version}{partition}"
            for version in versions
            if version < latest
            for partition in self.partitions_in(version)
            if active_partitions.get(partition) != version
        ]

    def _is_committed(self, version: str) -> bool:
        return self._files.exists(f"{self.path}/{version}/{_COMMIT_MARKER}")

    def _names(self) -> list[str]:
        return [
            name
            for name in self._files.names_in(self.path)
            if _VERSION_DIR_PATTERN.fullmatch(name)
        ]
