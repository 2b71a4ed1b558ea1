"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file rather than a directory."""
        return self._system.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        entries = self._system.listStatus(self._path(path))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def commit(self, path: str, text: str = "") -> None:
        """Atomically create a small file. Raises ``OSError`` if it already exists."""
        temp_path = f"{path}-{uuid.uuid4().hex}"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move(self, path: str, new_path: str) -> None:
        """Move a file or directory without overwriting. Raises ``OSError`` if ``new_path`` exists."""
        target = self._path(new_path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path(path), target
        ):
            raise OSError(f"Could not move {path} to {new_path}.")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory under ``parent`` and delete it on exit."""
        temp_dir = f"{parent}/run-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
