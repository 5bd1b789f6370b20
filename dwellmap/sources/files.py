"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystemClient:
    """A Hadoop file system client that resolves paths relative to a base folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path(folder)
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or [] if it is missing."""
        if not self.exists(subfolder):
            return []
        entries = self._system.listStatus(self._path(self._folder, subfolder))
        return sorted(
            filter(_is_visible, (entry.getPath().getName() for entry in entries))
        )

    def any_name(self, subfolder: str) -> str | None:
        """Return the name of any non-hidden entry, or None, without listing the whole subfolder."""
        if not self.exists(subfolder):
            return None
        entries = self._system.listStatusIterator(self._path(self._folder, subfolder))
        while entries.hasNext():
            if _is_visible(name := entries.next().getPath().getName()):
                return name
        return None

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(self._folder, name))

    def size(self, subfolder: str) -> int:
        """Return the total size in bytes of all files under a subfolder, or 0 if it is missing."""
        if not self.exists(subfolder):
            return 0
        return self._system.getContentSummary(
            self._path(self._folder, subfolder)
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._system.open(self._path(self._folder, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        target_path = self._path(self._folder, name)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer created {target_path.toString()}")


class ManagedFolder(FileSystemClient):
    """A uniquely named folder that the current run owns and writes to.

    Only managed folders support deletion, so the library can't delete data it didn't create.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self, subfolder: str = ".") -> None:
        self._system.delete(self._path(self._folder, subfolder), True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._folder)


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
