"""Folder listing and small metadata file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Paths created by this process. No other paths are ever deleted.
_created_paths: set[str] = set()


class Folder:
    """A folder on a Hadoop-compatible file system. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in other applications."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last result of `names` without fetching the others, or None if nothing matches."""
        entries = self._matches(pattern)
        return entries[-1].getPath().getName() if entries else None

    def modified(self, pattern: str = "*") -> dict[str, float]:
        """Return each matching entry's modification time, in seconds on the file system's clock."""
        entries = self._matches(pattern)
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register it as owned by this process, so `remove_own` can delete it."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _created_paths.add(self.child(name))
        return name

    def is_own(self, name: str) -> bool:
        """Return whether this process created the entry or its parent folder."""
        return bool(
            {self.child(name), self.child(name).rpartition("/")[0]} & _created_paths
        )

    def remove_own(self, name: str) -> None:
        if not self.is_own(name):
            raise PermissionError(f"{self.child(name)} wasn't made by this run")
        self._files.delete(self._locate(name), True)
        _created_paths.discard(self.child(name))

    def rename_own(self, name: str, new_name: str) -> None:
        """Rename an entry created by this process. Fails if the destination already exists."""
        if not self.is_own(name):
            raise PermissionError(f"{self.child(name)} wasn't made by this run")
        if self.has(new_name) or not self._files.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise FileExistsError(self.child(new_name))
        _created_paths.discard(self.child(name))
        _created_paths.add(self.child(new_name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, content: str) -> None:
        stream = self._files.create(self._locate(name), self.is_own(name))
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, content: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. Fails if it already exists."""
        temp_name = self.new_name(".draft-")
        self.write_text(temp_name, content)
        self.rename_own(temp_name, name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._locate(pattern)) or []

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._created = self._locate("")
        self._files.mkdirs(self._created)
        self._files.deleteOnExit(self._created)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._created)
        self._files.delete(self._created, True)
