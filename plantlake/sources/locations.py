"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder path. Handles listings and small marker files, never table data."""

    def __init__(
        self, spark: SparkSession, path: str, within: Location | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._within = within

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", within=self)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._within:
            return self._within._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of this file, or of this folder recursively."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def move_to(self, target: Location) -> None:
        """Rename this path. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create the file ``name`` in this folder by renaming a temporary file."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class Journal:
    """An append-only log of small JSON states, each written atomically as a numbered file."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def latest(self) -> Any:
        """Return the latest state, or None if the journal is empty."""
        entries = self._folder.names()
        return json.loads((self._folder / entries[-1]).read_text()) if entries else None

    def append(self, state: Any) -> None:
        sequence_number = (
            int(max(self._folder.names(), default="0").removesuffix(".json")) + 1
        )
        self._folder.publish_text(f"{sequence_number:012d}.json", json.dumps(state))


class ManagedFolder(Location):
    """A new folder with a random name. The library only deletes files from managed folders."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}", within=parent)

    def remove_at_exit(self) -> None:
        """Delete the folder on application exit."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def keep_only(self, names: set[str]) -> None:
        """Delete this run's entries except ``names``, or the whole folder if ``names`` is empty."""
        to_delete = (
            [self / name for name in self.names() if name not in names]
            if names
            else [self]
        )
        for entry in to_delete:
            self._file_system.delete(entry._hadoop_path, True)
