"""File and directory operations on the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system containing `root`. For metadata and small files only."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        context = spark.sparkContext
        self._path = context._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = context._jsc.hadoopConfiguration()
        self._hadoop: JavaObject = self._path(root).getFileSystem(hadoop_conf)

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._hadoop.getFileStatus(self._path(path)).getLen()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._hadoop.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist yet."""
        destination = self._path(target)
        if self._hadoop.exists(destination):
            raise FileExistsError(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Write a small file atomically. Fails if the path already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        return self.read(path).decode()

    def read(self, path: str) -> bytes:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def remove_tree(self, directory: str) -> None:
        """Recursively delete a directory. Callers must only delete directories they created."""
        self._hadoop.delete(self._path(directory), True)
