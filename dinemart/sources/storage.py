"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on the file system given by its URI: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._file_system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return self._at(self._new_path(self._path, f"./{name}"))

    @property
    def name(self) -> str:
        return self._path.getName()

    def uri(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._file_system.makeQualified(self._path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme and host."""
        return self._file_system.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, including hidden ones. Return an empty list if it is missing."""
        entries = self._file_system.listStatus(self._path) if self.exists() else ()
        return [entry.getPath().getName() for entry in entries]

    def walk(self) -> Iterator[tuple[str, bool]]:
        """Recursively yield ``(relative_path, is_dir)`` for every entry, including hidden ones."""
        for entry in self._file_system.listStatus(self._path):
            child, is_dir = self._at(entry.getPath()), entry.isDirectory()
            yield (name := child.name), is_dir
            if is_dir:
                yield from (
                    (f"{name}/{path}", is_subdir) for path, is_subdir in child.walk()
                )

    def write_text(self, text: str = "") -> None:
        """Write a small marker file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        with closing(self._file_system.create(self._path, True)) as file:
            file.write(content)

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as file:
            return file.readAllBytes().decode()

    def rename(self, target: StoragePath) -> None:
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Recursively delete this path. Intended only for directories that the caller has just written."""
        self._file_system.delete(self._path, True)

    def _at(self, path: object) -> StoragePath:
        other = copy(self)
        other._path = path
        return other
