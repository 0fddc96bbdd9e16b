"""Directory listing and small-file I/O on any file system Spark supports: local, HDFS or object storage."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self._text}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries."""
        return sorted(status.getPath().getName() for status in self._entries())

    def files(self) -> Iterator[Location]:
        """Yield the files in this folder, or this location itself if it is a file."""
        for status in self._entries():
            if status.isFile():
                yield Location(self._spark, status.getPath().toString())

    def _entries(self) -> Iterator:
        """Yield file statuses, skipping entries that Spark treats as hidden. A missing path yields nothing."""
        if self.exists():
            for status in self._file_system.listStatus(self._path):
                if not status.getPath().getName().startswith((".", "_")):
                    yield status

    def first_line(self) -> str:
        """Return the text before the first line feed, decompressing ``.gz`` files as Spark's readers do."""
        head = b""
        decompress = (
            zlib.decompressobj(zlib.MAX_WBITS | 16).decompress
            if self._text.endswith(".gz")
            else bytes
        )
        with closing(self._file_system.open(self._path)) as stream:
            while b"\n" not in head and (chunk := bytes(stream.readNBytes(4096))):
                head += decompress(chunk)
        return head.partition(b"\n")[0].decode()

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def rename_if_free(self, target: Location) -> bool:
        """Rename this file unless ``target`` already exists, and return whether the rename succeeded."""
        return not target.exists() and self._file_system.rename(
            self._path, target._path
        )

    def create_temporary_folder(self) -> None:
        """Create this folder and mark it for deletion on application exit. It must not already exist."""
        if self.exists() or not self._file_system.mkdirs(self._path):
            raise FileExistsError(f"Could not make the new folder {self}")
        self._file_system.deleteOnExit(self._path)
