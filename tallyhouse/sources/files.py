"""Path utilities for listings and small marker files on any file system that Spark supports."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Parquet pages have their own checksums, so local file systems do not need `.crc` sidecar files.
_NO_CRC_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Location:
    """A file or directory path. Direct I/O is for listings and small text files, not table data."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]):
        self.spark = spark
        self.path = os.fspath(path)
        if not self.path:
            raise ValueError("A path must not be empty")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return self._class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _class(self, name: str):
        return getattr(self.spark._jvm, name)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for `df`, configured for this path's file system."""
        is_local = self._file_system.getUri().getScheme() == "file"
        return df.write.options(**_NO_CRC_FILES) if is_local else df.write

    def children(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return self._relative(self._file_system.listStatus(self._path), depth=1)

    def files_in(self, subdirs: Sequence[str]) -> set[str]:
        """List the entries of `subdirs` as `subdir/name`, using a single glob call.

        Subdirectory names are not escaped, so they must not contain glob metacharacters.
        """
        if not subdirs:
            return set()
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path.rstrip("/"))
        pattern = Location(self.spark, f"{escaped_path}/{{{','.join(subdirs)}}}/*")
        return set(self._relative(self._file_system.globStatus(pattern._path), depth=2))

    def _relative(self, statuses, depth: int) -> list[str]:
        if statuses is None or not len(statuses):
            return []
        # Fetching one "{path,path}" string is much faster than several JVM calls per entry.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        parent = paths[0].toString().rsplit("/", depth)[0]
        return f",{listing[1:-1]}".split(f",{parent}/")[1:]

    def date_partitions(self, column: str) -> list[date]:
        """Return the dates of the `<column>=yyyy-MM-dd` partition directories under this path."""
        pattern = re.compile(rf"{column}=(\d{{4}}-\d\d-\d\d)")
        matches = filter(None, map(pattern.fullmatch, self.children()))
        return [date.fromisoformat(match[1]) for match in matches]

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, overwriting any existing content."""
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class StagingFolder(Location):
    """A uniquely named staging directory, the only kind of path that the library deletes."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, (parent / f"_staging-{uuid.uuid4().hex}").path)
        self.name = self.path.rpartition("/")[2]

    def remove(self) -> None:
        """Recursively delete the staging directory and the files this run wrote to it."""
        self._file_system.delete(self._path, True)
