"""Directory and small-file operations on any file system Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path with the file system operations that Spark's readers and writers do not cover.

    Deletion is intentionally not supported.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so Spark readers do not treat it as a pattern."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that do not know the cluster's default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file at or below this path, keyed by URI in path order."""
        file_system, path = self._resolve()
        statuses = file_system.listStatus(path) if self.exists() else []
        sizes = {}
        for name, status in sorted(
            (status.getPath().getName(), status) for status in statuses
        ):
            if not name.startswith((".", "_")):
                uri = status.getPath().toUri().toASCIIString()
                sizes |= (
                    {uri: status.getLen()}
                    if status.isFile()
                    else (self / name).file_sizes()
                )
        return sizes

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Fails if the target already exists."""
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise FileExistsError(f"could not move {self.path} to {target.path}")

    def set_modified(self, unix_seconds: float) -> None:
        """Set this file's modification time."""
        file_system, path = self._resolve()
        file_system.setTimes(path, int(unix_seconds * 1000), -1)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file. See :meth:`create_file`."""
        self.create_file(text.encode())

    def create_file(self, content: bytes) -> None:
        """Atomically create a small file by renaming a temporary file. Fails if it already exists."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        )
        file_system, path = temp_file._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)
