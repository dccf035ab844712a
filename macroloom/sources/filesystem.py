"""Small-file operations through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI, as reported by Spark."""
        return cls(spark, unquote(uri))

    def has_matches(self) -> bool:
        """Return whether the path matches anything when treated as a glob pattern."""
        return bool(self._files.globStatus(self._path))

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size of the file or directory in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def move_to(self, target: Location) -> None:
        """Rename the file or directory to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"Another writer created {target.path} first.")

    def remove(self) -> None:
        """Recursively delete the file or directory. Use only on paths named and created by the current run."""
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a text file. An existing file is never overwritten."""
        parent_dir, _, name = self.path.rpartition("/")
        temp_file = Location(self._spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
