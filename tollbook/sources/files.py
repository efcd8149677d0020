"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from tollbook.errors import StorageError


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._locate(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with the given name exists."""
        return self._system.exists(self._locate(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the names of the files and folders that match a glob pattern."""
        statuses = self._system.globStatus(self._locate(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches a glob pattern, or None."""
        statuses = self._system.globStatus(self._locate(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def make_folder(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._system.mkdirs(self._locate(name))

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield a new, uniquely named subfolder and delete it on exit. Nothing else is deleted."""
        name = f"temporary-{uuid4().hex}"
        self.make_folder(name)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._locate(name), True)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically, raising `StorageError` if it already exists."""
        target_path = self._locate(name)
        temp_path = self._locate(f"{name}.{uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise StorageError(
                f"{self.path}/{name} was created by another run in the meantime"
            )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, stripping the byte order mark that some editors write."""
    folder, separator, name = str(path).rpartition("/")
    return (
        Folder(spark, folder + separator or ".").read_text(name).removeprefix("\ufeff")
    )
