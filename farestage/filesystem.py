"""Hadoop file system operations that Spark's readers and writers do not provide."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved using Spark's Hadoop configuration."""

    context: SparkContext
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.context, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def holds(self, other: "Location") -> bool:
        """Return whether the path or glob ``other`` matches anything at or under this path."""
        fs, path = self._resolve()
        prefix = fs.makeQualified(path).toString().rstrip("/") + "/"
        other_fs, pattern = other._resolve()
        matches = other_fs.globStatus(pattern) or []
        return any(
            f"{entry.getPath().toString()}/".startswith(prefix) for entry in matches
        )

    def touch(self) -> None:
        """Create an empty file at this path, along with any missing parent directories."""
        fs, path = self._resolve()
        fs.createNewFile(path)

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory."""
        folder = OwnFolder(self.context, (self / f"{prefix}-{uuid4().hex}").path)
        fs, path = folder._resolve()
        fs.mkdirs(path)
        return folder

    def _resolve(self):
        path = self.context._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.context._jsc.hadoopConfiguration()), path


class OwnFolder(Location):
    """A directory created by this run. A run may only delete directories it created."""

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        """Recursively delete the directory when the Spark application exits."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)


def resolve_location(spark: SparkSession, path: str) -> Location:
    """Return the :class:`Location` of ``path`` on the session's file systems."""
    return Location(spark.sparkContext, str(path))
