"""Path operations on any file system Spark is configured for: HDFS, object store or local disk.

PySpark has no file API, so this module calls the Hadoop FileSystem API through the session's JVM.
"""

from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessible to all executors."""

    spark: SparkSession = field(repr=False, compare=False)
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def full_uri(self) -> str:
        """Return the fully qualified URI (scheme and absolute path) for non-Spark readers."""
        return self._file_system().makeQualified(self._path()).toString()

    def exists(self) -> bool:
        return self._file_system().exists(self._path())

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system().listStatus(self._path())
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._file_system().mkdirs(self._path())

    def create(self, content: str | bytes = "") -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._file_system().create(self._path(), False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._file_system().open(self._path())) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: "Location") -> None:
        if not self._file_system().rename(self._path(), target._path()):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    def _file_system(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())
