"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URI. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(location).toString()

    def path_of(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists. If no name is given, check the directory itself."""
        return self._files.exists(self._locate(name))

    def list(self, name: str = "", pattern: str = "*") -> list[str]:
        """Return the sorted entry names in a subdirectory that match a glob pattern."""
        statuses = self._files.globStatus(self._locate(f"{name}/{pattern}")) or []
        return sorted(status.getPath().getName() for status in statuses)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._locate(""))

    def size_of(self, paths: Iterable[str]) -> int:
        """Return the total size in bytes of the given full paths, which may be on different file systems."""
        hadoop_paths = map(self._hadoop_path, paths)
        conf = self._files.getConf()
        return sum(
            path.getFileSystem(conf).getContentSummary(path).getLength()
            for path in hadoop_paths
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(temp_name, name)

    def reveal(self, temp_name: str, name: str) -> None:
        """Atomically rename a fully written temporary entry to ``name``. An existing entry is never overwritten."""
        if self.exists(name) or not self._files.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(self.path_of(name))

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))
