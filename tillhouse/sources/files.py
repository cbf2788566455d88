"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Names passed to its methods are relative paths.

    Deletion is limited to paths that this instance generated with `fresh_name`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._fresh_names: list[str] = []

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def find(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted names matching a glob, optionally limited to the `last` N."""
        matches = self._fs.globStatus(self._hadoop_path(self / pattern)) or []
        depth = pattern.count("/") + 1
        indices = range(len(matches))[-last if last else None :]
        return [
            "/".join(matches[i].getPath().toString().split("/")[-depth:])
            for i in indices
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` rather than overwriting."""
        temp_path = self._hadoop_path(self / f"{name}.{uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._hadoop_path(self / name)
        ):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self / name)

    def fresh_name(self, prefix: str, suffix: str = "") -> str:
        """Generate a unique name that sorts by creation time."""
        name = f"{prefix}{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:16]}{suffix}"
        self._fresh_names.append(name)
        return name

    def remove_fresh(self) -> None:
        """Recursively delete all paths generated by `fresh_name`."""
        while self._fresh_names:
            self._fs.delete(self._hadoop_path(self / self._fresh_names.pop()), True)

    def temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self / self.fresh_name(prefix)
        self._fs.mkdirs(self._hadoop_path(path))
        self._fs.deleteOnExit(self._hadoop_path(path))
        return path
