"""Directory operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, as reported by Spark's file sources."""
        return self._file_system.makeQualified(self._path).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = (
            self._file_system.globStatus(self._new_path(self._path, pattern)) or []
        )
        paths = (status.getPath().toString() for status in statuses)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def count_files(self) -> int:
        return self._file_system.getContentSummary(self._path).getFileCount()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._new_path(self._path, name))

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._file_system.create(self._new_path(self._path, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        old_path, new_path = (
            self._new_path(self._path, child) for child in (name, new_name)
        )
        if not self._file_system.rename(old_path, new_path):
            raise OSError(f"Could not rename {name} to {new_name} in {self.uri}.")

    def take_in(self, source: str) -> None:
        """Move a file or directory into this directory, creating the destination if needed."""
        self._file_system.mkdirs(self._path)
        source_path = self._new_path(source)
        if not self._file_system.rename(
            source_path, self._new_path(self._path, source_path.getName())
        ):
            raise OSError(f"Could not move {source} into {self.uri}.")

    def make_temporary(self) -> None:
        """Create this directory and mark it for deletion on application exit. Fails if it already exists."""
        if self._file_system.exists(self._path):
            raise FileExistsError(self.uri)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
