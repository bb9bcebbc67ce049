"""Path operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory path. Intended for metadata and small files; table data goes through Spark."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def size(self) -> int:
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        return self._endings(fs.listStatus(path), 1) if fs.exists(path) else []

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob such as ``year=*/month=*``."""
        fs, path = (self / pattern)._resolve()
        return self._endings(fs.globStatus(path), pattern.count("/") + 1)

    def _endings(self, statuses, depth: int) -> list[str]:
        """Return the last ``depth`` components of each path, fetching all paths from the JVM in one call."""
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        scheme = joined_paths.partition("/")[0]
        return sorted(
            "/".join(path.split("/")[-depth:])
            for path in joined_paths.split(f",{scheme}/")
            if path
        )

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def mark(self) -> bool:
        """Create an empty marker file at this path. Return False if it already exists."""
        fs, path = self._resolve()
        return fs.createNewFile(path)

    def write_note(self, text: str) -> None:
        """Write a small text file to this path, which must not already exist."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_note(self) -> str:
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def copy_to(self, target: Location) -> None:
        """Copy this directory to ``target``. The copy runs on the driver, so the directory should be small."""
        (fs, path), (target_fs, target_path) = self._resolve(), target._resolve()
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            fs, path, target_fs, target_path, False, fs.getConf()
        )

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        (fs, path), (_, target_path) = self._resolve(), target._resolve()
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in the current run."""
        fs, path = self._resolve()
        fs.delete(path, True)
