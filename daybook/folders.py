"""Folder operations on any file system that Spark supports, using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from contextlib import closing
from pathlib import PurePosixPath

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system: local disk, HDFS or cloud storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str | PurePosixPath) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches_anything(self) -> bool:
        """Like ``exists``, but treat the path as a glob, as Spark's readers do."""
        return bool(self._fs.globStatus(self._path))

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, as Spark reports it for files in this folder."""
        return self._fs.makeQualified(self._path).toString()

    def entries(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def matches(self, pattern: str) -> list[PurePosixPath]:
        """Return the paths that match the glob ``pattern``, relative to this folder."""
        depth = len(PurePosixPath(pattern).parts)
        matched_paths = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []
        )
        return [
            PurePosixPath(*PurePosixPath(path).parts[-depth:]) for path in matched_paths
        ]

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the folder, failing if it exists. It is deleted on application exit unless it is renamed."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._path)

    def rename(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist. This is atomic on a hierarchical file system."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")
        # If a concurrent writer created the target after the check above, Hadoop moves the source inside it.
        if self._fs.exists(target._path.suffix(f"/{self._path.getName()}")):
            raise FileExistsError(target.path)
        self._fs.cancelDeleteOnExit(self._path)

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file in the folder, or None if it does not exist."""
        file_path = self._path.suffix(f"/{name}")
        if not self._fs.exists(file_path):
            return None
        with closing(self._fs.open(file_path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file to the folder atomically, using a temporary file and a rename."""
        temp_path = self._path.suffix(f"/.draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path)) as stream:
            stream.write(text.encode())
        if not self._fs.rename(temp_path, self._path.suffix(f"/{name}")):
            raise OSError(f"could not write {self.path}/{name}")
