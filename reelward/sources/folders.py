"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, path = _get_fs_and_path(spark, file)
    file_system.create(path, False).close()


def move(spark: SparkSession, file: str, target: str) -> None:
    """Rename a file within the same file system, failing if the target already exists."""
    file_system, path = _get_fs_and_path(spark, file)
    target_path = _get_fs_and_path(spark, target)[1]
    if file_system.exists(target_path) or not file_system.rename(path, target_path):
        raise FileExistsError(target)


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/reelward-scratch-{uuid4().hex}"
        self._file_system, self._path = _get_fs_and_path(spark, self.path)
        if self._file_system.exists(self._path):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
