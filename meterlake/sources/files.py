"""Hadoop FileSystem helpers that work on any file system Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    # Look up the fully qualified class name to avoid a JVM round trip per package segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def iter_data_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the data file paths in a directory, each prefixed with `folder` as given."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield f"{folder}/{name}"


def get_folder_fingerprint(spark: SparkSession, folder: str) -> tuple[str, int]:
    """Return a fingerprint that changes whenever Spark overwrites or appends to `folder`."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    total_bytes = fs.getContentSummary(hadoop_path).getLength()
    return next(iter_data_files(spark, folder), folder), total_bytes


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. `new_path` must not exist, but its parent directory must."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


class TemporaryFolder:
    """A randomly named directory under `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/meterlake-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete this directory immediately, leaving the rest of its parent untouched."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
