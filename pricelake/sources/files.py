"""File system operations not covered by Spark's readers and writers.

These use the Hadoop FileSystem API, so they work on any storage the session can read: local disk,
HDFS or an object store.
"""

import re
from bisect import bisect_left
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist, and return ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark and Hadoop treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching path in sort order, or ``None`` if nothing matches."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path)
    return (
        sorted_statuses[len(sorted_statuses) - 1].getPath().toString()
        if sorted_statuses
        else None
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. See :func:`create`."""
    create(spark, path, text.encode())


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


@dataclass(frozen=True)
class Journal:
    """A log of small files numbered consecutively from 1, accessed without listing ``folder``."""

    spark: SparkSession
    folder: str

    def length(self) -> int:
        """Find the last entry number by exponential search. Return 0 if the journal is empty."""

        def is_missing(entry_number: int) -> bool:
            return not exists(self.spark, self._path(entry_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, entry_number: int) -> str:
        return read_text(self.spark, self._path(entry_number))

    def create(self, entry_number: int, text: str) -> None:
        create_text(self.spark, self._path(entry_number), text)

    def _path(self, entry_number: int) -> str:
        return f"{self.folder}/{entry_number:010d}.json"
