"""Path and file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [entry.getPath().getName() for entry in entries]


def set_time(spark: SparkSession, path: str, epoch_millis: int) -> bool:
    """Set a file's modification time and return whether the file system persisted it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.setTimes(hadoop_path, epoch_millis, -1)
    return file_system.getFileStatus(hadoop_path).getModificationTime() == epoch_millis


def write_bytes(spark: SparkSession, path: str, contents: bytes) -> str:
    """Write a new file and return its fully qualified URI. The file must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(contents)
    return file_system.makeQualified(hadoop_path).toString()


def require_non_glob_path(path: str) -> None:
    """Reject a path that Spark would treat literally on write but as a glob on read."""
    if re.search(r"[\\*?\[\]{}]", path):
        raise ValueError(f"{path!r} holds characters that Spark reads as a pattern")


def build_glob(folder: str, *names: str) -> str:
    """Build a glob that matches only the named entries of a directory.

    A streaming file source accepts a plain path only for an existing directory. A glob also works
    for a single file, and for entries that do not exist yet.
    """
    require_non_glob_path(folder)
    return f"{folder.rstrip('/')}/{{{','.join(names)}}}"
