"""Read-only path utilities for any Hadoop file system available to the Spark session."""

import re

from pyspark.sql import SparkSession


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, folder, pattern)
    )


def has_entry_containing(spark: SparkSession, folder: str, substring: str = "") -> bool:
    """Return whether ``folder`` exists and has an entry whose name contains ``substring``.

    Listing stops at the first match.
    """
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    if file_system.exists(hadoop_path):
        entries = file_system.listStatusIterator(hadoop_path)
        while entries.hasNext():
            if substring in entries.next().getPath().getName():
                return True
    return False


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and host of its file system."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a mounted disk, which tasks can open without Spark's readers."""
    return qualify_path(spark, path).startswith("file:")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, without scheme or host."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _glob(spark: SparkSession, folder: str, pattern: str):
    file_system, glob_path = get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return file_system.globStatus(glob_path) or []


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
