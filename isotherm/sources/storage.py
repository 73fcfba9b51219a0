"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def join_path(base: str, *parts: str) -> str:
    """Append ``parts`` to a base path or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists, or raise ``FileNotFoundError`` naming the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")
    return str(path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(bytearray(text.encode()))
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ()) > 0


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def fingerprint(spark: SparkSession, paths: Iterable[str], *settings: object) -> str:
    """Return a short hash of ``settings`` and the file metadata at ``paths``, for change detection."""
    hash_inputs = list(settings)
    for path in paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        status = fs.getFileStatus(hadoop_path)
        summary = fs.getContentSummary(hadoop_path)
        hash_inputs += [status.getPath().toString(), status.getModificationTime()]
        hash_inputs += [summary.getFileCount(), summary.getLength()]
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
