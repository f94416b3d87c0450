"""Utilities for paths and small marker files on any file system that Spark is configured for."""

from __future__ import annotations

import posixpath
import re
from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match `pattern`, sorted."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def literal(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the modification time and length of a file or directory, used to detect whether it was replaced."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raise `OSError` if `new_path` already exists or the rename fails."""
    fs, src_path = _get_filesystem_and_path(spark, path)
    _, dst_path = _get_filesystem_and_path(spark, new_path)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Cannot rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    parent_dir, filename = posixpath.split(path)
    temp_path = f"{parent_dir}/.{filename}.draft"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)
