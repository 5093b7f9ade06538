"""Small-file I/O and directory listings on any file system Spark can access. These helpers never delete data."""

from __future__ import annotations

import posixpath
import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto the ``folder`` path or URI."""
    return posixpath.join(folder, *parts)


def new_staging_path(path: str) -> str:
    """Return a unique sibling of ``path`` for in-progress writes, named so that Spark's readers ignore it."""
    return join(posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path`` so that it resolves consistently on every node."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, since Python workers cannot use Spark's."""
    if qualified_path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", qualified_path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", qualified_path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        status.getPath().getName()
        for status in hadoop_fs.listStatus(hadoop_path, glob_filter)
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file into memory."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not already exist."""
    (hadoop_fs, source), (_, target) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    hadoop_fs.mkdirs(target.getParent())
    if hadoop_fs.exists(target) or not hadoop_fs.rename(source, target):
        raise OSError(f"could not move {path} to {new_path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file by staging and renaming it, so that partial writes are never visible at ``path``."""
    staging_path = new_staging_path(path)
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = hadoop_fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, staging_path, path)
