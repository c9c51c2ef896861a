"""Helpers for paths, marker files and small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including the file system scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` unchanged if it is absolute, otherwise resolve it against the working directory."""
    return (
        path
        if get_filesystem_and_path(spark, path)[1].isUriPathAbsolute()
        else qualify_path(spark, path)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    return sorted(_iter_visible_names(spark, folder))


def has_content(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a file, or a directory with at least one non-hidden entry."""
    return any(_iter_visible_names(spark, path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or an entire directory tree."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic, even on an object store."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document to a new file atomically, using a temporary file and a rename."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already.")
    _, temp_path = get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not store {path}.")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by ``write_json``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _iter_visible_names(spark: SparkSession, path: str) -> Iterator[str]:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith(("_", ".")))
