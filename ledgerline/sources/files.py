"""Utilities for any Hadoop-compatible file system. None of them delete or overwrite data."""

import json
import posixpath
import re
import uuid
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def count_matching(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(filesystem.globStatus(hadoop_path) or ())


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def get_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last name :func:`list_matching_names` would list, without fetching the others from the JVM."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path) or ()
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path from :func:`qualify_path` to an Arrow file system and path, for use on executors."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), posixpath.normpath(rest)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def move_new(spark: SparkSession, source: str, target: str) -> None:
    """Publish a complete file or folder by renaming it to ``target``, which must not already exist."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise (
            FileExistsError(target)
            if filesystem.exists(target_path)
            else OSError(f"cannot create {target}")
        )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move_new(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def new_subfolder(folder: str, label: str) -> str:
    """Return a unique path under ``folder`` whose name is prefixed with ``label``."""
    return f"{folder}/{sanitise_path_segment(label)}-{uuid.uuid4().hex}"


def sanitise_path_segment(label: str) -> str:
    """Convert a label to a path segment that Spark will not treat as hidden or as a glob pattern."""
    return re.sub(r"[^A-Za-z0-9_.-]|\A[_.]", "-", label)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
