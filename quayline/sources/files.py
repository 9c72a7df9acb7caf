"""I/O helpers for small control files (manifests, commit records, reports) on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return posixpath.join(str(folder), *names)


def unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def try_read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON file, returning None if it is missing, truncated or corrupt."""
    try:
        return read_json(spark, path) if exists(spark, path) else None
    except (Py4JJavaError, ValueError):
        return None


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False, default=str)
    )


def create_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file atomically. Raises ``FileExistsError`` if another writer created it first."""
    temp_path = join(posixpath.dirname(path), f"_{unique_name()}.draft")
    write_json(spark, temp_path, document)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete only that directory on exit."""
    temp_dir = join(parent, f"scratch-{unique_name()}")
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make the new folder {temp_dir}")
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
