"""Copy files byte for byte. Executors stream the data, so the copy scales to any file count or size."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.sources import files
from quayline.sources.reports import Record
from quayline.sources.workspace import materialize

_BLOCK_BYTES = 8 << 20


def list_data_files(spark: SparkSession, root: str, path: str = "") -> DataFrame:
    """List the files Spark would read at ``root/path``. Each ``name`` is relative to the fully qualified ``root``."""
    listing = spark.read.format("binaryFile").load(
        files.join(root, path), recursiveFileLookup=True
    )
    return listing.select(
        F.substr("path", F.lit(len(root.rstrip("/")) + 2)).alias("name")
    )


def copy_files(
    names: DataFrame, source: str, target: str, distrust_copies: bool = False
) -> DataFrame:
    """Copy each ``name`` between fully qualified directories, adding ``size``, ``sha256`` and ``skipped`` columns.

    A file is skipped if the target exists with the same size and the source still matches the row's ``known_sha256``.
    With ``distrust_copies``, the target is also read and must match that checksum.
    """

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                paths = (files.join(folder, row["name"]) for folder in (source, target))
                result = _copy_file(
                    *paths, row.pop("known_sha256", None), distrust_copies
                )
                yield pa.RecordBatch.from_pylist([row | result])

    output_schema = f"{names.drop('known_sha256').schema.toDDL()}, size bigint, sha256 string, skipped boolean"
    return materialize(names.mapInArrow(copy_batches, output_schema))


def _copy_file(
    source: str, target: str, known_sha256: str | None, verify_target: bool
) -> Record:
    filesystem, path = _resolve_arrow_filesystem(target)
    if known_sha256 and (target_info := filesystem.get_file_info(path)).is_file:
        size, sha256 = _stream_and_hash(source)
        target_fingerprint = (
            _stream_and_hash(target)
            if verify_target
            else (target_info.size, known_sha256)
        )
        if (size, sha256) == target_fingerprint == (size, known_sha256):
            return {"size": size, "sha256": sha256, "skipped": True}
    # Write to a hidden temporary file and then rename it, so the task is safe to retry or interrupt.
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        size, sha256 = _stream_and_hash(source, sink)
    filesystem.move(temp_path, path)
    return {"size": size, "sha256": sha256, "skipped": False}


def _stream_and_hash(source: str, sink: pa.NativeFile | None = None) -> tuple[int, str]:
    """Return a file's size and SHA-256 checksum, streaming its bytes to ``sink`` if given."""
    filesystem, path = _resolve_arrow_filesystem(source)
    size, sha256 = 0, hashlib.sha256()
    with filesystem.open_input_stream(path, compression=None) as stream:
        while block := stream.read(_BLOCK_BYTES):
            size += len(block)
            sha256.update(block)
            if sink is not None:
                sink.write(block)
    return size, sha256.hexdigest()


def _resolve_arrow_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop path. Arrow uses ``s3`` instead of ``s3a``."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), _plain_path(location)
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _plain_path(location: str) -> str:
    return unquote(urlsplit(quote(location, safe=":/@")).path)
