"""Executor-side file I/O for any filesystem that PyArrow can access by URI."""

from __future__ import annotations

import uuid

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import SparkSession

from foldcast.core.storage import get_qualified_uri, make_folder


def create_task_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified URI for use in tasks."""
    make_folder(spark, folder)
    return get_qualified_uri(spark, folder)


def content_addressed_name(*contents: bytes) -> str:
    """Return a content hash to use as a file name, making task retries idempotent."""
    digest = xxhash.xxh3_128()
    for content in contents:
        digest.update(content)
    return digest.hexdigest()


def write_atomically(uri: str, content: bytes) -> None:
    """Write to a temporary file, then rename it to the target path."""
    file_system, path = fs.FileSystem.from_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for reading, decompressing it if its extension indicates a codec."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_stream(path)
