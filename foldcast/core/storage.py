"""Storage helpers that access the cluster's file system through the Hadoop FileSystem API."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Matches the names of Spark's data files, partition directories and commit metadata.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"(part-\d+.*|\w+=.*|_temporary|_SUCCESS|\..*\.crc)\Z"
)

# Set on every write to override the cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return posixpath.join(folder, *parts)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively list the file sizes under ``folder``, keyed by relative path."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    sizes = {}
    pending_dirs = [("", hadoop_path)] if fs.exists(hadoop_path) else []
    while pending_dirs:
        prefix, hadoop_path = pending_dirs.pop()
        for status in fs.listStatus(hadoop_path):
            path = status.getPath()
            if status.isDirectory():
                pending_dirs.append((f"{prefix}{path.getName()}/", path))
            else:
                sizes[prefix + path.getName()] = status.getLen()
    return sizes


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed write."""
    fs, marker_path = _get_fs_and_path(spark, join_path(folder, SUCCESS_MARKER))
    return fs.exists(marker_path)


def write_result(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str | bool,
) -> None:
    """Overwrite ``folder`` with ``df`` and write a ``_SUCCESS`` marker on completion.

    Raises ``FileExistsError`` if the folder contains anything but complete or partial Spark output.
    """
    for path in list_file_sizes(df.sparkSession, folder):
        parts = path.split("/")
        if parts[0] != "_temporary" and not all(
            map(_SPARK_OUTPUT_PATTERN.match, parts)
        ):
            raise FileExistsError(f"will not replace {folder}, because it holds {path}")
    df.write.save(
        folder,
        file_format,
        "overwrite",
        list(partition_by) or None,
        **_WRITE_OPTIONS,
        **options,
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder, which is removed
    when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="foldcast-")
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def generate_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for output with no explicit destination."""
    return join_path(
        get_shared_folder(spark), "foldcast", f"{prefix}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder for intermediate tables that is deleted on application exit."""
    folder = generate_shared_path(spark, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
