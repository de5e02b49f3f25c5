"""Read and write binary files directly from Spark tasks, on any filesystem that pyarrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from gridops.sources.filesystem import FileSystem


def qualified(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI of `directory` (scheme and absolute path), which is valid on every node."""
    return FileSystem(spark, directory).qualified(directory)


def require_new_folder(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI of `directory`, raising `FileExistsError` if it already exists."""
    if FileSystem(spark, directory).exists(directory):
        raise FileExistsError(directory)
    return qualified(spark, directory)


def partition_file_name(suffix: str) -> str:
    """Return a file name for the current task that sorts by partition id and is stable across retries."""
    return f"part-{TaskContext.get().partitionId():08}{suffix}"


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so failed tasks expose no partial output and retries add no duplicates."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.writing-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    filesystem.move(temp_path, path)


def open_seekable(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
