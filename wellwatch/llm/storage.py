"""Direct file I/O from Spark tasks, on any shared file system that pyarrow supports."""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import split
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from wellwatch.sources import files

_BUFFER_BYTES = 2**20


def resolve_new_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified folder path, raising if it exists so that earlier output is not mixed in."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    return files.qualify_path(spark, path)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a pyarrow file system and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
    return FileSystem.from_uri(path)


def open_stream(path: str) -> io.BufferedReader:
    """Open a file for sequential reading. `.gz` files are decompressed, including multi-member ones."""
    file_system, fs_path = resolve_filesystem(path)
    return io.BufferedReader(file_system.open_input_stream(fs_path), _BUFFER_BYTES)


@contextmanager
def atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by writing to a temporary file and renaming it.

    Each attempt uses its own hidden temporary file, so failed or duplicate task attempts are safe as long
    as all attempts write the same bytes.
    """
    file_system, fs_path = resolve_filesystem(path)
    folder, filename = split(fs_path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{filename}.{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)
