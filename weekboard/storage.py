"""File operations on the shared file system, usable from both the driver and executors.

Locations are URIs on any file system that Arrow supports: local, HDFS, S3, GCS. Use
``to_absolute_location`` to convert a plain path to a URI.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import cache
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = ("s3", "s3a", "s3n", "gs", "gcs")
_MAX_CONCURRENT_REQUESTS = 16

# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255

# Arrow can't abort an upload and commits it on close or garbage collection, so keep failed streams alive.
_failed_uploads: list[pa.NativeFile] = []


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder location."""
    return "/".join([os.fspath(folder).rstrip("/"), *names])


def parent(location: str) -> str:
    """Return the parent folder of a location."""
    return location.rstrip("/").rpartition("/")[0]


def unique_name() -> str:
    """Return a name that is unique across runs, tasks and task attempts."""
    return uuid.uuid4().hex


@cache
def _remote(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path. Parsed manually, as file names may contain ``%``, ``#`` or ``?``."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    scheme, separator, rest = location.partition("://")
    if not separator:
        return fs.LocalFileSystem(), os.path.abspath(location)
    authority, _, path = rest.partition("/")
    filesystem, root = _remote(scheme, authority)
    return filesystem, join(root, path)


def to_absolute_location(location: str) -> str:
    """Return a fully qualified URI that resolves identically in every process and in Spark's readers.

    As in Spark, a path without a scheme resolves against the default file system, ``fs.defaultFS``.
    """
    location = os.fspath(location)
    if location.startswith("file:") or "://" in location:
        return location
    sc = SparkSession.active().sparkContext
    default_fs = sc._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    if default_fs.startswith("file:"):
        return "file://" + os.path.abspath(location)
    return default_fs.rstrip("/") + posixpath.normpath(
        posixpath.join("/user", sc.sparkUser(), location)
    )


def is_local_filesystem(location: str) -> bool:
    """Return whether the location is on the local file system."""
    return isinstance(_resolve_filesystem(location)[0], fs.LocalFileSystem)


def make_folder(location: str) -> None:
    """Create a folder and its parents if they don't exist."""
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path, recursive=True)


def remove_temp_folder(location: str) -> None:
    """Recursively delete a uniquely named temporary folder created by this run. Never pass any other path."""
    if exists(location):
        filesystem, path = _resolve_filesystem(location)
        filesystem.delete_dir(path)


def _entries(folder: str) -> list[fs.FileInfo]:
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def list_files(folder: str) -> list[fs.FileInfo]:
    """List the files directly inside a folder, unordered. Returns an empty list if the folder is missing."""
    return [entry for entry in _entries(folder) if entry.is_file]


def list_folders(folder: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders."""
    return sorted(entry.base_name for entry in _entries(folder) if not entry.is_file)


def exists(location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def modified_at(location: str) -> datetime | None:
    """Return a file's modification time, or None if it doesn't exist."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.get_file_info(path).mtime


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_bytes(location: str) -> bytes:
    """Read a small file fully into memory."""
    with open_file(location) as stream:
        return stream.read()


def memory_map_file(location: str) -> pa.Buffer:
    """Memory-map a file. Remote files can't be mapped and are read into memory instead."""
    with (
        pa.memory_map(_resolve_filesystem(location)[1])
        if is_local_filesystem(location)
        else open_file(location)
    ) as stream:
        return stream.read_buffer()


def write_chunks(location: str, chunks: Iterable[bytes]) -> int:
    """Write chunks to a file and return its size in bytes."""
    filesystem, path = _resolve_filesystem(location)
    with filesystem.open_output_stream(path, compression=None) as stream:
        return sum(stream.write(chunk) for chunk in chunks)


def write_file_atomically(
    location: str, chunks: Iterable[bytes], staging_dir: str, content_type: str | None
) -> int:
    """Write a file atomically and return its size in bytes.

    The file is written to ``staging_dir``, which must be on the same file system, then renamed into place,
    so retried and speculative task attempts can't interleave their output. On object stores, uploads are
    already atomic and a rename is a copy, so the file is written directly to the target.
    """
    filesystem, target_path = _resolve_filesystem(location)
    metadata = {"Content-Type": content_type} if content_type else None
    if location.partition("://")[0] in _OBJECT_STORES:
        return _upload(
            filesystem.open_output_stream(
                target_path, compression=None, metadata=metadata
            ),
            chunks,
        )
    _, temp_path = _resolve_filesystem(join(staging_dir, unique_name()))
    with filesystem.open_output_stream(
        temp_path, compression=None, metadata=metadata
    ) as stream:
        size = sum(stream.write(chunk) for chunk in chunks)
    filesystem.move(temp_path, target_path)
    return size


def _upload(stream: pa.NativeFile, chunks: Iterable[bytes]) -> int:
    try:
        size = sum(stream.write(chunk) for chunk in chunks)
    except BaseException:
        _failed_uploads.append(stream)
        raise
    stream.close()
    return size


def for_each_file(
    folder: str, action: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply a small-file read or write ``action`` to each item, concurrently if ``folder`` is remote."""
    if is_local_filesystem(folder):
        return [action(item) for item in items]
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(action, items))


class TempFolder:
    """A uniquely named temporary folder, deleted on exit when used as a context manager."""

    def __init__(self, parent_dir: str, prefix: str) -> None:
        self.location = join(
            to_absolute_location(parent_dir), f"{prefix}-{unique_name()}"
        )
        make_folder(self.location)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        remove_temp_folder(self.location)

    def __enter__(self) -> str:
        return self.location

    def __exit__(self, *error: object) -> None:
        self.remove()
