"""Direct file I/O from Spark tasks, on any shared file system supported by Arrow."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never expose partial output."""
    filesystem, path = resolve_filesystem(uri)
    directory, filename = posixpath.split(path)
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1024**2
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def is_mounted(uri: str) -> bool:
    """Return whether a shared location is accessed through the local file system."""
    return urlsplit(uri).scheme in ("", "file")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for an absolute Spark-style URI (not percent-encoded)."""
    if not urlsplit(uri).scheme:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
