"""Reading and writing raw files in the shared folder from Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write ``folder/name`` so that it appears only when complete.

    Each attempt writes its own file and renames it at the end. A task that Spark runs
    again, or twice at once, therefore leaves one whole file with the same content.
    """
    store, root = locate(folder)
    store.create_dir(root, recursive=True)
    attempt = f"{root}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(attempt) as out:
        yield out
    store.move(attempt, f"{root}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """A seekable file of the shared folder."""
    store, root = locate(folder)
    return store.open_input_file(f"{root}/{name}")
