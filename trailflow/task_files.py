"""Files that tasks write and read themselves, in a folder that all executors share."""

from __future__ import annotations

import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def mounted_path(uri: str) -> str | None:
    """The path of a ``file:`` URI or plain path, as the operating system knows it; ``None`` for any other store."""
    path = re.sub(r"^file:(//)?", "", uri)
    return None if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path) else path


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    path = mounted_path(uri)
    if path is not None:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name, and give it its own once it is whole.

    A reader never sees half a file, and a task that is run again simply replaces what its first attempt wrote.
    """
    file_system, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    draft = posixpath.join(folder, f".draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(draft, path)


def can_open(path: str) -> bool:
    """Whether this process can read a file. pyarrow knows neither all of Hadoop's stores nor its credentials."""
    try:
        open_file(_as_uri(path)).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def try_copy(source: str, target: str) -> bool:
    """Copy a file as it is, a megabyte at a time, and say whether the store allowed it."""
    try:
        with open_file(_as_uri(source)) as original, new_file(_as_uri(target)) as copy:
            shutil.copyfileobj(original, copy, 1 << 20)
    except (OSError, pa.ArrowException):
        return False
    return True


def _as_uri(path: str) -> str:
    """Hadoop takes ``%`` and ``#`` in a path literally; pyarrow does so only in a mounted one."""
    return path if mounted_path(path) else quote(path, safe=":/@")
