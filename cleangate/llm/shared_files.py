"""Binary files on storage that every executor shares.

Formats that Spark has no writer for are written by the tasks themselves.
Each attempt writes a file of its own name, and only the names that
successful attempts return are used, so a lost executor leaves at most a
file that nothing refers to.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def join(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


@contextmanager
def create(folder: str, stem: str, suffix: str):
    """A new file in ``folder`` opened for writing; yields its path and the stream."""
    system, base = _resolve(folder)
    system.create_dir(base, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(join(base, name), compression=None) as stream:
        yield join(folder, name), stream


def open_input(path: str):
    system, name = _resolve(path)
    return system.open_input_file(name)
