"""Binary files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def create_file(folder: str, ending: str) -> tuple[str, BinaryIO]:
    """A new file of a unique name in ``folder``, open for writing.

    A task that is run again writes another file.  Only files that a finished
    task reports count, so what a lost executor leaves behind does no harm.
    """
    path = f"{folder}/{uuid.uuid4().hex}{ending}"
    store, name = _located(path)
    store.create_dir(name.rsplit("/", 1)[0], recursive=True)
    return path, store.open_output_stream(name)


def open_file(path: str) -> BinaryIO:
    """The file at ``path``, open for reading from its start."""
    store, name = _located(path)
    return store.open_input_stream(name)


def move_file(path: str, target: str) -> None:
    """Give a complete file its final name; a name that exists already is an error.

    A task that is run again finds the files that it moved before, and leaves them.
    """
    store, old = _located(path)
    new = _located(target)[1]
    source, taken = (info.type != fs.FileType.NotFound for info in store.get_file_info([old, new]))
    if source and taken:
        raise FileExistsError(f"could not move {path} to {target}")
    if source or not taken:
        store.move(old, new)
