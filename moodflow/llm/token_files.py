"""Binary token files in a folder that all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (a mounted path, HDFS or an object store) and the folder's path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def new_file(uri: str):
    """(name, stream) of a new file in the folder.

    Every attempt of a task writes a file of its own name. Readers take the names from the rows that
    finished tasks returned, so what a lost or repeated attempt left behind is never read.
    """
    system, folder = open_folder(uri)
    system.create_dir(folder, recursive=True)
    name = f"{uuid.uuid4().hex}.bin"
    return name, system.open_output_stream(f"{folder}/{name}")


def open_file(uri: str, name: str):
    """A file of the folder, open for reading at any position."""
    system, folder = open_folder(uri)
    return system.open_input_file(f"{folder}/{name}")
