"""Files that tasks write and read themselves, on any file system that Arrow can reach."""

from __future__ import annotations

import hashlib
import os
import uuid

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(path)


def open_file(path: str) -> pa.NativeFile:
    """The file, open for reads at any offset."""
    file_system, location = resolve_filesystem(path)
    return file_system.open_input_file(location)


def exists(path: str) -> bool:
    file_system, location = resolve_filesystem(path)
    return file_system.get_file_info(location).type != fs.FileType.NotFound


class AtomicFileWriter:
    """A file that is written under a hidden temporary name and appears whole or not at all."""

    def __init__(self, folder: str):
        self._file_system, self._folder = resolve_filesystem(folder)
        self._file_system.create_dir(self._folder)
        self._temporary = f"{self._folder}/.pending-{uuid.uuid4().hex}"
        self._stream = self._file_system.open_output_stream(
            self._temporary, None, 1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    @property
    def sha256(self) -> str:
        return self._digest.hexdigest()

    def write(self, content: bytes) -> None:
        self.size += self._stream.write(content)
        self._digest.update(content)

    def commit_as(self, name: str) -> str:
        self._stream.close()
        self._file_system.move(self._temporary, f"{self._folder}/{name}")
        return name

    def commit(self, stem: str, suffix: str) -> str:
        """Give the file a name that includes its digest, and return that name.

        So two attempts of a task either write the very same file or leave each other's alone.
        """
        name = f"{stem}-{self.sha256[:16]}{suffix}"
        if (
            self._file_system.get_file_info(f"{self._folder}/{name}").type
            == fs.FileType.NotFound
        ):
            return self.commit_as(name)
        self._stream.close()
        self._file_system.delete_file(self._temporary)
        return name
