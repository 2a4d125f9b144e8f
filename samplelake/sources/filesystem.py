"""Uniform file access for local mounts, HDFS and object stores, usable from the driver and executors."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs

CHUNK_BYTES = 1 << 20


def is_local_path(location: str) -> bool:
    """Return whether a location is a local path rather than an HDFS or object store URI."""
    return location.startswith("file:") or "://" not in location


def _to_local_path(location: str) -> str:
    return os.path.abspath(location.removeprefix("file://").removeprefix("file:"))


def qualify_path(location: str | os.PathLike) -> str:
    """Add the ``file://`` scheme to a local path so Spark does not resolve it against the default file system."""
    location = os.fspath(location)
    return f"file://{_to_local_path(location)}" if is_local_path(location) else location


def join_path(location: str | os.PathLike, *segments: str) -> str:
    """Append path segments to a location."""
    return "/".join([os.fspath(location).rstrip("/"), *segments])


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for ``location`` and the path within it."""
    if is_local_path(location):
        return fs.LocalFileSystem(), _to_local_path(location)
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def chunks(stream) -> Iterator[bytes]:
    """Iterate over a stream in chunks to avoid loading the whole file into memory."""
    return iter(lambda: stream.read(CHUNK_BYTES), b"")


class Folder:
    """A flat folder of files, read and written as raw bytes without automatic compression or decompression."""

    def __init__(self, location: str | os.PathLike):
        self.location = qualify_path(location)
        self._filesystem, self._path = resolve(self.location)

    def _file(self, name: str) -> str:
        if "/" in name or "\0" in name:
            raise ValueError(f"{name!r} is not a plain file name")
        return join_path(self._path, name)

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._filesystem.create_dir(self._path)
        return self

    def names(self) -> Iterator[str]:
        """Yield all file names, including empty and hidden files. Yield nothing if the folder does not exist."""
        if not is_local_path(self.location):
            entries = self._filesystem.get_file_info(
                fs.FileSelector(self._path, allow_not_found=True)
            )
            yield from (entry.base_name for entry in entries if entry.is_file)
        elif os.path.isdir(self._path):
            yield from (
                entry.name for entry in os.scandir(self._path) if entry.is_file()
            )

    def info(self, name: str) -> fs.FileInfo:
        """Return a file's type, size and modification time."""
        return self._filesystem.get_file_info(self._file(name))

    def size(self, name: str) -> int | None:
        """Return a file's size in bytes, or ``None`` if it does not exist."""
        info = self.info(name)
        return info.size if info.is_file else None

    def open(self, name: str) -> NativeFile:
        """Open a file for reading."""
        return self._filesystem.open_input_stream(self._file(name), compression=None)

    def read(self, name: str) -> bytes:
        """Read the full contents of a file."""
        with self.open(name) as stream:
            return stream.read()

    @contextmanager
    def writer(self, name: str) -> Iterator[NativeFile]:
        """Yield a stream to a hidden temporary file, which is renamed to ``name`` once the write succeeds."""
        final_path = self._file(name)
        temp_path = self._file(f".{uuid.uuid4().hex}.partial")
        stream = self._filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
            self._filesystem.move(temp_path, final_path)
        except BaseException:
            self._filesystem.delete_file(temp_path)
            raise

    def write(self, name: str, content: bytes) -> None:
        """Create or replace a file atomically."""
        with self.writer(name) as stream:
            stream.write(content)
