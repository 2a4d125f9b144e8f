"""Download and checksum individual files. These helpers run inside tasks and stream data to bound memory use."""

import hashlib
import shutil
import time
from collections.abc import Callable, Iterable, Iterator
from http.client import HTTPException
from itertools import chain
from tempfile import SpooledTemporaryFile
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from samplelake.names import SIDECAR_SUFFIX
from samplelake.sources.filesystem import Folder, chunks

TIMEOUT_SECONDS = 60
RETRY_DELAYS_SECONDS = (1, 4)
TRANSFER_ERRORS = (OSError, HTTPException)

# HTTP status codes for a missing file and for denied access.
MISSING_STATUSES = (404, 410)
FORBIDDEN_STATUS = 403

# Downloads that may be discarded are buffered in memory up to this size, then spill to the task's local disk.
SPOOL_BYTES = 32 << 20


def compute_size_and_md5(
    byte_chunks: Iterable[bytes], output_stream=None
) -> tuple[int, str]:
    """Return the total size and MD5 hex digest of the chunks, also writing them to ``output_stream`` if given."""
    size = 0
    digest = hashlib.md5(usedforsecurity=False)
    for chunk in byte_chunks:
        size += len(chunk)
        digest.update(chunk)
        if output_stream is not None:
            output_stream.write(chunk)
    return size, digest.hexdigest()


def compute_file_size_and_md5(folder: Folder, name: str) -> tuple[int, str]:
    """Return the size and MD5 hex digest of a file's raw bytes."""
    with folder.open(name) as stream:
        return compute_size_and_md5(chunks(stream))


def write_sidecar(folder: Folder, name: str, md5: str) -> None:
    """Write a file's MD5 checksum to its sidecar file."""
    folder.write(name + SIDECAR_SUFFIX, f"{md5}\n".encode())


class FileSource:
    """A download source: an HTTP(S) URL prefix or a folder on any supported file system.

    A missing or empty source file raises ``FileNotFoundError``, and denied access raises ``PermissionError``.
    Other transfer errors are retried. Buckets that forbid listing return 403 for missing files; for those, set
    ``forbidden_is_missing``.
    """

    def __init__(self, base_url: str, *, forbidden_is_missing: bool = False):
        self._base_url = base_url
        self._folder = (
            None if base_url.startswith(("http://", "https://")) else Folder(base_url)
        )
        self._missing = (
            (*MISSING_STATUSES, FORBIDDEN_STATUS)
            if forbidden_is_missing
            else MISSING_STATUSES
        )

    def refresh(self, name: str, target: Folder, current_md5: str) -> tuple[int, str]:
        """Download a file once and write it to ``target`` if its MD5 differs from ``current_md5``.

        Return the size and MD5 of the downloaded file.
        """

        def attempt_refresh() -> tuple[int, str]:
            with SpooledTemporaryFile(SPOOL_BYTES) as spool:
                size, md5 = compute_size_and_md5(self._pieces(name), spool)
                if md5 != current_md5:
                    spool.seek(0)
                    with target.writer(name) as output_stream:
                        shutil.copyfileobj(spool, output_stream)
                return size, md5

        return _with_retries(attempt_refresh)

    def download(self, name: str, target: Folder) -> tuple[int, str]:
        """Download a file to ``target`` atomically and return its size and MD5."""

        def attempt_download() -> tuple[int, str]:
            byte_chunks = self._pieces(name)
            first_chunk = next(byte_chunks)
            with target.writer(name) as output_stream:
                return compute_size_and_md5(
                    chain([first_chunk], byte_chunks), output_stream
                )

        return _with_retries(attempt_download)

    def _open(self, name: str):
        if self._folder:
            return self._folder.open(name)
        try:
            return urlopen(
                self._base_url + quote(name, safe=""), timeout=TIMEOUT_SECONDS
            )
        except HTTPError as error:
            if error.code in self._missing:
                raise FileNotFoundError(
                    f"the source answered {error.code} for {name}"
                ) from None
            if error.code == FORBIDDEN_STATUS:
                raise PermissionError(f"the source denied access to {name}") from None
            raise

    def _pieces(self, name: str) -> Iterator[bytes]:
        size = 0
        with self._open(name) as stream:
            content_length = (
                None if self._folder else stream.headers.get("Content-Length")
            )
            for chunk in chunks(stream):
                size += len(chunk)
                yield chunk
        if content_length is not None and size != int(content_length):
            raise ConnectionError(
                f"{name} ended after {size} of {content_length} bytes"
            )
        if size == 0:
            raise FileNotFoundError(f"{name} is empty at the source")


def _with_retries(operation: Callable[[], tuple[int, str]]) -> tuple[int, str]:
    for delay in RETRY_DELAYS_SECONDS:
        try:
            return operation()
        except (FileNotFoundError, PermissionError):
            raise
        except TRANSFER_ERRORS:
            time.sleep(delay)
    return operation()
