"""Stream and record block utilities shared by the ARC and WARC formats."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
# Maximum size of a single Spark value.
MAX_BLOCK_BYTES = 2**31 - 1
READ_ERRORS = (EOFError, OSError, ValueError, zlib.error)
END_OF_HEADERS = re.compile(rb"\n\r?\n")


def open_archive(content: bytes | None) -> BinaryIO:
    """Open file content as a stream, decompressing it on the fly if it is gzipped."""
    stream = io.BytesIO(content or b"")
    return (
        gzip.GzipFile(fileobj=stream)
        if (content or b"").startswith(GZIP_MAGIC)
        else stream
    )


def open_joined_stream(chunks: Iterable[bytes], separator: bytes) -> BinaryIO:
    """Stream the equivalent of ``separator.join(chunks)``, buffering one chunk at a time."""
    parts = (
        separator + chunk if index else chunk for index, chunk in enumerate(chunks)
    )
    return io.BufferedReader(_ConcatenatedStream(parts))


class _ConcatenatedStream(io.RawIOBase):
    def __init__(self, parts: Iterable[bytes]):
        self._parts = filter(None, parts)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._parts, b""))
        return self._current.readinto(buffer)


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, raising if the length is invalid or the stream ends early."""
    if not 0 <= length <= MAX_BLOCK_BYTES:
        raise ValueError(f"impossible length {length}")
    block = stream.read(length)
    if len(block) < length:
        raise EOFError(f"{length} bytes declared, {len(block)} present")
    return block


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP headers (with the trailing blank line; empty if absent) and payload."""
    match = END_OF_HEADERS.search(block) if block.startswith(b"HTTP/") else None
    return (block[: match.end()], block[match.end() :]) if match else (b"", block)


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the convention for web archives."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()
