"""Reader for ARC files, versions 1 and 2."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame

from movemart.llm.archives.blocks import (
    READ_ERRORS,
    digest,
    open_archive,
    read_block,
    split_http,
)
from movemart.llm.batches import map_partitions

# Header patterns by version. Version 2 adds result code, checksum, location, offset and file name.
# Old crawlers left spaces in URLs, so the URL is everything before the fixed fields. They also
# copied content types verbatim from servers, so these may be blank or have parameters after "; ".
COMMON_FIELDS = r"(?P<url>.+) (?P<ip>\S+) (?P<date>[0-9]{8,14}) (?P<type>(?:\S+; )*\S*)"
HEADER_PATTERNS = {
    1: re.compile(rf"{COMMON_FIELDS} (?P<length>[0-9]+)", re.ASCII),
    2: re.compile(rf"{COMMON_FIELDS} \S+ \S+ \S+ \S+ \S+ (?P<length>[0-9]+)", re.ASCII),
}
FILE_HEADER_PREFIX = "filedesc://"


class Capture(NamedTuple):
    """An archived response, or an unreadable section of a file if ``error`` is set."""

    path: str | None
    offset: int
    error: str | None = None
    url: str | None = None
    ip_address: str | None = None
    captured_at: datetime | None = None
    content_type: str | None = None
    http_headers: bytes | None = None
    payload: bytes | None = None
    payload_digest: str | None = None


CAPTURE_SCHEMA = """path string, offset long, error string, url string, ip_address string,
    captured_at timestamp, content_type string, http_headers binary, payload binary,
    payload_digest string"""


def read_arc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC files from Spark's ``binaryFile`` source into ``Capture`` rows.

    Records are delimited by their declared lengths, so payloads may contain arbitrary bytes.
    Offsets refer to the decompressed stream. Corrupt input produces a row with ``error`` set:
    parsing resumes at the next valid header after a malformed one, and a truncated file still
    yields its complete records. Null or empty files produce no rows. Only the ``path`` and
    ``content`` columns are used.
    """

    def parse_partition(rows: Iterator[dict]) -> Iterator[Capture]:
        for row in rows:
            yield from _parse_captures(row["path"], open_archive(row["content"]))

    return map_partitions(
        files.select("path", "content"), parse_partition, CAPTURE_SCHEMA
    )


def _parse_captures(path: str | None, stream: BinaryIO) -> Iterator[Capture]:
    version, is_resyncing, offset = 1, False, 0
    try:
        for raw_line in stream:
            offset = stream.tell() - len(raw_line)
            if not (line := raw_line.decode(errors="backslashreplace").strip("\r\n")):
                continue
            if line.startswith(FILE_HEADER_PREFIX):
                version = _version(read_block(stream, int(line.rpartition(" ")[2])))
            elif header := HEADER_PATTERNS[version].fullmatch(line):
                is_resyncing = False
                yield _build_capture(
                    path, offset, header, read_block(stream, int(header["length"]))
                )
            elif not is_resyncing:
                is_resyncing = True
                yield Capture(path, offset, f"not a header line of version {version}")
    except READ_ERRORS as error:
        yield Capture(path, offset, str(error))


def _version(version_block: bytes) -> int:
    version = int(version_block.partition(b" ")[0])
    if version not in HEADER_PATTERNS:
        raise ValueError(f"unknown version {version}")
    return version


def _build_capture(
    path: str | None, offset: int, header: re.Match, block: bytes
) -> Capture:
    url, ip_address, date = header.group("url", "ip", "date")
    content_type = header["type"] or None
    try:
        captured_at = datetime.fromisoformat(f"{date[:8]}T{date[8:]:0<6}").replace(
            tzinfo=UTC
        )
    except ValueError:
        return Capture(path, offset, f"impossible date {date}")
    headers, payload = split_http(block)
    return Capture(
        path,
        offset,
        None,
        url,
        ip_address,
        captured_at,
        content_type,
        headers,
        payload,
        digest(payload),
    )
