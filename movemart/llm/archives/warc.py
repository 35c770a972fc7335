"""Reader and writer for WARC 1.1 files with one gzip member per record."""

import gzip
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from movemart import files
from movemart.llm.archives.blocks import (
    READ_ERRORS,
    digest,
    open_archive,
    open_joined_stream,
    read_block,
    split_http,
)
from movemart.llm.batches import map_partitions
from movemart.session import run_concurrently

# Maps record columns to their standard WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = f"""path string, error string, {", ".join(f"{column} string" for column in HEADER_FIELDS)},
    payload_digest string, http_headers binary, payload binary"""
RECORD_START = b"WARC/"
EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)
TARGET_FILE_BYTES = 64 * 1024 * 1024
# Spark's sink limits files by row count, so each file's bytes are split across this many rows.
ROWS_PER_FILE = 64


def write_warc(
    records: DataFrame,
    directory: str,
    *,
    file_bytes: int = TARGET_FILE_BYTES,
    compression_level: int = 1,
) -> None:
    """Write ``.warc.gz`` files to a new directory.

    A file is closed at the end of its partition or once a record brings it to ``file_bytes``, so
    that it fits in a reader's memory regardless of partition size.

    Each file starts with a warcinfo record. Null fields are omitted, null payloads are written as
    empty, and null dates default to the write time. Output goes through Spark's text sink, which
    supports any file system and prevents duplicates on task retry. The sink appends a separator
    to every row, so the trailing zero byte of a gzip member is used as that separator.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive.")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress_record(record: dict) -> bytes:
        return gzip.compress(_serialise_record(record, now), compression_level, mtime=0)

    def encode_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for members in _iter_file_parts(rows, compress_record, file_bytes):
            yield (
                (members if members.endswith(b"\0") else members + EMPTY_GZIP_MEMBER)[
                    :-1
                ],
            )

    records = records.select(
        *HEADER_FIELDS, "payload_digest", "http_headers", "payload"
    )
    writer = (
        map_partitions(records, encode_partition, "members binary")
        .selectExpr("string(members)")
        .write
    )
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).text(
        directory, compression="none", lineSep="\0"
    )
    _rename_part_files(records.sparkSession, directory)


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read all records from the plain or gzipped ``.warc`` files (each under 2 GB) in a directory.

    Each row has the source ``path``, the ``HEADER_FIELDS`` columns, ``payload_digest`` without its
    ``sha1:`` prefix, ``http_headers`` and ``payload``. ``error`` is set on a SHA-1 block digest
    mismatch. For a truncated or malformed file, the last row has only ``path`` and ``error``.

    Each file is loaded fully into memory. Use ``stream_warc`` above a few hundred megabytes per file.
    """

    def parse_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            yield from _read_file_rows(row["path"], open_archive(row["content"]))

    archives = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return map_partitions(
        archives.select("path", "content"), parse_partition, RECORD_SCHEMA
    )


def stream_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Like ``read_warc``, but read ``.warc.gz`` files of any size a few megabytes at a time.

    Spark's text source decompresses each file in a single task and splits it at every potential
    record start. The task reassembles the chunks and parses by declared length, so payloads may
    contain arbitrary bytes. Malformed records produce error rows, but corrupt gzip fails the job.
    """

    def parse_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for path, file_rows in groupby(rows, itemgetter("path")):
            chunks = map(itemgetter("piece"), file_rows)
            yield from _read_file_rows(path, open_joined_stream(chunks, RECORD_START))

    chunks_df = spark.read.text(
        directory, lineSep=RECORD_START.decode(), pathGlobFilter="*.warc.gz"
    )
    decoded_path = "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path"
    return map_partitions(
        chunks_df.selectExpr(decoded_path, "binary(value) AS piece"),
        parse_partition,
        RECORD_SCHEMA,
    )


def _iter_file_parts(
    records: Iterator[dict], compress_record: Callable[[dict], bytes], file_bytes: int
) -> Iterator[bytes]:
    """Yield chunks of concatenated gzip members, ``ROWS_PER_FILE`` chunks per output file.

    If large records fill a file in fewer chunks, it is padded with empty gzip members.
    """
    for first_record in records:
        members = [compress_record(_build_warcinfo_record())]
        bytes_written, chunk_count = len(members[0]), 0
        for record in chain([first_record], records):
            members.append(compress_record(record))
            bytes_written += len(members[-1])
            if bytes_written * ROWS_PER_FILE >= (chunk_count + 1) * file_bytes:
                yield b"".join(members)
                members, chunk_count = [], chunk_count + 1
            if bytes_written >= file_bytes:
                yield from [EMPTY_GZIP_MEMBER] * (ROWS_PER_FILE - chunk_count)
                break
        if members:
            yield b"".join(members)


def _build_warcinfo_record() -> dict:
    return {
        "record_type": "warcinfo",
        "record_id": f"<{uuid.uuid4().urn}>",
        "content_type": "application/warc-fields",
        "payload": b"software: movemart\r\nformat: WARC File Format 1.1\r\n",
    }


def _serialise_record(record: dict, default_date: str) -> bytes:
    block = (record.get("http_headers") or b"") + (record["payload"] or b"")
    fields = {name: record.get(column) for column, name in HEADER_FIELDS.items()}
    fields["WARC-Date"] = fields["WARC-Date"] or default_date
    if record.get("payload_digest"):
        fields["WARC-Payload-Digest"] = f"sha1:{record['payload_digest']}"
    if record["record_type"] == "revisit":
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Truncated": "length"}
    fields |= {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value.replace('\n', '%0A')}\r\n"
        for name, value in fields.items()
        if value
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _rename_part_files(spark: SparkSession, directory: str) -> None:
    def rename_part(part: str) -> None:
        files.rename(
            spark,
            f"{directory}/{part}",
            f"{directory}/{part.removesuffix('.txt')}.warc.gz",
        )

    part_files = [
        name for name in files.list_names(spark, directory) if name.endswith(".txt")
    ]
    run_concurrently(spark, [partial(rename_part, part) for part in part_files])


def _read_file_rows(path: str, stream: BinaryIO) -> Iterator[tuple]:
    try:
        for record in _parse_records(stream):
            yield path, *record
    except READ_ERRORS as error:
        yield path, str(error), *[None] * (len(HEADER_FIELDS) + 3)


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(RECORD_START):
            raise ValueError("not the start of a record")
        fields = _parse_header(stream)
        block = read_block(stream, int(fields.get("content-length", -1)))
        algorithm, _, expected = fields.get("warc-block-digest", "").partition(":")
        is_http = fields.get("content-type", "").startswith("application/http")
        yield (
            (
                "block digest differs"
                if algorithm == "sha1" and digest(block) != expected
                else None
            ),
            *(fields.get(name.lower()) for name in HEADER_FIELDS.values()),
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            *(split_http(block) if is_http else (b"", block)),
        )


def _parse_header(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. Indented lines continue the previous field."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields
