"""Tests for streaming WARC reads. All records, including the corrupt ones, are synthetic."""

import gzip
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from movemart.llm.archives.blocks import open_joined_stream
from movemart.llm.archives.warc import read_warc, stream_warc

PAYLOADS = [
    b"",
    b"WARC/",
    b"WARWARC/WARC/1.1\r\n\r\nWARC",
    b"\xef\xbb\xbf\xff\0\r\r\n\n",
    random.Random(0).randbytes(3_000_000),
    b"".join(
        random.Random(1).choices([b"W", b"WAR", b"WARC", b"WARC/", b"/"], k=100_000)
    ),
]


def member(payload: bytes, missing: int = 0) -> bytes:
    header = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d" % (
        len(payload) + missing
    )
    return gzip.compress(b"%b\r\n\r\n%b\r\n\r\n" % (header, payload), 1)


@given(st.lists(st.binary()), st.binary(max_size=3))
def test_joined_stream_concatenates_chunks_with_separator(chunks, separator):
    assert open_joined_stream(chunks, separator).read() == separator.join(chunks)


def test_joined_stream_fetches_chunks_lazily():
    chunks = iter([b"one\n", b"two\n", b"three\n"])
    assert open_joined_stream(chunks, b"-").readline() == b"one\n"
    assert list(chunks) == [b"two\n", b"three\n"]


def test_streaming_read_matches_whole_file_read(spark, tmp_path):
    contents = {
        "a b+c%20.warc.gz": b"".join(map(member, PAYLOADS)),
        "empty.warc.gz": gzip.compress(b""),
        "short.warc.gz": member(b"whole") + member(b"cut", missing=99),
        "stray.warc.gz": member(b"before")
        + gzip.compress(b"junk\n")
        + member(b"after"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    expected = sorted(
        read_warc(session, str(tmp_path)).collect(), key=lambda row: row.path
    )
    assert [row.payload for row in expected] == [
        *PAYLOADS,
        b"whole",
        None,
        b"before",
        None,
    ]
    for partition_bytes in ("1g", "64k"):
        session.conf.set("spark.sql.files.maxPartitionBytes", partition_bytes)
        streamed = stream_warc(session, str(tmp_path)).collect()
        assert sorted(streamed, key=lambda row: row.path) == expected


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert stream_warc(spark, str(tmp_path)).collect() == []


def test_truncated_gzip_fails_the_job(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        member(random.Random(2).randbytes(9000))[:-500]
    )
    with pytest.raises(Exception, match="cut.warc.gz"):
        stream_warc(spark, str(tmp_path)).collect()
