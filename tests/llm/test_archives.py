"""Tests for ARC and WARC files. All archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import json
import random
import uuid
import zlib
from pathlib import Path

import pytest

from movemart.llm.archives.arc import read_arc
from movemart.llm.archives.convert import to_warc_records
from movemart.llm.archives.warc import read_warc, write_warc
from movemart.sinks.folders import stage
from tests.compare import largest_task_share, collect_sorted_rows
from tests.llm.corpus import with_clashing_columns

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HEADER_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nhttp://a/ 192.0.2.1 19961104142103 text/html 3\n\x00\xff\x1f\x8b"


def make_arc_record(
    url: str, block: bytes, version: int = 1, date: str = "19961104142103"
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 a.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} text/plain{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_header(version: int = 1) -> bytes:
    return make_arc_record(
        "filedesc://a.arc", b"%d 0 Test\nURL IP-address ...\n" % version, version
    )


def make_arc_files_df(spark, *contents: bytes | None):
    rows = [(f"{n}.arc", content) for n, content in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, content binary")


def gzip_members(file: Path) -> list[bytes]:
    members, remaining = [], file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    return members


@pytest.fixture
def convert(spark_at_scale, output_dir):
    """Convert ARC files to WARC and read back all records except ``warcinfo``."""

    def round_trip(*contents: bytes | None, **kwargs):
        files_df = with_clashing_columns(
            make_arc_files_df(spark_at_scale, *contents), "payload", "error"
        )
        write_warc(to_warc_records(read_arc(files_df), **kwargs), output_dir)
        return read_warc(spark_at_scale, output_dir).filter(
            "NOT record_type <=> 'warcinfo'"
        )

    return round_trip


@pytest.mark.parametrize(("version", "pack"), [(1, bytes), (2, gzip.compress)])
def test_round_trip_preserves_payloads_for_both_arc_versions(convert, version, pack):
    blocks = {
        "http://a/x y 1": HTTP + HEADER_LIKE_PAYLOAD,
        "dns:a": b"a. 60 IN A 192.0.2.1",
        "http://é/": HTTP,
    }
    parts = [
        make_arc_header(version),
        *(make_arc_record(*entry, version) for entry in blocks.items()),
    ]
    records_df = convert(b"".join(map(pack, parts)))
    assert collect_sorted_rows(
        records_df, "target_uri", "content_type", "http_headers", "payload"
    ) == [
        ("dns:a", "text/plain", b"", b"a. 60 IN A 192.0.2.1"),
        (
            "http://a/x%20y%201",
            "application/http;msgtype=response",
            HTTP,
            HEADER_LIKE_PAYLOAD,
        ),
        ("http://é/", "application/http;msgtype=response", HTTP, b""),
    ]
    for row in records_df.collect():
        assert (row.error, row.record_type, row.date) == (
            None,
            "response",
            "1996-11-04T14:21:03Z",
        )
        assert (
            row.payload_digest
            == base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        )
        assert uuid.UUID(row.record_id.strip("<>")).version == 8


@pytest.mark.parametrize("version", [1, 2])
def test_parses_blank_and_parameterized_content_types(spark, version):
    mime_types = [b"text/html; charset=latin1; level=1", b"text/html;", b""]
    records = [
        make_arc_record("a:1", HEADER_LIKE_PAYLOAD, version).replace(
            b"text/plain", mime
        )
        for mime in mime_types
    ]
    captures = read_arc(
        make_arc_files_df(spark, make_arc_header(version) + b"".join(records))
    ).collect()
    assert [
        (row.error, row.url, row.content_type, row.payload) for row in captures
    ] == [
        (None, "a:1", mime.decode() or None, HEADER_LIKE_PAYLOAD) for mime in mime_types
    ]


def test_writes_one_gzip_member_per_record_regardless_of_size(convert, output_dir):
    payload = b"x" * (2**24 + 5)
    records_df = convert(
        make_arc_header()
        + make_arc_record("a:1", payload)
        + make_arc_record("a:2", b"short")
    )
    assert collect_sorted_rows(records_df.selectExpr("length(payload)")) == [
        (5,),
        (len(payload),),
    ]
    members_per_file = [
        gzip_members(file) for file in Path(output_dir).glob("*.warc.gz")
    ]
    assert all(
        b"WARC-Type: warcinfo" in members[0] for members in members_per_file if members
    )
    for member in (
        member for members in members_per_file for member in members if member
    ):
        header, _, body = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(body) - 4))


@pytest.mark.parametrize("payload_bytes", [20, 9_000, 150_000])
def test_splits_partition_into_files_of_bounded_size(spark, output_dir, payload_bytes):
    num_records = 600_000 // (payload_bytes + 400)
    payloads = [random.Random(n).randbytes(payload_bytes) for n in range(num_records)]
    captures_df = read_arc(
        make_arc_files_df(
            spark, b"".join(make_arc_record("a:1", block) for block in payloads)
        )
    )
    write_warc(
        to_warc_records(captures_df).repartition(1), output_dir, file_bytes=100_000
    )
    archives = list(Path(output_dir).glob("*.warc.gz"))
    _, *full_sizes = sorted(file.stat().st_size for file in archives)
    assert full_sizes and all(
        100_000 <= size < 102_500 + payload_bytes for size in full_sizes
    )
    for members in map(gzip_members, archives):
        assert [
            i for i, member in enumerate(members) if b"WARC-Type: warcinfo" in member
        ] == [0]
    responses_df = read_warc(spark, output_dir).filter("NOT record_type <=> 'warcinfo'")
    assert collect_sorted_rows(responses_df, "payload", "error") == [
        (block, None) for block in sorted(payloads)
    ]


def test_duplicate_payloads_become_revisits_of_earliest_capture(convert):
    records_df = convert(
        make_arc_record("a:late", HTTP + b"same", date="19990101")
        + make_arc_record("a:tiny", HTTP + b"x"),
        make_arc_record("a:early", HTTP + b"same", date="199701011230")
        + make_arc_record("a:tiny", HTTP + b"x"),
        min_bytes=4,
    )
    early, late, *tiny = records_df.orderBy("target_uri").collect()
    assert [row.record_type for row in (early, *tiny)] == ["response"] * 3
    assert (late.record_type, late.http_headers, late.payload) == ("revisit", HTTP, b"")
    assert (late.refers_to, late.payload_digest) == (
        early.record_id,
        early.payload_digest,
    )
    assert (late.refers_to_uri, late.refers_to_date) == (
        "a:early",
        "1997-01-01T12:30:00Z",
    )


def test_deduplicates_many_identical_captures_without_skew(cluster):
    records_df = to_warc_records(
        read_arc(
            stage(make_arc_files_df(cluster, make_arc_record("a:1", b"same") * 4000))
        )
    )
    assert collect_sorted_rows(records_df.groupBy("record_type").count()) == [
        ("response", 1),
        ("revisit", 3999),
    ]
    assert collect_sorted_rows(records_df, "record_id") == sorted(
        set(collect_sorted_rows(records_df, "record_id"))
    )
    assert largest_task_share(records_df) < 0.25


def test_reports_corruption_and_keeps_valid_records(convert):
    records = convert(
        make_arc_record("a:1", b"1")
        + b"rubbish\nmore rubbish\n"
        + make_arc_record("a:2", b"2"),
        make_arc_record("a:3", b"3", date="19961399")
        + make_arc_record("a:4", b"4")
        + make_arc_record("a:5", b"55555")[:-4],
        gzip.compress(make_arc_record("a:6", b"6"))
        + gzip.compress(make_arc_record("a:7", b"7"))[:20],
        make_arc_header(3),
        b"",
        None,
    ).collect()
    valid_payloads = sorted(
        row.payload for row in records if row.record_type == "response"
    )
    assert valid_payloads == [b"1", b"2", b"4", b"6"]
    errors = [
        json.loads(row.payload) for row in records if row.record_type == "metadata"
    ]
    assert sorted(error["path"][0] for error in errors) == ["0", "1", "1", "2", "3"]


def test_detects_modified_and_truncated_warc_files(
    spark, convert, output_dir, tmp_path
):
    convert(make_arc_record("a:1", b"original"))
    content = b"".join(
        b"".join(gzip_members(f)) for f in Path(output_dir).glob("*.warc.gz")
    )
    (tmp_path / "changed.warc").write_bytes(content.replace(b"original", b"tampered"))
    (tmp_path / "cut.warc").write_bytes(content[:-8])
    errors = collect_sorted_rows(
        read_warc(spark, str(tmp_path)).select("error").dropna()
    )
    assert errors == [("8 bytes declared, 4 present",), ("block digest differs",)]


def test_empty_input_produces_no_records(convert):
    assert collect_sorted_rows(convert()) == []
