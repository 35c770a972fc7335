"""Tests for running the corpus jobs from the command line."""

import gzip

from movemart.cli import build_parser, main
from movemart.llm.__main__ import JOBS
from movemart.llm.archives.warc import stream_warc
from movemart.llm.queries import read_documents
from movemart.sinks.table import Table


def run_job(name: str, data_dir: str, output_dir: str) -> None:
    main([name, "--data-dir", data_dir, "--output-dir", output_dir], JOBS)


def test_help_lists_every_job():
    help_text = build_parser(JOBS).format_help()
    assert all(name in help_text for name in JOBS)


def test_published_fingerprints_uniquely_identify_texts(spark, sample_data, output_dir):
    run_job("document_fingerprints", sample_data("0.001"), output_dir)
    published_df = Table(spark, f"{output_dir}/document_fingerprints").read()
    fingerprints = dict(published_df.select("doc_id", "fingerprint").collect())
    docs = read_documents(spark, sample_data("0.001")).collect()
    pairs = {(row.text or "", fingerprints[row.doc_id]) for row in docs}
    assert len(pairs) == len(dict(pairs)) == len(set(fingerprints.values()))


def test_published_token_counts_match_encoder(spark, sample_data, output_dir):
    def compute_token_counts(job_name: str) -> dict[int, int]:
        run_job(job_name, sample_data("0.001"), output_dir)
        published_df = Table(spark, f"{output_dir}/{job_name}").read()
        return dict(published_df.select("doc_id", "n_tokens").collect())

    assert (
        compute_token_counts("token_counts")
        == compute_token_counts("token_checksums")
        != {}
    )


def test_converts_arc_directory_to_warc(spark, tmp_path, output_dir):
    # A synthetic single-page crawl, written once uncompressed and once gzipped, dated a year later.
    arc_template = (
        b"filedesc://crawl.arc 0.0.0.0 19990101000000 text/plain 9\n1 0 test\n\n"
        b"http://example.org/ 192.0.2.1 %d0101000000 text/plain 5\nhello\n"
    )
    (tmp_path / "first.arc").write_bytes(arc_template % 1999)
    (tmp_path / "second.arc.gz").write_bytes(gzip.compress(arc_template % 2000))
    run_job("converted_archives", str(tmp_path), output_dir)
    records_df = stream_warc(spark, f"{output_dir}/warc").filter(
        "record_type != 'warcinfo'"
    )
    assert sorted(
        records_df.select("date", "record_type", "payload", "error").collect()
    ) == [
        ("1999-01-01T00:00:00Z", "response", b"hello", None),
        ("2000-01-01T00:00:00Z", "revisit", b"", None),
    ]
