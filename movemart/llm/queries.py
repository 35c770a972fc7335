"""Queries that run the corpus operators with default settings on the tables in a directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from movemart.llm.archives.arc import read_arc
from movemart.llm.archives.convert import to_warc_records
from movemart.llm.archives.warc import stream_warc, write_warc
from movemart.llm.fingerprints import build_merkle_tree
from movemart.llm.jaccard.join import group_near_duplicates
from movemart.llm.line_dedup import drop_boilerplate
from movemart.llm.mixing import plan_repetitions
from movemart.llm.personal_data import (
    SEED_RECOGNISERS,
    find_personal_data,
    mask_personal_data,
)
from movemart.llm.quality import METRIC_COLUMNS, judge_quality
from movemart.llm.tokens.codec import Codec
from movemart.llm.tokens.counts import count_tokens
from movemart.llm.tokens.encoding import load_codec, round_trip
from movemart.llm.url_filter import Rule, RuleTrie, apply_url_rules
from movemart.operators.ordered import nulls_last, row_number, scan

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table (page_id, url, html)."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def load_default_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> Codec:
    """Load the multilingual codec, by default from the local directory in $TOKENIZER_DIR."""
    vocab_dir = tokenizer_dir or f"file:{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    return load_codec(spark, f"{vocab_dir}/{RANKS_FILE}")


def build_default_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources_df = scan(
        docs.select("source").distinct(), [], nulls_last("source"), rank=row_number()
    )
    return sources_df.selectExpr("source", "(rank - 1) % 3 + 1 AS weight")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted mix the size of the corpus."""
    docs = read_documents(spark, data_dir)
    return plan_repetitions(docs, build_default_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repetitions AS taken",
        "repetitions",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using five-word shingles and a Jaccard similarity of at least 0.8."""
    groups_df = group_near_duplicates(read_documents(spark, data_dir))
    return groups_df.select("doc_id", "n_shingles", "component_id", "component_size")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle tree, with the root hash as its fingerprint."""
    trees_df = read_documents(spark, data_dir).select(
        "doc_id", build_merkle_tree("text").alias("tree")
    )
    return trees_df.selectExpr("doc_id", "tree.root AS fingerprint", "tree")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the validated spans."""

    def serialise_spans(spans: str) -> str:
        by_kind = ", ".join(
            f"filter({spans}, span -> span.kind = '{kind}')"
            for kind in SEED_RECOGNISERS
        )
        span_expr = "concat_ws(':', span.kind, span.start, span.end)"
        return f"array_join(transform(concat({by_kind}), span -> {span_expr}), ',')"

    spans_df = find_personal_data(read_documents(spark, data_dir))
    count_template = "bigint(size(filter(seeds, span -> span.kind = '{0}'))) AS n_{0}"
    return spans_df.selectExpr(
        "*", "filter(spans, span -> span.is_seed) AS seeds"
    ).selectExpr(
        "doc_id",
        *map(count_template.format, SEED_RECOGNISERS),
        f"sha2({serialise_spans('seeds')}, 256) AS base_sha256",
        f"{serialise_spans('spans')} AS spans",
        "bigint(size(spans) - size(seeds)) AS n_discovered",
    )


def masked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII masked."""
    masked_df = mask_personal_data(read_documents(spark, data_dir))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def converted_archives(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Convert the ARC files in ``data_dir`` to WARC files in the new directory ``output_dir/warc``.

    Returns the record headers, read back from the written files.
    """
    warc_dir = f"{output_dir}/warc"
    archives_df = spark.read.load(
        data_dir, "binaryFile", pathGlobFilter="*.{arc,arc.gz}"
    )
    write_warc(to_warc_records(read_arc(archives_df)), warc_dir)
    return stream_warc(spark, warc_dir).drop("http_headers", "payload")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    pages_df = read_pages(spark, data_dir).select("page_id", "url")
    return apply_url_rules(pages_df, RuleTrie(URL_RULES)).drop("url")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    cleaned_df = drop_boilerplate(read_documents(spark, data_dir))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_dropped_lines")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filters."""
    quality_df = judge_quality(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the documents with token counts and the segment trees for incremental updates."""
    return count_tokens(
        read_documents(spark, data_dir), load_default_codec(spark, tokenizer_dir)
    )


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, with checksums of the ids and the decoded bytes."""
    codec = load_default_codec(docs.sparkSession, tokenizer_dir)
    return round_trip(docs.select("doc_id", "text"), codec).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its ids and the decoded bytes."""
    return tokenize(read_documents(spark, data_dir), tokenizer_dir).drop("token_ids")
