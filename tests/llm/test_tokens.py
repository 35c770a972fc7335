"""Tests comparing byte-level BPE with tiktoken, and incremental token counts with full recounts."""

import base64
import hashlib
import os
import random
import struct
import sys
import unicodedata
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from movemart.llm.queries import RANKS_FILE, read_documents, token_checksums
from movemart.llm.tokens import segment_tree
from movemart.llm.tokens.codec import SPLIT_PATTERN, Codec
from movemart.llm.tokens.counts import apply_edit_log, count_tokens
from movemart.llm.tokens.encoding import decode_ids, encode_texts
from movemart.llm.tokens.rank_queue import RankQueue
from movemart.llm.tokens.segment_tree import SegmentTree
from movemart.sinks.folders import stage
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.text("  \n\t'''sretl1.é引🚚\u00a0", max_size=60)
EDIT_LOG_SCHEMA = "doc_id long, sequence long, start long, end long, replacement string"


@pytest.fixture(scope="module")
def listing() -> str:
    return Path(os.environ["TOKENIZER_DIR"], RANKS_FILE).read_text()


@pytest.fixture(scope="module")
def codec(listing) -> Codec:
    return Codec.from_listing(listing)


@pytest.fixture(scope="module")
def expected_ids(listing):
    entries = map(str.split, listing.splitlines())
    return make_encoder({base64.b64decode(token): int(rank) for token, rank in entries})


def make_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@given(st.lists(st.tuples(st.integers(0, 999), st.integers(0, 9))))
def test_queue_drains_in_rank_then_position_order(entries):
    queue = RankQueue(1000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)
    assert list(queue.drain()) == []


@given(st.text() | EDGE_CASE_TEXT_STRATEGY)
@settings(deadline=None, max_examples=500)
def test_token_ids_match_tiktoken_for_arbitrary_text(codec, expected_ids, text):
    assert codec.encode(text) == pack_token_ids(expected_ids(text))
    assert codec.decode(expected_ids(text)) == text.encode()


def test_splitting_matches_tiktoken_for_all_assigned_characters(codec, expected_ids):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = (
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    )
    text = "".join(f"{character}'s " for character in assigned)
    assert codec.encode(text) == pack_token_ids(expected_ids(text))


@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", max_size=150),
)
@settings(deadline=None)
def test_handles_merges_that_create_lower_rank_pairs(tokens, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + n for n, token in enumerate(tokens)
    }
    assert Codec(ranks).encode(text) == pack_token_ids(make_encoder(ranks)(text))


def test_encodes_very_long_pre_tokens(codec, expected_ids):
    for text in (
        "a" * 100_001,
        generate_text(0, 20_000).replace(" ", ""),
        " " * 50_000 + "x",
    ):
        assert codec.encode(text) == pack_token_ids(expected_ids(text))


def test_sample_corpus_checksums_match_tiktoken(spark, sample_data, expected_ids):
    texts = collect_sorted_rows(
        read_documents(spark, sample_data("0.01")), "doc_id", "text"
    )
    assert collect_sorted_rows(token_checksums(spark, sample_data("0.01"))) == [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(b).hexdigest()
                for b in (pack_token_ids(ids), text.encode())
            ),
        )
        for doc_id, text in texts
        for ids in [expected_ids(text)]
    ]


def test_edge_case_rows_round_trip(spark, codec):
    texts = [*EDGE_CASE_TEXTS, "one", "word " * 600_000]
    ids = [None, *range(1, 10), 4, 10]
    docs = with_clashing_columns(documents(spark, texts, ids), "token_ids", "Decoded")
    decoded = decode_ids(encode_texts(docs, codec), codec)
    expected = [
        (n, (text or "").encode(), "theirs") for n, text in zip(ids, texts, strict=True)
    ]
    assert collect_sorted_rows(decoded, "doc_id", "decoded", "`a.b c`") == sort_rows(
        expected
    )
    assert collect_sorted_rows(encode_texts(docs.limit(0), codec)) == []


def test_invalid_utf8_is_encoded_as_replacement_character(spark, codec):
    # The 0xFF byte deliberately makes this string invalid UTF-8.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_sorted_rows(decode_ids(encode_texts(docs, codec), codec)) == [
        ("a\ufffdb".encode(),)
    ]


def test_unknown_ids_decode_to_null_and_incomplete_vocabulary_is_rejected(spark, codec):
    rows = [(0, None), (1, [-1]), (2, [10**6]), (3, [64, None]), (4, [64]), (5, [])]
    df = spark.createDataFrame(rows, "n int, token_ids array<int>").coalesce(1)
    assert [row[1] for row in collect_sorted_rows(decode_ids(df, codec))] == [
        None
    ] * 4 + [b"a", b""]
    with pytest.raises(ValueError, match="256 bytes"):
        Codec({b"a": 0})


@given(
    EDGE_CASE_TEXT_STRATEGY,
    st.lists(
        st.tuples(st.integers(0, 80), st.integers(0, 20), EDGE_CASE_TEXT_STRATEGY),
        max_size=8,
    ),
)
@settings(deadline=None, max_examples=1000)
def test_segment_tree_with_small_leaves_matches_recount_after_edits(codec, text, edits):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segment_tree, "LEAF_CHARS", 3)
        tree = SegmentTree.of(text, codec.count)
        for start, length, replacement in edits:
            start, end = min(start, len(text)), min(start + length, len(text))
            tree.replace(text, start, end, replacement, codec.count)
            text = text[:start] + replacement + text[end:]
            assert (tree.chars[1], tree.total) == (len(text), codec.count(text))


def test_edits_to_long_text_reencode_only_nearby_characters(codec, expected_ids):
    rng = random.Random(0)
    text = generate_text("long", 50_000)
    tree = SegmentTree.of(text, codec.count)
    for _ in range(200):
        start = rng.randrange(len(text) - 5)
        assert tree.replace(text, start, start + 5, "it's ", codec.count) < 800
        text = text[:start] + "it's " + text[start + 5 :]
    assert tree.total == len(expected_ids(text))


@pytest.mark.parametrize("per_pass", [1, 100])
def test_edit_log_with_edge_cases_updates_stored_counts(
    spark_at_scale, codec, expected_ids, per_pass
):
    texts = [
        "hello world",
        "hello world",
        None,
        None,
        "untouched",
        "gone",
        "word " * 200_000,
    ]
    docs = documents(spark_at_scale, texts, [1, 1, 2, 3, None, 5, 6])
    stored = stage(
        count_tokens(with_clashing_columns(docs, "n_tokens", "edits"), codec)
    )
    edit_log = [
        (1, 2, 0, 3, "Bye"),
        (1, 1, 0, 0, "Oh "),
        (1, 1, 0, 0, "Oh "),
        (1, 3, None, None, "!"),
        (2, None, -5, 99, "new"),
        (5, 1, 0, 99, None),
        (6, 1, 500_000, 0, "x"),
        (None, 1, 0, 1, "lost"),
        (9, 1, 0, 1, "lost"),
    ]
    updated = apply_edit_log(
        stored,
        spark_at_scale.createDataFrame(edit_log, EDIT_LOG_SCHEMA),
        codec,
        per_pass,
    )
    assert set(updated.columns) == {*stored.columns, "reencoded_chars"}
    rows = collect_sorted_rows(updated, "doc_id", "text", "n_tokens", "reencoded_chars")
    long_text = "word " * 100_000 + "x" + "word " * 100_000
    expected = ["untouched", *["Byehello world!"] * 2, "new", None, "", long_text]
    assert [row[1] for row in rows] == expected
    assert all(
        n_tokens == len(expected_ids(text)) and n_reencoded < 600
        for _, text, n_tokens, n_reencoded in rows
    )
    assert collect_sorted_rows(count_tokens(docs.limit(0), codec)) == []


def test_count_tokens_rejects_unsupported_split_pattern(spark):
    with pytest.raises(ValueError, match="split pattern"):
        count_tokens(documents(spark, []), Codec(SINGLE_BYTE_RANKS, r"(?s).+"))
