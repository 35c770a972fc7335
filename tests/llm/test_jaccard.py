"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from movemart.llm.jaccard import crowds
from movemart.llm.jaccard.join import (
    drop_near_duplicates,
    group_near_duplicates,
    jaccard_join,
)
from movemart.llm.jaccard.shingles import compute_shingle_sets
from movemart.llm.jaccard.sketches import SimilarityConfig, get_size_band
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    with_clashing_columns,
    split_words,
)


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_groups(texts: list, similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = [
        set(map(hash, get_shingles(text, similarity.shingle_words))) for text in texts
    ]
    labels = np.arange(len(texts))
    for (a, set_a), (b, set_b) in itertools.combinations(enumerate(shingle_sets), 2):
        if set_a and labels[a] != labels[b]:
            if 100 * len(set_a & set_b) >= similarity.percent * len(set_a | set_b):
                labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return [(n, len(shingle_sets[n]), int(labels[n])) for n in range(len(texts))]


def make_edge_case_corpus() -> list:
    """Build near-threshold clusters of varied sizes, a chain, boilerplate and band edge cases."""
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE TWO three", "É", "é"]
    for cluster_id in range(60):
        original = generate_text(
            cluster_id, rng.choice([6, 9, 14, 30, 62, 68, 75, 125, 135, 260])
        )
        cluster_size = rng.choice([2, 2, 3, 8, 9, 25])
        texts += [
            edited(original, rng.randrange(5), (cluster_id, n))
            for n in range(cluster_size)
        ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(chain_words[:length]) for length in range(1, 90, 3)]
    texts += [
        f"{generate_text('footer', 50)} {generate_text(('own', n), n % 20)}"
        for n in range(60)
    ]
    rng.shuffle(texts)
    return texts


@given(st.lists(st.none() | st.text("aAbéÉ \n\x0b\x1c\u00a0", max_size=40), min_size=1))
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hash_sets = [
        set(hashes) for hashes in compute_shingle_sets(pa.array(["x y", *texts])[1:], 3)
    ]
    shingle_sets = [get_shingles(text, 3) for text in texts]
    for (hashes_a, shingles_a), (hashes_b, shingles_b) in itertools.product(
        zip(hash_sets, shingle_sets), repeat=2
    ):
        assert len(hashes_a & hashes_b) == len(shingles_a & shingles_b)


@given(
    st.integers(1, 600),
    st.integers(0, 90),
    st.integers(0, 90),
    st.sampled_from([30, 80, 100]),
)
@settings(deadline=None, max_examples=500)
def test_sketches_never_overestimate_symmetric_difference(
    shared, only_a, only_b, percent
):
    similarity = SimilarityConfig(percent)
    tokens = np.random.default_rng(shared).integers(0, 2**64, 780, np.uint64)
    tokens_a = tokens[: only_a + shared]
    tokens_b = tokens[only_a : only_a + shared + only_b]
    band = get_size_band(max(len(tokens_a), len(tokens_b)))
    difference = only_a + only_b
    xor_bits = (similarity.bits(tokens_a, band) ^ similarity.bits(tokens_b, band)).view(
        np.uint8
    )
    assert np.unpackbits(xor_bits).sum() <= difference
    keys = [set(similarity.block_keys(tokens, band)) for tokens in (tokens_a, tokens_b)]
    assert len(keys[0] - keys[1]) <= difference
    if 100 * shared >= percent * (shared + difference):
        assert band in similarity.bands(len(tokens_a))
        assert difference <= similarity.allowance(len(tokens_a), band)


@pytest.mark.parametrize(
    ("session", "similarity"),
    [("spark_at_scale", SimilarityConfig()), ("spark", SimilarityConfig(45, 2))],
)
def test_groups_match_brute_force(request, session, similarity):
    texts = make_edge_case_corpus()
    groups_df = group_near_duplicates(
        documents(request.getfixturevalue(session), texts), similarity
    )
    expected = brute_force_groups(texts, similarity)
    assert (
        collect_sorted_rows(groups_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_join_returns_all_similar_set_pairs_and_one_edge_per_duplicate(spark):
    texts = make_edge_case_corpus()
    first_ids = {}
    expected = []
    for doc_id, shingles in enumerate(frozenset(get_shingles(text)) for text in texts):
        if shingles and first_ids.setdefault(shingles, doc_id) != doc_id:
            expected.append((first_ids[shingles], doc_id, 1.0))
    for (set_a, a), (set_b, b) in itertools.combinations(first_ids.items(), 2):
        if 100 * len(set_a & set_b) >= 80 * len(set_a | set_b):
            expected.append((a, b, len(set_a & set_b) / len(set_a | set_b)))
    assert_same_rows(
        collect_sorted_rows(jaccard_join(documents(spark, texts))), expected
    )


def test_large_similar_clusters_with_overlapping_edits_match_brute_force(spark):
    originals = [
        generate_text("crowd", 150),
        edited(generate_text("crowd", 150), 5, "second"),
    ]
    texts = [edited(originals[n % 2], 1 + n % 5, n) for n in range(1500)]
    groups_df = group_near_duplicates(documents(spark, texts))
    expected = brute_force_groups(texts, SimilarityConfig())
    assert (
        collect_sorted_rows(groups_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_comparisons_scale_linearly_with_near_duplicate_cluster_size(
    spark, monkeypatch
):
    pair_counts, original_verify = [], crowds.verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(crowds, "verify", verify_spy)
    texts = [edited(generate_text("crowd", 150), n % 4, n) for n in range(6000)]
    assert set(
        collect_sorted_rows(
            group_near_duplicates(documents(spark, texts)), "component_id"
        )
    ) == {(0,)}
    assert 0 < sum(pair_counts) < 2 * len(texts)


def test_keeps_one_row_per_group_with_edge_case_input(spark):
    long_text = generate_text("long", 120_000)
    words = generate_text("tie", 14).split()
    rows = [
        (7, long_text),
        (3, edited(long_text, 500, 0)),
        # Sharing 8 of 10 shingles is exactly at the threshold; 7 of 9 is below it.
        (10, " ".join(words)),
        (11, " ".join(words[:12])),
        (12, generate_text("below", 13)),
        (13, generate_text("below", 11)),
        (20, "Delivered twice"),
        (20, "Delivered twice"),
        (20, "The same id but another text"),
        (None, "delivered  TWICE"),
        (None, "Without an id"),
        (30, None),
        (31, None),
        (32, " "),
    ]
    ids, texts = zip(*rows, strict=True)
    docs_df = documents(spark, list(texts), ids)
    docs_df = with_clashing_columns(
        docs_df, "document", "text_hash", "component_id", "_rank"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        3,
        10,
        12,
        13,
        20,
        20,
        30,
        31,
        32,
    ]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert collect_sorted_rows(group_near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError, match="percentage"):
        SimilarityConfig(0.8)
