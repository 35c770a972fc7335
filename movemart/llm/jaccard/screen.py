"""Corpus sketching, with a prefilter that prunes texts whose blocks rule out any match."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_hexdigest

from movemart.functions.columns import named_columns
from movemart.llm.batches import replace_columns
from movemart.llm.jaccard.shingles import compute_shingle_sets
from movemart.llm.jaccard.sketches import BAND_MASK, SimilarityConfig, get_size_band
from movemart.operators.joins import salted_join
from movemart.sinks.folders import stage

PROFILE_SCHEMA = """size long, band int, digest string, shingles array<long>,
    sketches array<struct<band: int, needed: int, blocks: array<long>, bits: array<long>>>"""


def profile_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace ``text`` in (doc_id, text_hash, text) with its shingle profile (``PROFILE_SCHEMA``).

    A block unique to one text differs in every comparison, so a text with more unique blocks than
    its allowed symmetric difference has no match in that band. This prunes most of a corpus without
    generating pairs. Only the remaining texts get ``shingles`` and ``sketches``; each sketch stores
    the number of shared blocks ``needed`` for a match. Identical sets have the same ``digest``,
    which is null for the empty set.

    Shingles are computed twice because storing them would take more space than the texts.
    """

    def profile_batch(
        batch: pa.Array, unique_block_counts: pa.Array
    ) -> Iterator[tuple]:
        sets = compute_shingle_sets(batch, similarity.shingle_words)
        for shingles, band_counts in zip(
            sets, unique_block_counts.to_pylist(), strict=True
        ):
            yield _build_profile(shingles, dict(band_counts or ()), similarity)

    counts = stage(_count_unique_blocks(texts, similarity))
    with_counts = salted_join(texts, counts, "text_hash", "left", spread_by="doc_id")
    return replace_columns(
        with_counts, ["text", "own_blocks"], profile_batch, PROFILE_SCHEMA
    )


def _count_unique_blocks(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count the blocks unique to each text, per band. Every aggregation uses a map-side combine."""

    def compute_block_keys(batch: pa.Array) -> Iterator[tuple]:
        for shingles in compute_shingle_sets(batch, similarity.shingle_words):
            keys = [
                similarity.block_keys(shingles, b)
                for b in similarity.bands(len(shingles))
            ]
            yield (np.concatenate(keys) if keys else None,)

    return (
        replace_columns(
            texts.select("text_hash", "text"),
            ["text"],
            compute_block_keys,
            "blocks array<long>",
        )
        .selectExpr("text_hash", "explode(blocks) AS block")
        .groupBy("block")
        .agg(*named_columns(first="min(text_hash)", last="max(text_hash)"))
        .filter("first = last")
        .groupBy(*named_columns(text_hash="first", band=f"int(block & {BAND_MASK})"))
        .count()
        .groupBy("text_hash")
        .agg(
            *named_columns(
                own_blocks="map_from_entries(collect_list(struct(band, count)))"
            )
        )
    )


def _build_profile(
    shingles: np.ndarray,
    unique_block_counts: dict[int, int],
    similarity: SimilarityConfig,
) -> tuple:
    size, sketches = len(shingles), []
    for band in similarity.bands(size):
        max_diff = similarity.allowance(size, band)
        if unique_block_counts.get(band, 0) <= max_diff:
            keys = similarity.block_keys(shingles, band)
            sketches.append(
                (band, len(keys) - max_diff, keys, similarity.bits(shingles, band))
            )
    digest = xxh3_128_hexdigest(shingles.tobytes()) if size else None
    output_shingles = shingles.view(np.int64) if sketches else None
    return size, get_size_band(size), digest, output_shingles, sketches or None
