"""Candidate pair generation by joining sketches on block keys, and exact pair verification.

``sets`` are distinct profiles (see ``screen.PROFILE_SCHEMA``) with an ``id``. Pairs have ids
``a < b``.
"""

from pyspark.sql import DataFrame

from movemart.functions.columns import named_columns
from movemart.llm.expressions import total
from movemart.llm.jaccard.sketches import BAND_MASK
from movemart.operators.joins import salted_join
from movemart.sinks.folders import stage

# Buckets with more sets than this are oversized and are not used to generate pairs.
MAX_PAIRWISE_BUCKET_SIZE = 8


def join_blocks(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs and deferred sets. Any other match is between two deferred sets.

    A set shares at least ``needed`` blocks with any match. Oversized buckets may account for some;
    if any are still ``missing``, the pair must share that many small buckets and is found here.
    Sets with none missing are deferred: they have many near-duplicates or are mostly boilerplate.
    """
    sketches = sets.selectExpr("id", "inline(sketches)")
    postings = sketches.selectExpr("id", "explode(blocks) AS block")
    buckets = (
        postings.groupBy("block")
        .agg(*named_columns(members="count(*)"))
        .filter("members > 1")
    )
    shared_postings = stage(
        salted_join(postings, buckets, "block", spread_by="id")
    ).selectExpr("*", f"int(block & {BAND_MASK}) AS band")

    oversized_counts = (
        shared_postings.filter(f"members > {MAX_PAIRWISE_BUCKET_SIZE}")
        .groupBy("id", "band")
        .count()
    )
    missing_counts = stage(
        sketches.join(oversized_counts, ["id", "band"], "left").selectExpr(
            "id", "band", "needed - coalesce(count, 0) AS missing"
        )
    )
    small_buckets = shared_postings.filter(f"members <= {MAX_PAIRWISE_BUCKET_SIZE}")
    candidates = (
        small_buckets.join(small_buckets.selectExpr("block", "id AS other"), "block")
        .filter("id != other")
        .groupBy("id", "band", "other")
        .count()
        .join(missing_counts, ["id", "band"])
        .filter("missing BETWEEN 1 AND count")
    )
    return select_distinct_pairs(candidates, "id", "other"), sets.join(
        missing_counts.filter("missing <= 0"), "id", "left_semi"
    )


def select_distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return the distinct unordered pairs from two columns."""
    pair_exprs = (
        f"least({left_col}, {right_col}) AS a",
        f"greatest({left_col}, {right_col}) AS b",
    )
    return df.selectExpr(*pair_exprs).distinct()


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that meet the similarity threshold, with their ``jaccard`` index.

    Pairs are prefiltered by the Hamming distance of their sketches before shingles are joined in.
    """
    sketch_expr = (
        "struct(size, band, map_from_arrays(sketches.band, sketches.bits) AS bits)"
    )
    bits_template = "try_element_at({}.bits, greatest(one.band, two.band))"
    xor_expr = f"zip_with({bits_template.format('one')}, {bits_template.format('two')}, (x, y) -> x ^ y)"
    candidates = join_pair_values(stage(pairs), sets, sketch_expr).filter(
        f"{100 + percent} * {total(xor_expr, 'bit_count(item)')}"
        f" <= {100 - percent} * (one.size + two.size)"
    )
    size_exprs = (
        "bigint(size(array_intersect(one, two))) AS shared",
        "size(one) + size(two) AS summed",
    )
    return (
        join_pair_values(stage(candidates.select("a", "b")), sets, "shingles")
        .selectExpr("a", "b", *size_exprs)
        .filter(f"100 * shared >= {percent} * (summed - shared)")
        .selectExpr("a", "b", "shared / (summed - shared) AS jaccard")
    )


def join_pair_values(pairs: DataFrame, sets: DataFrame, value_expr: str) -> DataFrame:
    """Look up ``value_expr`` for both sets in each pair, as columns ``one`` and ``two``."""
    values = sets.selectExpr("id", value_expr)
    joined = salted_join(pairs, values.toDF("a", "one"), "a", spread_by="b")
    return salted_join(
        joined, values.toDF("b", "two"), "b", spread_by="a", sample_from=pairs
    )
