"""Exact matching of the sets in oversized buckets, without an all-pairs comparison.

Sets are re-bucketed by their rare shingles: with shingles sorted rarest first, two matching sets
must share one in their prefixes (the prefix and positional filters of Xiao et al., WWW 2008). Each
set is then compared with a single leader, which merges most near-duplicates into one group. Pairs
within a group cannot change the connected components, so only cross-group pairs remain to verify.
"""

import math

from pyspark.sql import DataFrame

from movemart.functions.columns import named_columns, union_all
from movemart.llm.jaccard.pigeonhole import select_distinct_pairs, verify
from movemart.operators.components import connected_components
from movemart.operators.joins import salted_join
from movemart.sinks.folders import stage

POSTING_COLUMNS = ("shingle", "id", "size", "largest_partner", "centrality")


def all_crowd_links(sets: DataFrame, percent: int) -> DataFrame:
    """Return all matching pairs in ``sets``. Output is quadratic in near-duplicate group size."""
    cross_group = stage(
        _get_cross_group_postings(
            _assign_singleton_groups(stage(_build_prefix_postings(sets, percent)))
        )
    )
    return verify(
        _generate_candidate_pairs(cross_group, stage(_build_probes(cross_group))),
        sets,
        percent,
    )


def connecting_crowd_links(sets: DataFrame, percent: int) -> DataFrame:
    """Return enough matching pairs (a, b) to preserve the connected components of ``sets``.

    Leader comparison repeats while the pending pairs outnumber the postings and the previous round
    at least halved them. Whichever condition ends the loop, all pending pairs are then verified.
    """
    postings = stage(_build_prefix_postings(sets, percent))
    grouped = _assign_singleton_groups(postings)
    matches = []
    posting_count = postings.count()
    prev_pair_count = math.inf
    while True:
        cross_group = stage(_get_cross_group_postings(grouped))
        probes = stage(_build_probes(cross_group))
        [pair_count] = probes.selectExpr("coalesce(sum(partners), 0)").first()
        if pair_count <= posting_count or 2 * pair_count > prev_pair_count:
            return union_all(
                [
                    *matches,
                    verify(
                        _generate_candidate_pairs(cross_group, probes), sets, percent
                    ),
                ]
            )
        matches.append(
            stage(verify(_generate_leader_pairs(cross_group), sets, percent))
        )
        grouped = stage(_reassign_groups(cross_group, union_all(matches)))
        prev_pair_count = pair_count


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build a posting for each shingle that could be the rarest one its set shares with a match.

    In that case the intersection size is at most ``overlap``, which bounds the other set's size.
    A set whose rarest shingles are frequent has few unique edits, which makes it a good leader.
    """
    postings = sets.selectExpr("id", "size", "explode(shingles) AS shingle")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(*named_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    overlap_expr = (
        "bigint(row_number() OVER (PARTITION BY id ORDER BY holders DESC, shingle))"
    )
    return (
        salted_join(postings, shared_shingles, "shingle", spread_by="id")
        .selectExpr("*", f"{overlap_expr} AS overlap")
        .filter(f"100 * overlap >= {percent} * size")
        .selectExpr(
            "*",
            f"overlap * {100 + percent} DIV {percent} - size AS largest_partner",
            "sum(holders) OVER (PARTITION BY id) AS centrality",
        )
        .select(*POSTING_COLUMNS)
    )


def _get_cross_group_postings(grouped: DataFrame) -> DataFrame:
    """Return the postings of shingles that occur in more than one group.

    ``is_stray`` flags postings outside the largest group that contains the shingle.
    """
    largest_group = "max(struct(group_size, group)).group"
    buckets = (
        grouped.groupBy("shingle")
        .agg(*named_columns(main=largest_group, is_mixed="min(group) < max(group)"))
        .filter("is_mixed")
    )
    joined = salted_join(grouped, buckets, "shingle", spread_by="id")
    return joined.selectExpr(*POSTING_COLUMNS, "group", "group != main AS is_stray")


def _build_probes(postings: DataFrame) -> DataFrame:
    """Join each ``is_stray`` posting to its compatible set sizes and their candidate counts."""
    size_stats = postings.groupBy("shingle", "size").agg(
        *named_columns(partners="count(*)", reach="max(largest_partner)")
    )
    probe_postings = postings.filter("is_stray").selectExpr(
        "shingle", "struct(id, size, largest_partner, group) AS stray"
    )
    return salted_join(probe_postings, size_stats, "shingle", spread_by="stray").filter(
        "size <= stray.largest_partner AND stray.size <= reach"
    )


def _generate_candidate_pairs(postings: DataFrame, probes: DataFrame) -> DataFrame:
    candidates = salted_join(
        postings, probes, ["shingle", "size"], spread_by="id"
    ).filter(
        "group != stray.group AND stray.size <= largest_partner AND (NOT is_stray OR id < stray.id)"
    )
    return select_distinct_pairs(candidates, "id", "stray.id")


def _generate_leader_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with the leader of its bucket that has the most ``is_stray`` postings.

    A bucket's leader is the ``is_stray`` posting with the highest centrality.
    """
    leaders = (
        postings.filter("is_stray")
        .groupBy("shingle")
        .agg(
            *named_columns(
                strays="count(*)", leader="max(struct(centrality, id, group))"
            )
        )
    )
    leader_pairs = (
        salted_join(postings, leaders, "shingle", spread_by="id")
        .filter("group != leader.group")
        .groupBy("id")
        .agg(*named_columns(other="max(struct(strays, leader)).leader.id"))
    )
    return select_distinct_pairs(leader_pairs, "id", "other")


def _assign_singleton_groups(postings: DataFrame) -> DataFrame:
    return postings.selectExpr("*", "id AS group", "1L AS group_size")


def _reassign_groups(postings: DataFrame, matches: DataFrame) -> DataFrame:
    groups = connected_components(matches).toDF("id", "group")
    groups = salted_join(
        groups, groups.groupBy("group").count(), "group", spread_by="id"
    )
    return (
        postings.select(*POSTING_COLUMNS)
        .join(groups, "id", "left")
        .selectExpr(
            *POSTING_COLUMNS,
            "coalesce(group, id) AS group",
            "coalesce(count, 1) AS group_size",
        )
    )
