"""Weighted PageRank."""

import math

from pyspark.sql import DataFrame

from movemart.functions.columns import named_columns
from movemart.operators.joins import salted_join
from movemart.operators.skew import HotKeys
from movemart.sinks.folders import stage, stage_result

# Iterations run in one query plan before the ranks are staged and checked for convergence.
ITERATIONS_PER_STAGE = 5


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each ``node``'s PageRank ``share``, its stationary probability in a random walk.

    ``edges`` has the columns ``source``, ``target`` and a positive ``weight``. With probability
    ``damping`` the walk follows an edge, chosen by weight; otherwise, and always from a dangling
    node, it teleports to a random node. The result also includes ``weight_out`` and ``weight_in``.
    """

    def compute_ranks() -> DataFrame:
        weighted_edges = stage(edges.select("source", "target", "weight"))
        endpoints_expr = "stack(2, source, weight, 0 * weight, target, 0 * weight, weight) AS (node, out, in)"
        weight_totals = named_columns(weight_out="sum(out)", weight_in="sum(in)")
        nodes = stage(
            weighted_edges.selectExpr(endpoints_expr)
            .groupBy("node")
            .agg(*weight_totals)
        )
        transitions = stage(_build_transitions(weighted_edges, nodes, damping))
        return nodes.join(
            _iterate_ranks(transitions, nodes, damping, tolerance), "node"
        )

    return stage_result(edges.sparkSession, compute_ranks)


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute edge probabilities, adding zero-probability self-loops so no node is dropped."""
    out_weights = nodes.selectExpr("node AS source", "weight_out")
    transitions = salted_join(
        edges, out_weights, "source", spread_by="target"
    ).selectExpr(
        "source",
        "target",
        f"{damping}D * weight / weight_out AS chance",
        "NULL AS can_leave",
    )
    return transitions.union(nodes.selectExpr("node", "node", "0D", "weight_out > 0"))


def _iterate_ranks(
    transitions: DataFrame, nodes: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration, fixing the teleport term per stage to avoid an action per iteration."""
    num_nodes = max(nodes.count(), 1)
    hot_keys = HotKeys(transitions, ["source"])
    ranks = nodes.selectExpr(
        "node", f"1D / {num_nodes} AS share", "weight_out > 0 AS can_leave"
    )
    ranks = ranks.selectExpr("*", "0D AS previous")
    # Enough stages to reach the tolerance even if each makes only one iteration of progress.
    remaining_stages = math.ceil(math.log(tolerance / 2) / math.log(damping))
    while True:
        total_mass, non_dangling_mass, l1_delta = ranks.selectExpr(
            "coalesce(sum(share), 1)",
            "sum(if(can_leave, share, 0))",
            "sum(abs(share - previous))",
        ).first()
        error_bound = 2 * (l1_delta or 0) / total_mass * damping / (1 - damping)
        if error_bound <= tolerance or not remaining_stages:
            return ranks.selectExpr("node", f"share / {total_mass}D AS share")
        # Pass the teleport term as a column, not a literal, so every stage reuses generated code.
        ranks = ranks.selectExpr(
            "node",
            "share",
            f"{(total_mass - damping * non_dangling_mass) / num_nodes}D AS jump",
        )
        for _ in range(ITERATIONS_PER_STAGE):
            ranks = _propagate_ranks(transitions, hot_keys, ranks)
        ranks = stage(ranks)
        remaining_stages = remaining_stages - 1


def _propagate_ranks(
    transitions: DataFrame, hot_keys: HotKeys, ranks: DataFrame
) -> DataFrame:
    source_ranks = ranks.selectExpr("node AS source", "share", "jump")
    return (
        salted_join(
            transitions,
            source_ranks,
            "source",
            spread_by="target",
            sample_from=hot_keys,
        )
        .groupBy(*named_columns(node="target"))
        .agg(
            *named_columns(
                share="sum(share * chance) + max(jump)",
                jump="max(jump)",
                previous="max(share) FILTER (WHERE can_leave IS NOT NULL)",
                can_leave="max(can_leave)",
            )
        )
    )
