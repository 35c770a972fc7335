"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame

from movemart.functions.columns import named_columns
from movemart.operators.joins import salted_join
from movemart.sinks.folders import stage, stage_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its connected ``component``.

    ``edges`` has the columns ``a`` and ``b``; the component ID is an arbitrary member node. Each
    iteration merges every node into the node with the smallest hash within two hops. This collapses
    a star in one iteration and shrinks any other graph, including chains, by a constant factor, so
    the iteration count is logarithmic. Each iteration is staged, so losing an executor only
    requires recomputing the current one.
    """
    return stage_result(edges.sparkSession, lambda: _label_components(edges))


def _label_components(edges: DataFrame) -> DataFrame:
    edges = stage(_to_undirected_edges(edges, "a", "b"))
    mappings = []
    while not (mappings and edges.isEmpty()):
        mappings.append(stage(_choose_representatives(edges, seed=len(mappings))))
        edges = stage(_contract_edges(edges, mappings[-1]))

    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        labels = components.toDF("representative", "component")
        joined = salted_join(
            mapping, labels, "representative", "left", spread_by="node"
        )
        components = joined.selectExpr(
            "node", "coalesce(component, representative) AS component"
        )
    return components


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = [
        f"least({src_col}, {dst_col}) AS a",
        f"greatest({src_col}, {dst_col}) AS b",
    ]
    return edges.filter(f"{src_col} != {dst_col}").selectExpr(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    priority_template = "struct(xxhash64({0}, {1}) AS draw, {1} AS id)"
    node_priority = priority_template.format(seed, "node")
    neighbor_priority = priority_template.format(seed, "other")
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    one_hop_min = directed_edges.groupBy("node").agg(
        *named_columns(smallest=f"least({node_priority}, min({neighbor_priority}))")
    )
    return (
        salted_join(directed_edges, one_hop_min, "node", spread_by="other")
        .groupBy(*named_columns(node="other"))
        .agg(*named_columns(representative="min(smallest).id"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = salted_join(edges, mapping.toDF("a", "new_a"), "a", spread_by="b")
    remapped = salted_join(
        remapped, mapping.toDF("b", "new_b"), "b", spread_by="a", sample_from=edges
    )
    return _to_undirected_edges(remapped, "new_a", "new_b")
