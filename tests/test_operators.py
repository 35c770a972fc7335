"""Compare operators with plain Spark or brute force on synthetic data with hot keys and ties."""

import itertools
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from movemart.operators import ordered
from movemart.operators.as_of import as_of_join
from movemart.operators.components import connected_components
from movemart.operators.intervals import find_overlapping_pairs
from movemart.operators.joins import JOIN_TYPES, salted_join
from movemart.operators.pagerank import pagerank
from movemart.operators.repeat import repeat_rows
from movemart.operators.skew import SPLITS_PER_PARTITION
from movemart.sinks.folders import stage
from tests.compare import assert_same_rows, largest_task_share, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(cluster) -> DataFrame:
    """30,000 rows with many tied timestamps; a third have the key ``hot`` and a third a null key."""
    return stage(
        cluster.range(30_000).selectExpr(
            "id",
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key",
            "if(id % 7 = 0, NULL,"
            " TIMESTAMP_NTZ '2024-03-10 02:00' + id % 50 * INTERVAL 1 MICROSECOND)"
            " AS at",
            "if(id % 400 > 3, NULL, hash(id) % 100) AS value",
        )
    )


def make_df(spark, **columns) -> DataFrame:
    table = pa.table({name: list(values) for name, values in columns.items()})
    return spark.createDataFrame(table)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_plain_join_and_reduces_skew(cluster, skewed, how):
    keys = ["hot", "hot", None, *map(str, range(500))]
    lookup_df = stage(make_df(cluster, key=keys, label=range(len(keys))))
    salted_df = salted_join(skewed, lookup_df, "key", how, spread_by="id")
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert largest_task_share(salted_df) < 0.25 < 0.33 < largest_task_share(unsalted_df)


def test_duplicate_hot_key_in_lookup_is_replicated_once_per_salt(cluster, skewed):
    matched_df = salted_join(
        skewed, skewed.filter("key = 'hot'"), "key", "left_semi", spread_by="id"
    )
    assert len(matched_df.collect()) == 10_000
    node = matched_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Generate":
        node = node.children().last()
    assert 1 < node.metrics().apply("numOutputRows").value() <= 8 * SPLITS_PER_PARTITION


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, "key", "full", spread_by="id")


@pytest.mark.parametrize("by", [["key"], []])
def test_scan_matches_window_functions_without_skew(skewed, by):
    actual = ordered.scan(
        skewed,
        by,
        [*ordered.nulls_last("at"), "-id"],
        n=ordered.row_number(),
        total=ordered.group_total(),
        summed=ordered.running_sum("value"),
        highest=ordered.running_max("value"),
        lowest=ordered.running_min("value"),
        before=ordered.previous_non_null("value"),
        after=ordered.next_value("id"),
    )
    partition_clause = f"PARTITION BY {by[0] if by else 0}"
    window = f"OVER ({partition_clause} ORDER BY at NULLS LAST, id DESC)"
    expected = skewed.selectExpr(
        "*",
        f"row_number() {window}",
        f"count(*) OVER ({partition_clause})",
        f"sum(coalesce(value, 0)) {window}",
        f"max(value) {window}",
        f"min(value) {window}",
        f"lag(value) IGNORE NULLS {window}",
        f"lead(id) {window}",
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert largest_task_share(actual) < 0.25


def test_repeat_rows_distributes_large_count_across_tasks(cluster):
    counts = stage(make_df(cluster, name="abcd", times=[0, 1, 1025, 100_000]))
    repeated_df = repeat_rows(counts, "times", "copy", ["name"], counts_from=counts)
    expected = [
        (name, times, n + 1)
        for name, times in collect_sorted_rows(counts)
        for n in range(times)
    ]
    assert collect_sorted_rows(repeated_df) == expected
    assert largest_task_share(repeated_df) < 0.25


def test_as_of_join_selects_latest_version_at_or_before_event(cluster):
    versions = make_df(
        cluster, key="aaab", since=[10, 20, None, 5], price=[1, None, 3, 4]
    )
    events = make_df(cluster, id=range(5), key="aaaac", at=[9, 10, 19, 25, 25])
    joined_df = as_of_join(events, versions, ["key"], "at", "since", "id")
    expected = [(0, None, None), (1, 10, 1), (2, 10, 1), (3, 20, None), (4, None, None)]
    assert collect_sorted_rows(joined_df, "id", "since", "price") == expected


def test_overlapping_pairs_match_brute_force(cluster):
    rng = random.Random(3)
    shifts = []
    for key in range(400):
        start = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(300))
        duration = timedelta(hours=rng.choice([1, 1, 2, 3, 90_000]))
        shifts.append((start, key, start + duration, key % 3 > 0))
    column_names = ["start", "key", "finish", "worker"]
    columns = dict(zip(column_names, zip(*shifts, strict=True), strict=True))
    pairs = find_overlapping_pairs(
        make_df(cluster, **columns), "worker", "key", "start", "finish"
    )
    expected = [
        (first[1], second[1])
        for first, second in itertools.combinations(sorted(shifts), 2)
        if first[3] == second[3] and second[0] < first[2]
    ]
    assert_same_rows(
        collect_sorted_rows(pairs.selectExpr("first.key AS a", "second.key AS b")),
        expected,
    )


def test_connected_components_on_long_chain_star_and_isolated_pairs(spark):
    chain = random.Random(4).sample(range(150), 150)
    expected_groups = [chain, list(range(1000, 1200)), [2000, 2001], [2002, 2003]]
    edges = [*itertools.pairwise(chain), *((1000, leaf) for leaf in expected_groups[1])]
    edges += [(2000, 2001), (2001, 2000), (2002, 2003), (3000, 3000), (3001, None)]
    a, b = zip(*edges, strict=True)
    nodes_by_component = {}
    components = connected_components(make_df(spark, a=a, b=b))
    for node, component in collect_sorted_rows(components):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        sorted(group) for group in expected_groups
    ]


def test_pagerank_matches_exact_stationary_distribution(spark_at_scale):
    weights = np.random.default_rng(5).integers(0, 9, (12, 12))
    weights[3, :] = weights[:, 5] = 0
    source, target = weights.nonzero()
    edges = make_df(
        spark_at_scale, source=source, target=target, weight=weights[source, target]
    )
    ranks = pagerank(edges, tolerance=1e-7)

    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix = transition_matrix / transition_matrix.sum(axis=1, keepdims=True)
    exact_ranks = np.linalg.solve(
        np.eye(12) - 0.85 * transition_matrix.T, np.full(12, 0.15 / 12)
    )
    expected = np.column_stack(
        [range(12), weights.sum(axis=1), weights.sum(axis=0), exact_ranks]
    )
    np.testing.assert_allclose(collect_sorted_rows(ranks), expected, atol=1e-7)
