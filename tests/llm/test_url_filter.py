"""Tests for URL filtering rules. All URLs are synthetic."""

import random
from dataclasses import astuple

import pytest
from hypothesis import given
from hypothesis import strategies as st

from movemart.llm.queries import URL_RULES
from movemart.llm.url_filter import (
    MAX_RULE_CHARS,
    Rule,
    RuleTrie,
    apply_url_rules,
    judge_urls_by_table,
)
from movemart.sinks.folders import stage
from tests.compare import sort_rows, largest_task_share, collect_sorted_rows
from tests.llm.corpus import with_clashing_columns

HOSTS = st.text("ab.", min_size=1, max_size=5)
PATHS = st.just("") | st.text("xy/", max_size=4).map("/{}".format)
RULES = st.builds(Rule, st.sampled_from(["allow", "block"]), HOSTS, PATHS)
RULE_SCHEMA = "verdict string, host string, path string"


@given(st.lists(RULES, max_size=60), st.lists(st.tuples(HOSTS, PATHS), min_size=20))
def test_trie_matches_brute_force_search(rules, host_path_pairs):
    trie = RuleTrie(rules)
    for host, path in host_path_pairs:
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        expected = max(
            matching_rules,
            key=lambda r: (len(r.host), len(r.path), r.verdict),
            default=None,
        )
        assert trie.longest_match(host, path) == expected


def test_verdicts_for_typical_and_edge_case_urls(spark):
    long_path = "/es/" + "x/" * 200_000
    expected = [
        (None, "", "", None, "block"),
        (None, "", "", None, "block"),
        ("example.org/es/", "", "", None, "block"),
        ("http://example.org", "example.org", "", None, "block"),
        ("http://example.org?/es/", "example.org", "", None, "block"),
        ("http://example.org/es", "example.org", "/es", "org/", "allow"),
        (
            "http://A.EXAMPLE.org/en/17#x",
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://É.com/fr/?to=x://org/", "É.com", "/fr/", "com/fr/", "allow"),
        ("http://a.com/FR/", "a.com", "/FR/", None, "block"),
        (
            f"x://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ]
    pages = spark.createDataFrame([row[:1] for row in expected], "url string")
    pages = with_clashing_columns(pages, "Host", "verdict")
    trie_result = apply_url_rules(pages, RuleTrie(URL_RULES), default="block")
    assert collect_sorted_rows(
        trie_result, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)
    assert set(collect_sorted_rows(trie_result, "`a.b c`", "_aside_0")) == {
        ("theirs", "theirs")
    }
    assert collect_sorted_rows(apply_url_rules(pages.limit(0), RuleTrie([]))) == []

    rules_df = with_clashing_columns(
        spark.createDataFrame(map(astuple, URL_RULES), RULE_SCHEMA)
    )
    for max_chars in (MAX_RULE_CHARS, 0):
        result = judge_urls_by_table(
            pages, rules_df, default="block", max_chars=max_chars
        )
        assert result.columns == trie_result.columns and collect_sorted_rows(
            result
        ) == collect_sorted_rows(trie_result)
    assert (
        collect_sorted_rows(judge_urls_by_table(pages.limit(0), rules_df, max_chars=0))
        == []
    )
    assert set(
        collect_sorted_rows(judge_urls_by_table(pages, rules_df.limit(0)), "rule")
    ) == {(None,)}


def test_rules_over_broadcast_limit_match_trie_results(spark_at_scale):
    rng = random.Random(1)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        host = "".join(rng.choices("aB.", k=rng.randint(1, max_length)))
        return (
            host,
            f"/{''.join(rng.choices('xé/', k=max_length))}"[
                : rng.randint(0, max_length)
            ],
        )

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path(4))
        for _ in range(150)
    ]
    urls = [("http://{}{}".format(*generate_host_and_path(6)),) for _ in range(3000)]
    pages = spark_at_scale.createDataFrame(urls, "url string")
    rules_df = spark_at_scale.createDataFrame(map(astuple, rules), RULE_SCHEMA)
    expected = collect_sorted_rows(apply_url_rules(pages, RuleTrie(rules)))
    assert (
        collect_sorted_rows(judge_urls_by_table(pages, rules_df, max_chars=0))
        == expected
    )
    assert len({rule for *_, rule, _ in expected}) > 50


def test_skewed_url_is_distributed_across_tasks(cluster):
    url_expr = "'http://example.org/es/' || if(id % 2 = 0, 0, id) AS url"
    pages = stage(cluster.range(8000).selectExpr("id AS page_id", url_expr))
    rules_df = cluster.createDataFrame([("block", "org", None)], RULE_SCHEMA)
    result = judge_urls_by_table(pages, rules_df, max_chars=0)
    assert largest_task_share(result) < 0.25
    assert collect_sorted_rows(result, "rule", "verdict") == [("org", "block")] * 8000


@pytest.mark.parametrize(
    "rule", [(None, "org", "/"), ("block", None, "/"), ("block", "a", "x")]
)
def test_rejects_table_with_malformed_rule(spark, rule):
    pages = spark.createDataFrame([], "url string")
    with pytest.raises(ValueError, match="path from"):
        judge_urls_by_table(
            pages, spark.createDataFrame([rule], RULE_SCHEMA), max_chars=0
        )


def test_rejects_malformed_rule_and_oversized_trie():
    with pytest.raises(ValueError, match="path from"):
        Rule("block", "example.org", "es/")
    with pytest.raises(ValueError, match="broadcast"):
        RuleTrie(URL_RULES, max_chars=20)
