"""URL allowlist and blocklist filtering by longest match in a rule trie."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame

from movemart.functions.columns import named_columns
from movemart.llm.batches import replace_columns
from movemart.llm.expressions import literal
from movemart.llm.frames import get_passthrough_aliases, restore_columns, set_aside
from movemart.operators.joins import salted_join
from movemart.sinks.folders import stage, stage_result

Verdict = Literal["allow", "block"]

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# The trie is broadcast to every Python worker and uses about 50 bytes per rule character.
MAX_RULE_CHARS = 4_000_000
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ADDRESS_COLUMNS = ("host", "path")
HOST_LABEL_COUNT = "size(split(host, '[.]'))"
INVALID_RULE_MESSAGE = "A rule needs allow or block, a host, and a path from '/': {}"


@dataclass(frozen=True, slots=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Verdict
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in ("allow", "block")
            or not self.host
            or self.path[:1] not in "/"
        ):
            raise ValueError(INVALID_RULE_MESSAGE.format(self))


@dataclass(slots=True)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    # Rules whose path ends within the next segment, keyed by that final, partial segment.
    endings: dict[str, Rule] = field(default_factory=dict)
    longest_ending: int = 0


class RuleTrie:
    """A trie of rules, indexed by reversed host labels and then by path segments."""

    # Host labels never contain a slash, so it is a safe sentinel edge between host and path.
    _PATHS = "/"

    def __init__(self, rules: Iterable[Rule], max_chars: int = MAX_RULE_CHARS):
        self._root = _Node()
        total_chars = 0
        for rule in rules:
            total_chars += len(rule.host) + len(rule.path)
            if total_chars > max_chars:
                raise ValueError(
                    f"Rules of over {max_chars} characters are too many to broadcast;"
                    " give them to judge_urls_by_table."
                )
            self._add(rule)

    def _add(self, rule: Rule) -> None:
        *segments, last_segment = rule.path.split("/")
        node = self._root
        for edge in (
            *rule.host.translate(LOWER_ASCII).split(".")[::-1],
            self._PATHS,
            *segments,
        ):
            node = node.children.setdefault(edge, _Node())
        if rule.verdict == "block" or last_segment not in node.endings:
            node.endings[last_segment] = rule
        node.longest_ending = max(node.longest_ending, len(last_segment))

    def longest_match(self, host: str, path: str) -> Rule | None:
        """Return the matching rule with the most host labels, breaking ties by longest path."""
        best_match = None
        node = self._root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            if not (node := node.children.get(label)):
                break
            best_match = (
                _match_longest_path(node.children.get(self._PATHS), segments)
                or best_match
            )
        return best_match


def _match_longest_path(node: _Node | None, segments: list[str]) -> Rule | None:
    best_match = None
    for segment in segments:
        if not node:
            break
        for length in range(min(len(segment), node.longest_ending) + 1):
            best_match = node.endings.get(segment[:length], best_match)
        node = node.children.get(segment)
    return best_match


def apply_url_rules(
    pages: DataFrame, rules: RuleTrie, *, default: Verdict = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the longest matching ``rule`` and its ``verdict``.

    The host is everything between the first ``://`` and the path, with ASCII letters lowercased as
    they are in rule hosts. The path excludes the query and fragment. Both are empty if the URL is
    null or has no ``://``. If no rule matches, ``rule`` is null and the verdict is ``default``.
    Block takes precedence over allow for the same host and path. Rows are evaluated independently
    without a shuffle, and the four columns overwrite existing columns with the same names.
    """
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(rules)

    def match_batch(paths: pa.Array, hosts: pa.Array) -> Iterator[tuple]:
        for host, path in zip(hosts.to_pylist(), paths.to_pylist(), strict=True):
            if rule := broadcast_trie.value.longest_match(host, path):
                yield host, path, host[-len(rule.host) :] + rule.path, rule.verdict
            else:
                yield host, path, None, default

    output_schema = "host string, path string, rule string, verdict string"
    classified = replace_columns(
        _with_host_and_path(pages), ["path", "host"], match_batch, output_schema
    )
    return restore_columns(
        classified, pages, host="host", path="path", rule="rule", verdict="verdict"
    )


def judge_urls_by_table(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: Verdict = "allow",
    max_chars: int = MAX_RULE_CHARS,
) -> DataFrame:
    """Apply a rules table (verdict, host, path) of any size, with ``apply_url_rules`` semantics.

    Rules totaling at most ``max_chars`` characters are broadcast as a trie; larger rule sets are
    matched with joins. A null path is treated as empty, and a malformed rule raises ``ValueError``.
    """
    rules = rules.select(
        "verdict", *named_columns(host=_lower_ascii("host"), path="coalesce(path, '')")
    )
    is_valid = (
        "verdict IN ('allow', 'block') AND host != '' AND left(path, 1) IN ('', '/')"
    )
    total_chars, max_labels, invalid_rule = rules.selectExpr(
        "coalesce(sum(length(host || path)), 0)",
        f"max({HOST_LABEL_COUNT})",
        f"max(if({is_valid}, NULL, struct(verdict, host, path)))",
    ).first()
    if invalid_rule:
        raise ValueError(INVALID_RULE_MESSAGE.format(invalid_rule))
    if total_chars <= max_chars:
        trie = RuleTrie((Rule(*row) for row in rules.collect()), max_chars)
        return apply_url_rules(pages, trie, default=default)

    parsed_pages = _with_host_and_path(pages)
    best_matches = stage_result(
        pages.sparkSession,
        lambda: _find_longest_matching_rules(parsed_pages, rules, max_labels),
    )
    salt_columns = [f"string({column})" for column in get_passthrough_aliases(pages)]
    return restore_columns(
        salted_join(
            parsed_pages, best_matches, ADDRESS_COLUMNS, "left", spread_by=salt_columns
        ),
        pages,
        host="host",
        path="path",
        rule="winner.rule",
        verdict=f"coalesce(winner.verdict, {literal(default)})",
    )


def _find_longest_matching_rules(
    parsed_pages: DataFrame, rules: DataFrame, max_labels: int
) -> DataFrame:
    """Return the longest matching rule for each (host, path) pair that has a match.

    Each host is expanded to itself and its parent domains. For each domain, only path prefixes
    with the same length as one of its rules are probed. This avoids joining a URL to every rule of
    a domain, however many there are.
    """
    rules = stage(
        rules.groupBy(*named_columns(domain="host", prefix="path")).agg(
            *named_columns(verdict="if(any(verdict = 'block'), 'block', 'allow')")
        )
    )
    prefix_lengths = rules.groupBy("domain").agg(
        *named_columns(lengths="collect_set(length(prefix))")
    )
    domains_expr = f"""transform(sequence(1, least({HOST_LABEL_COUNT}, {max_labels})),
        labels -> substring_index(host, '.', -labels))"""
    prefixes_expr = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    addresses = stage(parsed_pages.select(*ADDRESS_COLUMNS).distinct())
    address_domains = addresses.selectExpr("*", f"explode({domains_expr}) AS domain")
    candidates = stage(
        salted_join(
            address_domains, prefix_lengths, "domain", spread_by=ADDRESS_COLUMNS
        ).selectExpr(*ADDRESS_COLUMNS, "domain", f"explode({prefixes_expr}) AS prefix")
    )
    longest_match_expr = """max_by(struct(domain || prefix AS rule, verdict),
        struct(length(domain), length(prefix)))"""
    matches = salted_join(
        candidates, rules, ["domain", "prefix"], spread_by=ADDRESS_COLUMNS
    )
    return matches.groupBy(*ADDRESS_COLUMNS).agg(
        *named_columns(winner=longest_match_expr)
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    extract_template = (
        f"regexp_extract(coalesce(url, ''), {literal(HOST_AND_PATH_PATTERN)}, {{}})"
    )
    return set_aside(
        pages,
        host=_lower_ascii(extract_template.format(1)),
        path=extract_template.format(2),
    )


def _lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
