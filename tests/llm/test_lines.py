"""Tests for boilerplate removal and quality rules."""

import pytest

from movemart.llm.line_dedup import drop_boilerplate
from movemart.llm.quality import METRIC_COLUMNS, judge_quality
from movemart.sinks.folders import stage
from tests.compare import largest_task_share, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    with_clashing_columns,
)

OPERATORS = [drop_boilerplate, judge_quality]


def test_drops_line_only_on_hosts_above_boilerplate_ratio(spark):
    texts = [
        f"menu\n\nown {n}" if n % 10 < 5 + n // 10 else f"own {n}" for n in range(20)
    ]
    docs = documents(spark, texts, sources=["at the ratio"] * 10 + [None] * 10)
    cleaned = collect_sorted_rows(
        drop_boilerplate(docs, boilerplate_ratio=0.5), "doc_id", "text"
    )
    assert cleaned == [
        (n, f"\nown {n}" if 10 <= n < 16 else texts[n]) for n in range(20)
    ]


def test_boilerplate_ignores_duplicates_in_page_repeats_and_small_hosts(spark):
    texts = ["a copy"] * 50 + ["again\n" * 50, "other", "pair\n1", "pair\n2"]
    docs = documents(spark, texts, sources=["large"] * 52 + ["small"] * 2)
    assert set(collect_sorted_rows(drop_boilerplate(docs), "n_dropped_lines")) == {(0,)}


def test_quality_metrics_match_hand_computed_values(spark):
    eight_words = generate_text("window", 8)
    metrics_by_text = {
        "a 🚚é #|\n \n \nb\nb\nb ": (6, 8, 2, 1, 0),
        "a " * 8: (8, 8, 0, 0, 0),
        "a " * 9: (9, 9, 0, 0, 9),
        f"{eight_words} x\n{eight_words.replace(' ', '\t')} y": (18, 98, 0, 0, 16),
        f"{eight_words} x {eight_words.upper()}": (17, 97, 0, 0, 0),
        None: (0, 0, 0, 0, 0),
    }
    rows = collect_sorted_rows(
        judge_quality(documents(spark, list(metrics_by_text))),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert [row[1:] for row in rows] == list(metrics_by_text.values())


def test_keeps_documents_exactly_at_each_threshold(spark):
    nine_words = generate_text("nine", 9)
    template = generate_text("template", 25)
    flags_by_text = {
        generate_text(1, 20): (False, False),
        generate_text(2, 19): (True, False),
        f"{nine_words} {generate_text(3, 42)} {nine_words}": (False, False),
        f"{nine_words} {generate_text(4, 41)} {nine_words}": (True, False),
        f"{template}\n{generate_text(5, 25)}": (False, False),
        f"{template.upper()}!\n{generate_text(6, 24)}": (False, True),
        f"Page 1\n{generate_text(7, 20)}": (False, False),
        f"page 2.\n{generate_text(8, 19)}": (False, True),
    }
    flags_by_text |= {
        f"{template}{n}\n{generate_text(n, 99)}\nPage {n}": (False, False)
        for n in range(10, 14)
    }
    rows = (
        judge_quality(documents(spark, list(flags_by_text))).orderBy("doc_id").collect()
    )
    assert [(row.base_failed, row.depleted) for row in rows] == list(
        flags_by_text.values()
    )
    assert [row.kept for row in rows] == [
        not any(flags) for flags in flags_by_text.values()
    ]
    assert (rows[-1].text, rows[-1].n_removed_words) == (generate_text(13, 99), 27)


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_drops_line_above_document_limit_regardless_of_host_size(request, session):
    template = generate_text("template", 40)
    notice = generate_text("notice", 4)
    body = f"{generate_text('first', 40)}\n{generate_text('second', 40)}"
    ending = generate_text("ending", 40)
    near_duplicates = [f"{body}\n{edited(ending, 2, n)}" for n in range(5)] * 4
    near_duplicates += [
        edited(generate_text("paragraph", 200), 4, n) for n in range(30)
    ]
    # Cases are (input text, expected text, expected kept flag). The template is on 3% of the host's pages.
    cases = [
        (text, text, True)
        for text in [*near_duplicates, *(generate_text(n, 25) for n in range(930))]
    ]
    cases += [
        (f"{template}\n{generate_text(n, 25)}", generate_text(n, 25), False)
        for n in range(1000, 1015)
    ]
    cases += [
        (f"{generate_text(n, 50)}\n{template}", generate_text(n, 50), True)
        for n in range(1015, 1030)
    ]
    cases += [
        (f"{notice}\n{generate_text(-n, 25)}\n{notice}", generate_text(-n, 25), True)
        for n in range(1, 7)
    ]
    hosts = ["hot"] * len(cases) + ["other"]
    cases += [(cases[-1][0], cases[-1][0], True)]
    docs = documents(
        request.getfixturevalue(session), [case[0] for case in cases], sources=hosts
    )
    rows = collect_sorted_rows(judge_quality(stage(docs)), "doc_id", "text", "kept")
    assert rows == [
        (n, expected_text, kept) for n, (_, expected_text, kept) in enumerate(cases)
    ]


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_text_and_extra_columns_of_edge_case_rows(spark, operator):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, [None, *range(9)] * 2, [None, "web"] * 10
    )
    docs = with_clashing_columns(
        docs, "host", "hashes", "own_lines", "KEPT", "n_lines", "line"
    )
    columns = ("doc_id", "text", "source", "host", "hashes", "`a.b c`")
    assert collect_sorted_rows(operator(docs), *columns) == collect_sorted_rows(
        docs, *columns
    )
    assert collect_sorted_rows(operator(docs.limit(0))) == []


@pytest.mark.parametrize("operator", OPERATORS)
def test_removes_many_shared_lines_from_long_texts(spark, operator):
    shared_lines = generate_text("shared", 30_000).replace(" ", "\n")
    docs = documents(
        spark, [f"{shared_lines}\n{generate_text(n, 3)}" for n in range(6)]
    )
    assert collect_sorted_rows(operator(docs), "doc_id", "text") == [
        (n, generate_text(n, 3)) for n in range(6)
    ]


@pytest.mark.parametrize("operator", OPERATORS)
def test_skewed_host_is_distributed_across_tasks(cluster, operator):
    texts = [f"menu\n{generate_text(n, 3)}" for n in range(6000)]
    hosts = ["hot" if n % 2 else f"host {n % 400}" for n in range(6000)]
    cleaned = operator(stage(documents(cluster, texts, sources=hosts)))
    assert largest_task_share(cleaned) < 0.25
    assert cleaned.filter("startswith(text, 'menu')").count() == 0
