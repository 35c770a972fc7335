"""Tests for Merkle tree text fingerprints and edit detection."""

import hashlib

import pytest

from movemart.llm.fingerprints import locate_edits, build_merkle_tree
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

PARAGRAPHS = [generate_text(n, 10) for n in range(200)]


def reference_root_hash(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(digest("paragraph", paragraph))
        if not split_words(paragraph) or int(sections[-1][-1][:8], 16) % 8 == 0:
            sections.append([])
    return digest(
        "root", *(digest("section", *leaves) for leaves in sections if leaves)
    )


@pytest.fixture
def compare(spark):
    """Diff two versions of a document, each given as a list of paragraphs."""

    def diff_paragraphs(old: list[str], new: list[str]):
        before_df, after_df = (
            documents(spark, ["\n".join(version)]) for version in (old, new)
        )
        return locate_edits(before_df, after_df).collect()[0]

    return diff_paragraphs


def test_root_hashes_match_reference_and_uniquely_identify_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "\n".join(PARAGRAPHS),
    ]
    docs_df = with_clashing_columns(documents(spark, texts), "leaves", "paragraphs")
    roots = [
        root
        for _, root in collect_sorted_rows(
            docs_df.select("doc_id", build_merkle_tree("text").root)
        )
    ]
    assert roots == [reference_root_hash(text) for text in texts]
    assert len(set(roots)) == len({text or "" for text in texts})


def test_insertion_and_edit_change_only_affected_subtrees(compare):
    diff = compare(PARAGRAPHS, ["new", *PARAGRAPHS[:120], "changed", *PARAGRAPHS[121:]])
    assert diff.changed_paragraphs == [0, 121]
    assert 2 <= len(diff.changed_sections) <= 4
    for first, last in diff.changed_sections:
        assert first <= 1 or (first <= 122 and last >= 121)
    assert diff.likeness == pytest.approx(1 - (4 + 8 + 70) / (399 * 70 + 4 + 8))


def test_diffs_identical_reordered_and_unrelated_paragraphs(compare):
    unchanged = (0, "unchanged", 1.0, [], [], [])
    assert compare(PARAGRAPHS, PARAGRAPHS) == compare([""], [""]) == unchanged
    assert compare(["a", "b"], ["c"]) == (0, "edited", 0.0, [(0, 0)], [0], [(0, 1)])
    diff = compare(PARAGRAPHS, PARAGRAPHS[::-1])
    assert (
        diff.change == "edited"
        and diff.changed_sections
        and not diff.changed_paragraphs
    )


def test_locates_edits_at_sentence_level(compare):
    old = ["Title", "One 🚚. Two is 2.5! Three?", "引越し。荷物。"]
    new = ["Title", "One 🚚. Two is 2.6! Three?", "引越し。家具。", "End"]
    diff, text = compare(old, new), "\n".join(new)
    assert diff.changed_paragraphs == [1, 2, 3]
    assert [text[slice(*span)] for span in diff.changed_spans] == [
        "Two is 2.6! ",
        "家具。",
        "End",
    ]
    assert diff.likeness == pytest.approx(1 - (2 * 12 + 2 * 3 + 4) / (40 + 44))


def test_locates_edit_in_very_long_text(compare):
    old = [f"line {n}" for n in range(100_000)]
    assert compare(
        old, [*old[:77_777], "edited", *old[77_778:]]
    ).changed_paragraphs == [77_777]


def test_locates_edit_in_very_long_paragraph(compare):
    old = "".join(f"No {n:05}. " for n in range(100_000))
    assert compare([old], [old.replace("77777", "other")]).changed_spans == [
        (777_770, 777_780)
    ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    before_df = documents(
        spark, [None, "twice", "twice", "old", "no id"], [1, 2, 2, 3, None]
    )
    after_df = with_clashing_columns(
        documents(spark, ["", "twice", "new"], [1, 2, 4]), "new", "old"
    )
    assert collect_sorted_rows(
        locate_edits(before_df, after_df), "doc_id", "change", "likeness"
    ) == [
        (1, "unchanged", 1.0),
        (2, "unchanged", 1.0),
        (3, "removed", None),
        (4, "added", None),
    ]
    assert (
        collect_sorted_rows(locate_edits(before_df.limit(0), after_df.limit(0))) == []
    )
