"""Merkle trees over the paragraphs and sections of a text.

Except for ``locate_edits``, each function takes column names and returns a Column, so it preserves
all rows (including duplicates) and other columns, and requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from movemart.llm.expressions import (
    has_word,
    is_in_sorted,
    let,
    lines,
    quoted,
    prefix_scan,
    total,
)
from movemart.operators.ranking import first_per_group

SENTENCE_ENDS = (". ", "! ", "? ", "。", "！", "？")
# Up to this many hashes, Spark's built-in linear array scan is faster than a binary search in SQL.
MAX_SCANNED = 512


def locate_edits(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Diff two versions of a corpus (doc_id, text), shuffling only their Merkle trees.

    Returns the ``change`` type (added, removed, unchanged or edited) for each id. Ids present in
    both versions also get a ``likeness`` score and the new version's ``changed_sections``,
    ``changed_paragraphs`` and ``changed_spans``. Rows are deduplicated by id, keeping the smallest
    root hash. Rows with a null id are dropped.
    """

    def build_trees(docs: DataFrame, alias: str) -> DataFrame:
        trees = docs.select("doc_id", build_merkle_tree("text").alias(alias)).dropna(
            subset="doc_id"
        )
        return first_per_group(trees, ["doc_id"], f"{alias}.root")

    change_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
        WHEN old.root = new.root THEN 'unchanged' ELSE 'edited' END"""
    joined = build_trees(old_docs, "old").join(
        build_trees(new_docs, "new"), "doc_id", "full"
    )
    in_both = expr("old IS NOT NULL AND new IS NOT NULL")
    return joined.select(
        "doc_id",
        expr(change_expr).alias("change"),
        *(
            when(in_both, compare("new", "old")).alias(compare.__name__)
            for compare in (
                likeness,
                changed_sections,
                changed_paragraphs,
                changed_spans,
            )
        ),
    )


def build_merkle_tree(text_col: str, mean_section_paragraphs: int = 8) -> Column:
    """Build a Merkle tree: a ``root`` hash and ``sections``, each with ``hash`` and ``paragraphs``.

    Paragraphs are delimited by line feeds. Each leaf holds the paragraph's ``hash``, zero-based
    ``number`` and length in ``chars``. Sections use content-defined chunking: they end at a blank
    line or at a paragraph selected by its hash, so an insertion does not shift later boundaries.
    Hashes are hex-encoded SHA-256 with a different prefix per level. Roots are equal if and only if
    the texts are equal; null is treated as the empty string.

    To locate edits within a paragraph, each leaf also lists its ``sentences``, each with a 64-bit
    ``hash`` and a length in ``chars``. The last sentence's length includes the line terminator.
    """
    hash_prefix = "bigint(conv(left(leaves[at].hash, 8), 16, 10))"
    is_section_end = f"""at = size(leaves) - 1 OR NOT {has_word("paragraphs[at]")}
        OR {hash_prefix} % {mean_section_paragraphs} = 0"""
    section_expr = let(
        before="coalesce(get(ends, at - 1), -1)",
        own="slice(leaves, before + 2, last - before)",
        result=f"struct({_node_hash('section', 'own.hash')} AS hash, own AS paragraphs)",
    )
    return expr(
        let(
            paragraphs=lines(quoted(text_col)),
            leaves=f"""transform(paragraphs, (paragraph, at) -> struct(
                {_node_hash("paragraph", "paragraph")} AS hash,
                at AS number, length(paragraph) AS chars,
                {_split_sentences("paragraph")} AS sentences))""",
            ends=f"filter(leaves.number, at -> {is_section_end})",
            sections=f"transform(ends, (last, at) -> {section_expr})",
            result=f"struct({_node_hash('root', 'sections.hash')} AS root, sections AS sections)",
        )
    )


def changed_sections(tree: str, other: str) -> Column:
    """Return the ``first`` and ``last`` paragraph numbers of each section not in ``other``."""
    paragraph_range = """struct(array_min(section.paragraphs.number) AS first,
        array_max(section.paragraphs.number) AS last)"""
    return _compare_trees(
        tree,
        other,
        f"transform({_unmatched_sections('one', 'two')}, section -> {paragraph_range})",
    )


def changed_paragraphs(tree: str, other: str) -> Column:
    """Return the numbers of the paragraphs not in ``other``. Moves do not count as changes."""
    return _compare_trees(tree, other, f"{_unmatched_paragraphs('one', 'two')}.number")


def changed_spans(tree: str, other: str) -> Column:
    """Return the [``start``, ``end``) code point offsets of each sentence not in ``other``."""
    spans = let(
        sentences=_flatten_sentences("one"),
        ends=prefix_scan("sentences.chars"),
        lacking=f"sort_array({_unmatched_sentences('one', 'two')}.hash)",
        result=f"""array_compact(transform(sentences, (sentence, at) ->
            if({is_in_sorted("sentence.hash", "lacking")}, struct(ends[at] - sentence.chars AS start,
                ends[at] - int(at = size(ends) - 1) AS end), NULL)))""",
    )
    return _compare_trees(tree, other, f"if(one.root = two.root, array(), {spans})")


def likeness(tree: str, other: str) -> Column:
    """Return the fraction of both texts' characters that belong to shared sentences.

    Line terminators count as characters. The score is 1 for identical texts, 0 if they share no
    sentence, and null if either tree is null.
    """
    all_paragraphs = "flatten(concat(one.sections.paragraphs, two.sections.paragraphs))"
    unmatched = f"concat({_unmatched_sentences('one', 'two')}, {_unmatched_sentences('two', 'one')})"
    score = f"1 - {total(unmatched, 'item.chars')} / {total(all_paragraphs, 'item.chars + 1')}"
    return _compare_trees(tree, other, f"if(one.root = two.root, 1D, {score})")


def _node_hash(level: str, content: str) -> str:
    return f"sha2(concat_ws(':', '{level}', {content}), 256)"


def _split_sentences(paragraph: str) -> str:
    for delimiter in SENTENCE_ENDS:
        paragraph = rf"replace({paragraph}, '{delimiter}', '{delimiter}\n')"
    return let(
        pieces=lines(paragraph),
        result="""transform(pieces, (piece, place) -> struct(
            xxhash64(piece) AS hash, length(piece) + int(place = size(pieces) - 1) AS chars))""",
    )


def _compare_trees(tree: str, other: str, comparison_expr: str) -> Column:
    tree_arrays = f"array({quoted(tree)}), array({quoted(other)})"
    return expr(f"zip_with({tree_arrays}, (one, two) -> {comparison_expr})[0]")


def _unmatched_sections(tree: str, other: str) -> str:
    return _subtract_nodes(f"{tree}.sections", f"{other}.sections")


def _unmatched_paragraphs(tree: str, other: str) -> str:
    """Build SQL for the paragraphs not in ``other``, searching only the sections that differ."""
    candidates = f"flatten({_unmatched_sections(tree, other)}.paragraphs)"
    return _subtract_nodes(candidates, f"flatten({other}.sections.paragraphs)")


def _unmatched_sentences(tree: str, other: str) -> str:
    return _subtract_nodes(
        f"flatten({_unmatched_paragraphs(tree, other)}.sentences)",
        _flatten_sentences(other),
    )


def _flatten_sentences(tree: str) -> str:
    return f"flatten(flatten({tree}.sections.paragraphs).sentences)"


def _subtract_nodes(nodes: str, other_nodes: str) -> str:
    is_shared = f"""if(size(shared) <= {MAX_SCANNED},
        array_contains(shared, node.hash), {is_in_sorted("node.hash", "shared")})"""
    return let(
        nodes=nodes,
        shared=f"sort_array(array_intersect(nodes.hash, {other_nodes}.hash))",
        result=f"if(size(shared) = 0, nodes, filter(nodes, node -> NOT {is_shared}))",
    )
