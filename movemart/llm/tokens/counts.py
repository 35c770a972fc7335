"""Incremental token counts, updated after edits without re-encoding the full text.

Run ``count_tokens`` once on a corpus and store the result. When edits arrive, use ``apply_edits``
or ``apply_edit_log`` to produce the next version. Output columns overwrite existing columns of the
same names, and duplicate rows are counted and edited independently.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from movemart.functions.columns import named_columns, union_all
from movemart.llm.batches import replace_columns
from movemart.llm.frames import get_passthrough_aliases, restore_columns
from movemart.llm.tokens.codec import Codec
from movemart.llm.tokens.counter import TokenCounter
from movemart.llm.tokens.segment_tree import Count, SegmentTree
from movemart.operators.joins import salted_join
from movemart.operators.ordered import group_total, row_number, scan
from movemart.sinks.folders import stage

TOKEN_COUNT_SCHEMA = "text string, token_tree struct<chars: array<int>, tokens: array<int>>, n_tokens long"
EDIT_COLUMNS = ("sequence", "start", "end", "replacement")


def count_tokens(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add ``token_tree`` and ``n_tokens`` for each ``text``. Null text has zero tokens."""
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(codec))

    def count_batch(texts: pa.Array) -> Iterator[tuple]:
        for text in texts.to_pylist():
            tree = SegmentTree.of(text or "", broadcast_counter.value)
            yield text, vars(tree), tree.total

    return replace_columns(docs, ["text"], count_batch, TOKEN_COUNT_SCHEMA)


def apply_edits(counts_df: DataFrame, codec: Codec) -> DataFrame:
    """Apply and drop the ``edits`` column, updating ``text``, ``token_tree`` and ``n_tokens``.

    Each edit replaces the code points in ``[start, end)`` with ``replacement``. Offsets refer to
    the text after all preceding edits and are clamped to its bounds. A null start means the end of
    the text, a null end or one before the start is an insertion, and a null replacement is a
    deletion. Null text is treated as empty when edited. The tree is rebuilt if it is null or its
    length does not match the text. ``reencoded_chars`` reports how many characters were encoded.
    """
    broadcast_counter = counts_df.sparkSession.sparkContext.broadcast(
        TokenCounter(codec)
    )

    def edit_batch(*columns: pa.Array) -> Iterator[tuple]:
        for row in zip(*(column.to_pylist() for column in columns), strict=True):
            yield _apply_text_edits(*row, broadcast_counter.value)

    input_columns = ["text", "token_tree", "edits"]
    return replace_columns(
        counts_df,
        input_columns,
        edit_batch,
        f"{TOKEN_COUNT_SCHEMA}, reencoded_chars long",
    )


def apply_edit_log(
    counts_df: DataFrame,
    edit_log_df: DataFrame,
    codec: Codec,
    edits_per_pass: int = 10_000,
) -> DataFrame:
    """Apply an edit log of (doc_id, sequence, start, end, replacement) using ``apply_edits``.

    Edits are ordered by ``sequence``, then by their other fields, nulls first. Log entries are
    deduplicated, and those with no matching document are ignored. Documents with more than
    ``edits_per_pass`` edits are processed in multiple passes, so no task has to hold them all.
    """
    entries_df = (
        edit_log_df.select("doc_id", *EDIT_COLUMNS).dropna(subset="doc_id").distinct()
    )
    batches_df = stage(
        scan(
            entries_df, ["doc_id"], EDIT_COLUMNS, turn=row_number(), turns=group_total()
        )
        .groupBy("doc_id", *named_columns(bundle=f"(turn - 1) DIV {edits_per_pass}"))
        .agg(
            *named_columns(
                edits=f"sort_array(collect_list(struct({', '.join(EDIT_COLUMNS)})))",
                has_more="max(turn) < max(turns)",
            )
        )
    )
    state_columns = {name: name for name in ("doc_id", "text", "token_tree")}
    passthrough_df = counts_df.drop(*state_columns)
    pending_df = counts_df.select(
        *named_columns(
            **get_passthrough_aliases(passthrough_df), **state_columns, encoded="0L"
        )
    )
    completed_dfs = []
    [last_batch_id] = batches_df.selectExpr("coalesce(max(bundle), 0)").first()
    for batch_id in range(last_batch_id + 1):
        edits_df = batches_df.filter(f"bundle = {batch_id}").drop("bundle")
        edited_df = apply_edits(
            salted_join(pending_df, edits_df, "doc_id", "left", spread_by="text"), codec
        )
        edited_df = edited_df.selectExpr(
            "* EXCEPT (encoded)", "encoded + reencoded_chars AS encoded"
        )
        edited_df = stage(edited_df) if batch_id < last_batch_id else edited_df
        completed_dfs.append(edited_df.filter("has_more IS NOT TRUE"))
        pending_df = edited_df.filter("has_more").drop("has_more")
    output_columns = state_columns | {
        "n_tokens": "n_tokens",
        "reencoded_chars": "encoded",
    }
    return restore_columns(union_all(completed_dfs), passthrough_df, **output_columns)


def _apply_text_edits(
    text: str | None, stored_tree: dict | None, edits: list | None, count_fn: Count
) -> tuple:
    if stored_tree and stored_tree["chars"][1] == len(text or ""):
        tree = SegmentTree(**stored_tree)
        reencoded_chars = 0
    else:
        tree = SegmentTree.of(text or "", count_fn)
        reencoded_chars = len(text or "")
    for edit in filter(None, edits or ()):
        text = text or ""
        replacement = edit["replacement"] or ""
        start = (
            len(text)
            if edit["start"] is None
            else min(max(edit["start"], 0), len(text))
        )
        end = min(max(edit["end"] or 0, start), len(text))
        reencoded_chars += tree.replace(text, start, end, replacement, count_fn)
        text = text[:start] + replacement + text[end:]
    return text, vars(tree), tree.total, reencoded_chars
