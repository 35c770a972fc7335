"""Boilerplate line removal based on per-host document frequency."""

from pyspark.sql import DataFrame

from movemart.llm.expressions import has_word
from movemart.llm.frames import restore_columns
from movemart.llm.host_lines import split_common_lines


def drop_boilerplate(
    docs: DataFrame,
    *,
    host: str = "source",
    boilerplate_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove lines from ``text`` that appear on over ``boilerplate_ratio`` of the host's pages.

    ``docs`` must have doc_id, text and the column named by ``host``. Lines are compared exactly. A
    line must also appear on at least ``min_pages`` pages, so that small hosts do not lose all their
    content. Every row is returned with ``n_lines`` and ``n_dropped_lines`` added, replacing any
    existing columns with those names.

    Pages with identical text, including duplicate rows, count as one page. A line counts once per
    page and is kept if it is exactly at the ratio. Blank lines are kept, null text stays null with
    a line count of zero, and all pages with a null host are treated as one host.
    """
    line_hash = f"if({has_word('line')}, xxhash64(line), NULL)"
    return restore_columns(
        split_common_lines(docs, host, line_hash, min_pages - 1, boilerplate_ratio),
        docs,
        text=r"if(text IS NULL, NULL, array_join(own_lines, '\n'))",
        n_lines="if(text IS NULL, 0L, size(own_lines) + size(common_lines))",
        n_dropped_lines="bigint(size(common_lines))",
    )
