"""Row replication based on a count column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from movemart.operators.skew import is_small

MIN_RUN_LENGTH = 1024


def repeat_rows(
    df: DataFrame,
    count_col: str,
    index_col: str,
    spread_by: Sequence[str],
    counts_from: DataFrame | None = None,
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Counts are split into small chunks and repartitioned by ``spread_by`` and chunk before being
    exploded, so no single task has to produce all copies of a row. If a stored DataFrame has the
    same counts, pass it as ``counts_from`` to skip the shuffle when no count is large.
    """
    # The square root keeps both the number of chunks per row and the chunk size small.
    chunk_size = f"greatest({MIN_RUN_LENGTH}L, ceil(sqrt({count_col})))"
    chunks = df.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {chunk_size})) AS _run"
    )
    if counts_from is None or _has_large_count(counts_from, count_col):
        chunks = chunks.repartition(*spread_by, "_run")
    index_expr = f"explode(sequence(_run, least(_run + {chunk_size} - 1, {count_col})))"
    return chunks.selectExpr("* EXCEPT (_run)", f"{index_expr} AS {index_col}")


def _has_large_count(df: DataFrame, count_col: str) -> bool:
    return not is_small(df) and df.filter(f"{count_col} > {MIN_RUN_LENGTH}").count() > 0
