"""Top-N row selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per group by the SQL sort ``order``, numbered in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a hot group shuffles at most
    ``n`` rows per task.
    """
    window = f"PARTITION BY {', '.join(by)} ORDER BY {order}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {n}")


def first_per_group(df: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Return the first row per group by the SQL sort ``order``."""
    return top_n_per_group(df, by, order, 1, "_rank").drop("_rank")
