"""Exact quantiles without collecting a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from movemart.functions.columns import named_columns
from movemart.operators.ordered import group_total, running_sum, scan


def cumulative_counts(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return a cumulative frequency table with one row per group and distinct value.

    Each row has the ``frequency``, the cumulative count ``at_or_below`` and the ``group_size``.
    """
    return scan(
        df.groupBy(*by, value_col).agg(*named_columns(frequency="count(*)")),
        by,
        [value_col],
        at_or_below=running_sum("frequency"),
        group_size=group_total("frequency"),
    )


def quantile(value_col: str, percentile: int) -> str:
    """Build a SQL aggregate over ``cumulative_counts`` for the nearest-rank ``percentile``."""
    return f"min({value_col}) FILTER (WHERE at_or_below * 100 >= group_size * {percentile})"
