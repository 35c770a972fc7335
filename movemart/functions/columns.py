"""Helpers for aliasing columns and formatting them for output."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning null when the denominator is zero.

    Dividing high-precision decimals directly would round the result to six decimal places.
    """
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double.

    This is always a job's last step: sums and comparisons use decimals so that they are exact and
    independent of partitioning.
    """
    return df.selectExpr(
        *(
            (
                f"CAST(`{field.name}` AS DOUBLE) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )
