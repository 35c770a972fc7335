"""Window functions over ordered groups of any size.

A standard window sorts each group in a single task. This module range-partitions hot groups into
blocks at sampled boundaries. The window is evaluated within each block, then combined with
per-block summaries that carry state across blocks. The rows are still shuffled only once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, from_json, get, lit

from movemart.functions.columns import named_columns
from movemart.operators import skew

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
NEXT_ROW_FRAME = "ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowFunction:
    """A window function and the expressions that combine its results across blocks."""

    value: str
    function: str
    row_frame: str
    block_frame: str
    block_summary: str
    combine: str


def running_sum(value: str) -> WindowFunction:
    """Compute the sum up to and including the current row, treating null as zero."""
    value = f"coalesce({value}, 0)"
    combine = "{own} + coalesce({carried}, 0)"
    return WindowFunction(
        value, "sum({})", CUMULATIVE_FRAME, PRECEDING_FRAME, f"sum({value})", combine
    )


def row_number() -> WindowFunction:
    """Number the rows of each group, starting at 1."""
    return running_sum("1")


def running_max(value: str) -> WindowFunction:
    """Compute the maximum up to and including the current row."""
    combine = "greatest({own}, {carried})"
    return WindowFunction(
        value, "max({})", CUMULATIVE_FRAME, PRECEDING_FRAME, f"max({value})", combine
    )


def running_min(value: str) -> WindowFunction:
    """Compute the minimum up to and including the current row."""
    combine = "least({own}, {carried})"
    return WindowFunction(
        value, "min({})", CUMULATIVE_FRAME, PRECEDING_FRAME, f"min({value})", combine
    )


def group_total(value: str = "1") -> WindowFunction:
    """Compute the sum over the whole group; defaults to the row count."""
    return WindowFunction(
        value,
        "sum({})",
        UNBOUNDED_FRAME,
        UNBOUNDED_FRAME,
        f"sum({value})",
        "coalesce({carried}, {own})",
    )


def previous_non_null(value: str) -> WindowFunction:
    """Get the last non-null value before the current row."""
    summary = f"max_by({value}, _position) FILTER (WHERE ({value}) IS NOT NULL)"
    return WindowFunction(
        value,
        "last({}, true)",
        PRECEDING_FRAME,
        PRECEDING_FRAME,
        summary,
        "coalesce({own}, {carried})",
    )


def next_value(value: str) -> WindowFunction:
    """Get the next row's value, or null for the group's last row. ``value`` must be non-null."""
    summary = f"min_by({value}, _position)"
    return WindowFunction(
        value,
        "first({})",
        NEXT_ROW_FRAME,
        NEXT_ROW_FRAME,
        summary,
        "coalesce({own}, {carried})",
    )


def nulls_last(column: str) -> list[str]:
    """Return sort expressions that order a column ascending with nulls last."""
    return [f"{column} IS NULL", column]


class OrderedGroups:
    """A DataFrame's groups, keyed on ``by`` and sorted by ``order`` (ascending, nulls first).

    ``order`` should be unique within a group, because tied rows cannot be split across blocks.
    A large DataFrame is read more than once, so it should be stored or staged. It is sampled on
    construction and the block boundaries become literals in the query plan, so a retried task
    assigns every row to the same block.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], order: Sequence[str]):
        self._by = list(by)
        self._order = ", ".join(order)
        sort_exprs = [skew.key_hash_expr(by), *order]
        self._position = f"struct({', '.join(f'{expr} AS p{i}' for i, expr in enumerate(sort_exprs))})"
        may_be_skewed = not by or not skew.is_small(df)
        self._hot = (
            skew.find_hot_groups(df, by, self._position) if may_be_skewed else []
        )

    def scan(
        self,
        df: DataFrame,
        values_from: DataFrame | None = None,
        **columns: WindowFunction,
    ) -> DataFrame:
        """Add window columns to the original DataFrame, or to one that extends it with new columns.

        If the window functions use none of the new columns, pass the original DataFrame as
        ``values_from`` to avoid recomputing those columns for the block summaries.
        """
        if not self._hot:
            return df.select("*", *named_columns(**self._within(self._by, columns)))

        blocks = self._with_block(df)
        partial_results = blocks.select(
            "*", *named_columns(**self._within([*self._by, "_block"], columns))
        )
        summary_input = blocks if values_from is None else self._with_block(values_from)
        # Safe to broadcast: one row per block of a hot group, bounded by the sample size.
        carryover = broadcast(self._carried(summary_input.filter("_is_hot"), columns))
        join_condition = [
            F.expr(f"{key} <=> _of_{key}") for key in (*self._by, "_block")
        ]
        return partial_results.join(carryover, join_condition, "left").selectExpr(
            *df.columns,
            *(
                f"{window_fn.combine.format(own=name, carried=f'_carried_{name}')} AS {name}"
                for name, window_fn in columns.items()
            ),
        )

    def _within(
        self, partition_by: list[str], columns: dict[str, WindowFunction]
    ) -> dict[str, str]:
        window = _window_spec(partition_by, self._order)
        return {
            name: f"{window_fn.function.format(window_fn.value)} OVER ({window} {window_fn.row_frame})"
            for name, window_fn in columns.items()
        }

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Add ``_block``: for rows in hot groups, the number of boundaries at or before the row.

        The binary search is unrolled into one projection per bit so Spark can generate code for
        it. A loop in a higher-order function would be interpreted, which is many times slower.
        """
        boundaries = [
            position
            for group in sorted(self._hot, key=lambda group: group.digest)
            for position in group.positions[
                :: math.ceil(len(group.positions) / group.pieces)
            ]
        ]
        is_hot = skew.in_groups_condition(self._hot, self._by)
        df = df.selectExpr(
            "*", f"{is_hot} AS _is_hot", f"{self._position} AS _position"
        )
        array_type = f"array<{df.schema['_position'].dataType.simpleString()}>"
        df = df.selectExpr("*", "if(_is_hot, 0, NULL) AS _block")
        for bit in reversed(range(len(boundaries).bit_length())):
            midpoints_json = f"[{','.join(boundaries[2**bit - 1 :: 2 * 2**bit])}]"
            midpoints = from_json(lit(midpoints_json), array_type)
            in_upper_half = get(midpoints, "_block") <= F.expr("_position")
            df = df.withColumn("_upper", in_upper_half).selectExpr(
                "* EXCEPT (_block, _upper)", "2 * _block + if(_upper, 1, 0) AS _block"
            )
        return df

    def _carried(
        self, hot_rows: DataFrame, columns: dict[str, WindowFunction]
    ) -> DataFrame:
        window = _window_spec(self._by, "_block")
        block_keys = [*self._by, "_block"]
        return (
            hot_rows.groupBy(*block_keys)
            .agg(
                *named_columns(
                    **{
                        name: window_fn.block_summary
                        for name, window_fn in columns.items()
                    }
                )
            )
            .selectExpr(
                *(f"{key} AS _of_{key}" for key in block_keys),
                *(
                    f"{window_fn.function.format(name)} OVER ({window} {window_fn.block_frame})"
                    f" AS _carried_{name}"
                    for name, window_fn in columns.items()
                ),
            )
        )


def _window_spec(partition_by: Sequence[str], order: str) -> str:
    return f"PARTITION BY {', '.join(partition_by) or 0} ORDER BY {order}"


def scan(
    df: DataFrame, /, by: Sequence[str], order: Sequence[str], **columns: WindowFunction
) -> DataFrame:
    """Add window columns to any DataFrame, partitioned on ``by``; ``[]`` means a single group."""
    df = skew.stage_unless_small(df)
    return OrderedGroups(df, by, order).scan(df, **columns)
