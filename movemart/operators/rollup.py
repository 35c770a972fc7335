"""Rollups of child rows to parent groups, with pre-aggregation before the join."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from movemart.functions.columns import named_columns
from movemart.operators.joins import salted_join
from movemart.operators.skew import HotKeys


@dataclass(frozen=True)
class Measure:
    """An aggregate that can be reapplied to its partial results: ``sum``, ``min`` or ``max``.

    It covers child rows that satisfy ``where`` and whose parent satisfies ``parents``, and is null
    if there are none. ``finish`` is a SQL template applied to the final result.
    """

    fold: str
    value: str
    where: str = "true"
    parents: str = "true"
    finish: str = "{}"


@dataclass(frozen=True)
class ChildAggregation:
    """A child DataFrame and the measures to compute on it."""

    rows: DataFrame
    measures: Mapping[str, Measure]


def build_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Build the aggregate columns that compute the measures over child rows."""
    return named_columns(
        **{
            name: f"{measure.fold}({measure.value}) FILTER (WHERE {measure.where})"
            for name, measure in measures.items()
        }
    )


def roll_up(
    parents: DataFrame,
    join_key: str,
    group_key: str,
    required: ChildAggregation,
    *optional: ChildAggregation,
    sample_from: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Aggregate all measures by ``group_key`` for the parents that have rows in ``required``.

    This is equivalent to joining each child DataFrame to ``parents`` on ``join_key`` and
    aggregating, so a duplicated parent counts its children twice. Each child DataFrame is
    pre-aggregated to one row per ``join_key``, so even a heavily skewed key reaches the join as a
    single row, and the child aggregates join to each other without another shuffle.
    """
    totals = required.rows.groupBy(join_key).agg(*build_aggregates(required.measures))
    for child in optional:
        child_totals = child.rows.groupBy(join_key).agg(
            *build_aggregates(child.measures)
        )
        totals = totals.join(child_totals, join_key, "left")
    final_aggregates = {
        name: measure.finish.format(
            f"({measure.fold}({name}) FILTER (WHERE {measure.parents}))"
        )
        for child in (required, *optional)
        for name, measure in child.measures.items()
    }
    joined = salted_join(
        parents, totals, join_key, spread_by=group_key, sample_from=sample_from
    )
    return joined.groupBy(group_key).agg(*named_columns(**final_aggregates))
