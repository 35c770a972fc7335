"""Operators on half-open time intervals: start inclusive, end exclusive."""

from pyspark.sql import DataFrame

from movemart.functions.clock import date_of
from movemart.functions.columns import named_columns
from movemart.operators.ordered import next_value, running_sum, scan
from movemart.operators.repeat import repeat_rows
from movemart.operators.skew import stage_unless_small


def compute_load_profile(
    intervals: DataFrame, by: str, start: str, end: str, weight: str
) -> DataFrame:
    """Return the periods (``from_ts`` to ``to_ts``) in which a group's total ``load`` is constant.

    Each interval adds its weight at its start and subtracts it at its end. Periods with zero load
    are omitted.
    """
    load_deltas = (
        intervals.selectExpr(by, f"stack(2, {start}, {weight}, {end}, -{weight})")
        .toDF(by, "from_ts", "step")
        .groupBy(by, "from_ts")
        .agg(*named_columns(step="sum(step)"))
    )
    profile = scan(
        load_deltas,
        [by],
        ["from_ts"],
        load=running_sum("step"),
        to_ts=next_value("from_ts"),
    )
    return profile.filter("load != 0").select(by, "from_ts", "to_ts", "load")


def split_at_midnight(
    intervals: DataFrame, start: str, end: str, day: str
) -> DataFrame:
    """Split each interval into one row per calendar ``day`` that it overlaps."""
    inclusive_end = f"{end} - INTERVAL 1 MICROSECOND"
    day_offsets = (
        f"explode(sequence(0, datediff({date_of(inclusive_end)}, {date_of(start)})))"
    )
    return (
        intervals.selectExpr("*", f"{day_offsets} AS _offset")
        .selectExpr(
            "* EXCEPT (_offset)", f"date_add({date_of(start)}, _offset) AS {day}"
        )
        .selectExpr(
            f"* EXCEPT ({start}, {end})",
            f"greatest({start}, CAST({day} AS TIMESTAMP_NTZ)) AS {start}",
            f"least({end}, CAST(date_add({day}, 1) AS TIMESTAMP_NTZ)) AS {end}",
        )
    )


def find_overlapping_pairs(
    intervals: DataFrame, by: str, key: str, start: str, end: str
) -> DataFrame:
    """Return all overlapping interval pairs per group, as the structs ``first`` and ``second``.

    Intervals must have a positive length and a unique ``key``. When numbered by start and key, the
    intervals that start during a given interval follow it consecutively. A sweep line over all
    endpoints finds the last of them, and an equi-join on the number retrieves them. Only
    overlapping pairs are ever generated, regardless of interval length or group size.
    """
    endpoints = intervals.selectExpr(
        by,
        f"{key} AS _key",
        f"struct({key}, {start}, {end}) AS _interval",
        f"stack(2, {start}, 1, {end}, 0) AS (_at, _opens)",
    )
    start_counts = scan(
        endpoints, [by], ["_at", "_opens", "_key"], _n=running_sum("_opens")
    )
    numbered = stage_unless_small(
        start_counts.groupBy(by, "_interval").agg(
            *named_columns(_number="min(_n)", _partners="max(_n) - min(_n)")
        )
    )
    left = repeat_rows(
        numbered, "_partners", "_partner", spread_by=[by, "_number"]
    ).selectExpr(by, "_interval AS first", "_number + _partner AS _number")
    right = numbered.selectExpr(by, "_interval AS second", "_number")
    return left.join(right, [by, "_number"]).drop("_number")
