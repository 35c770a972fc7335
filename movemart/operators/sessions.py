"""Gap-based sessionization of events and existing sessions."""

from pyspark.sql import DataFrame

from movemart.functions.clock import period_number
from movemart.functions.columns import named_columns


def merge_sessions(
    intervals: DataFrame, by: str, start: str, end: str, gap_minutes: int
) -> DataFrame:
    """Merge a group's intervals that are at most ``gap_minutes`` apart, summing all other columns.

    An event is a zero-length interval. Intervals that start in the same ``gap_minutes`` time bucket
    always belong to the same session, so they are pre-aggregated. The window then processes at most
    one row per bucket, regardless of how many events a group has.
    """
    aggregates = named_columns(
        **{start: f"min({start})", end: f"max({end})"},
        **{
            column: f"sum({column})"
            for column in intervals.columns
            if column not in (by, start, end)
        },
    )
    window = f"PARTITION BY {by} ORDER BY {start}"
    latest_end = (
        f"max({end}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    is_same_session = f"{start} <= {latest_end} + INTERVAL {gap_minutes} MINUTES"
    return (
        intervals.groupBy(by, *named_columns(_period=period_number(start, gap_minutes)))
        .agg(*aggregates)
        .selectExpr("*", f"if({is_same_session}, 0, 1) AS _opens")
        .selectExpr(
            "*", f"sum(_opens) OVER ({window} ROWS UNBOUNDED PRECEDING) AS _session"
        )
        .groupBy(by, "_session")
        .agg(*aggregates)
        .drop("_session")
    )
