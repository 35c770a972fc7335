"""Booked revenue and scheduled times across the versions of a booking.

Editing a booking writes a new set of lines that share a ``created_ts``; each set is a version.
The first version is the order "at booking" and the last is the order "at move start". Lines
with a null ``created_ts`` form a version that sorts last.
"""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.clock import null_as_max_timestamp
from movemart.functions.columns import cast_decimals_to_double, named_columns
from movemart.operators.ordered import group_total, nulls_last, row_number, scan
from movemart.plans.facts.lines import CONFIRMATION_NUMBER, matched_lines
from movemart.sources.bronze import Bronze

VERSION_ORDER = null_as_max_timestamp("created_ts")


def _version_value_expr(agg_func: str, column: str, condition: str) -> str:
    return f"{agg_func}({column}, {VERSION_ORDER}) FILTER (WHERE {condition})"


BOOKED_REVENUES = {
    "booked_revenue_at_booking": _version_value_expr(
        "min_by", "booked_revenue", "is_booked"
    ),
    "booked_revenue_at_move_start": _version_value_expr(
        "max_by", "booked_revenue", "is_booked"
    ),
}
BOOKED_TIMES = {
    "booked_start_time_at_booking": _version_value_expr(
        "min_by", "start_ts", "is_timed"
    ),
    "booked_end_time_at_booking": _version_value_expr("min_by", "end_ts", "is_timed"),
    "booked_start_time_at_move_start": _version_value_expr(
        "max_by", "start_ts", "is_timed"
    ),
    "booked_end_time_at_move_start": _version_value_expr(
        "max_by", "end_ts", "is_timed"
    ),
}

VERSIONED_LINE = f"({rules.BOOKED_LINE} OR {rules.TIMED_LINE})"
VERSION_TOTALS = {
    "is_booked": f"bool_or({rules.UNQUOTED})",
    "booked_revenue": f"sum({rules.BOOKED_AMOUNT}) FILTER (WHERE {rules.UNQUOTED})",
    "is_timed": "min(start_ts) IS NOT NULL",
    "start_ts": "min(start_ts)",
    "end_ts": "max(end_ts) FILTER (WHERE start_ts IS NOT NULL)",
}


def aggregate_booking_versions(lines: DataFrame) -> DataFrame:
    """Aggregate the revenue and times of matched ``lines`` per confirmation number and version."""
    return (
        lines.filter(VERSIONED_LINE)
        .groupBy(CONFIRMATION_NUMBER, "created_ts")
        .agg(*named_columns(**VERSION_TOTALS))
    )


def booked_revenue_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking version's revenue, with ascending and descending row numbers."""
    return _number_versions(
        _load_booking_versions(spark, data_dir, rules.BOOKED_LINE), "booked_revenue"
    )


def booked_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's booked revenue at booking and at move start."""
    versions = _load_booking_versions(spark, data_dir, rules.BOOKED_LINE)
    return cast_decimals_to_double(
        versions.groupBy(CONFIRMATION_NUMBER).agg(*named_columns(**BOOKED_REVENUES))
    )


def order_times_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking version's scheduled times, with ascending and descending row numbers."""
    return _number_versions(
        _load_booking_versions(spark, data_dir, rules.TIMED_LINE), "start_ts", "end_ts"
    )


def order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's scheduled start and end times at booking and at move start."""
    versions = _load_booking_versions(spark, data_dir, rules.TIMED_LINE)
    return versions.groupBy(CONFIRMATION_NUMBER).agg(*named_columns(**BOOKED_TIMES))


def _load_booking_versions(
    spark: SparkSession, data_dir: str, line_filter: str
) -> DataFrame:
    return aggregate_booking_versions(
        matched_lines(Bronze.at(spark, data_dir)).filter(line_filter)
    )


def _number_versions(versions: DataFrame, *output_cols: str) -> DataFrame:
    numbered = scan(
        versions.select(CONFIRMATION_NUMBER, "created_ts", *output_cols),
        by=[CONFIRMATION_NUMBER],
        order=nulls_last("created_ts"),
        created_start_rn=row_number(),
        versions=group_total(),
    )
    reverse_rn_expr = "versions - created_start_rn + 1 AS created_end_rn"
    return cast_decimals_to_double(
        numbered.selectExpr("*", reverse_rn_expr).drop("versions")
    )
