"""Booked workers and actual time worked per order.

A job slot is one worker's assignment on an order line. To compute time worked, slots are joined
to lines on ``order_product_uuid``.
"""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.columns import named_columns
from movemart.operators.joins import salted_join
from movemart.operators.ordered import OrderedGroups, running_sum
from movemart.operators.repeat import repeat_rows
from movemart.operators.rollup import ChildAggregation, Measure
from movemart.operators.sieve import bloom_prefilter
from movemart.operators.skew import stage_unless_small
from movemart.plans.facts.lines import (
    LINE_ID,
    CONFIRMATION_NUMBER,
    aggregate_by_confirmation_number,
    with_order_header,
)
from movemart.sources.bronze import Bronze

LINE_UUID = "order_product_uuid"

# Sort the crew lead first: qualification level descending, nulls first.
_SENIORITY_ORDER = ["-CAST(minimum_qualification_level AS BIGINT)", "job_slot_sfid"]
_LEAD_WORKED = "NOT lead.is_cancelled"

BOOKED_PRO_MEASURES = {
    "number_of_pros_booked": Measure("sum", "workers"),
    "number_of_labor_pros_booked": Measure("sum", "workers", f"NOT {rules.TRUCK}"),
    "number_of_driver_pros_booked": Measure("sum", "workers", rules.TRUCK),
}
ACTUAL_TIME_MEASURES = {
    "actual_start_time_ts": Measure("min", "lead.clock_in_ts", _LEAD_WORKED),
    "actual_end_time_ts": Measure("max", "lead.clock_out_ts", _LEAD_WORKED),
}
ACTUAL_PRO_MEASURES = {
    "number_of_pros_actual": Measure("sum", "shifts", "shifts > 0"),
    "number_of_driver_pros_actual": Measure(
        "sum", f"if({rules.TRUCK}, shifts, 0)", "shifts > 0"
    ),
    "number_of_labor_pros_actual": Measure(
        "sum", f"if(NOT {rules.TRUCK}, shifts, 0)", "shifts > 0"
    ),
    "total_minutes_worked": Measure("sum", "minutes"),
    "transit_minutes_worked": Measure("sum", "minutes", rules.TRUCK),
}


def aggregate_crews(bronze: Bronze) -> DataFrame:
    """Return the ``lead`` slot and the ``shifts`` and ``minutes`` actually worked per line UUID."""
    lead_expr = (
        f"min(struct({', '.join(_SENIORITY_ORDER)}, {rules.CANCELLED_SLOT} AS is_cancelled,"
        " clock_in_ts, clock_out_ts))"
    )
    return (
        bronze.slots.filter(rules.CREW_SLOT)
        .selectExpr("*", f"{rules.SHIFT_MINUTES} AS minutes")
        .groupBy(LINE_UUID)
        .agg(
            *named_columns(
                lead=lead_expr,
                shifts="count_if(minutes > 0)",
                minutes="sum(minutes) FILTER (WHERE minutes > 0)",
            )
        )
    )


def get_lines_with_crews(bronze: Bronze) -> DataFrame:
    """Join lines to the output of ``aggregate_crews``, dropping lines without slots."""
    lines = bloom_prefilter(bronze.lines, bronze.slots.select(LINE_UUID))
    return salted_join(
        lines,
        aggregate_crews(bronze),
        LINE_UUID,
        spread_by=LINE_ID,
        sample_from=bronze.line_sample,
    )


def booked_pros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, labor and driver headcount booked per order, including removed lines."""
    bronze = Bronze.at(spark, data_dir)
    return aggregate_by_confirmation_number(
        bronze, ChildAggregation(bronze.lines, BOOKED_PRO_MEASURES)
    )


def actual_pros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order's slots with at least one minute worked and sum their minutes.

    Cancelled slots are included.
    """
    bronze = Bronze.at(spark, data_dir)
    return aggregate_by_confirmation_number(
        bronze,
        ChildAggregation(
            get_lines_with_crews(bronze).filter("shifts > 0"), ACTUAL_PRO_MEASURES
        ),
    )


def order_actual_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each move's actual start and end from its crew leads' clock-in and clock-out times.

    Lines whose lead slot was cancelled are excluded, even if other workers clocked in.
    """
    bronze = Bronze.at(spark, data_dir)
    return aggregate_by_confirmation_number(
        bronze,
        ChildAggregation(
            get_lines_with_crews(bronze).filter(_LEAD_WORKED), ACTUAL_TIME_MEASURES
        ),
    )


def job_slot_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's slots with minutes worked and seniority rank ``rn`` within the line."""
    bronze = Bronze.at(spark, data_dir)
    output_cols = ["clock_in_ts", "clock_out_ts", "product_code", "job_slot_status"]
    lines = with_order_header(bronze, bronze.lines).select(
        LINE_UUID, LINE_ID, CONFIRMATION_NUMBER, "product_code"
    )
    slots = bronze.slots.filter(rules.CREW_SLOT).drop(LINE_ID, "worker_sfid")
    joined = salted_join(slots, lines, LINE_UUID, spread_by="job_slot_sfid")
    slot_counts = stage_unless_small(
        joined.groupBy(*joined.columns).agg(*named_columns(copies="count(*)"))
    )
    by_seniority = OrderedGroups(slot_counts, [LINE_ID], _SENIORITY_ORDER)
    ranked = by_seniority.scan(slot_counts, last_rn=running_sum("copies"))
    return repeat_rows(
        ranked, "copies", "copy", ["job_slot_sfid"], counts_from=slot_counts
    ).selectExpr(
        CONFIRMATION_NUMBER,
        LINE_ID,
        "job_slot_sfid",
        "last_rn - copies + copy AS rn",
        *output_cols,
        f"{rules.SHIFT_MINUTES} AS minutes_worked",
    )
