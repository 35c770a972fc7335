"""Reports on punctuality, staffing and worker pay. Duplicate source rows are counted once."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.clock import period_start_date, minutes_between, seconds_between
from movemart.functions.columns import (
    cast_decimals_to_double,
    named_columns,
    safe_divide,
)
from movemart.operators.intervals import find_overlapping_pairs
from movemart.operators.joins import salted_join
from movemart.operators.quantiles import cumulative_counts, quantile
from movemart.plans.facts.crew import LINE_UUID
from movemart.plans.facts.lines import LINE_ID, CONFIRMATION_NUMBER
from movemart.sources.bronze import Bronze

LATE_AFTER_MINUTES = 15


def get_worked_shifts(slots: DataFrame, *columns: str) -> DataFrame:
    """Return the id, ``minutes`` and ``columns`` of distinct slots with at least a minute worked."""
    shifts = slots.selectExpr(
        "job_slot_sfid", f"{rules.SHIFT_MINUTES} AS minutes", *columns
    )
    return shifts.filter("minutes > 0").distinct()


def start_delay_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the minutes from a line's planned start to its first clock-in, by market and month."""
    bronze = Bronze.at(spark, data_dir)
    arrivals = (
        bronze.slots.filter(f"{rules.ASSIGNED_SLOT} AND clock_in_ts IS NOT NULL")
        .groupBy(LINE_UUID)
        .agg(*named_columns(arrival_ts="min(clock_in_ts)"))
    )
    group_keys = ["start_market_code", "start_month"]
    scheduled_lines = bronze.lines.filter("start_ts IS NOT NULL")
    delays = (
        salted_join(scheduled_lines, arrivals, LINE_UUID, spread_by=LINE_ID)
        .selectExpr(
            LINE_UUID,
            LINE_ID,
            "start_market_code",
            f"{period_start_date('month', 'start_ts')} AS start_month",
            f"{minutes_between('start_ts', 'arrival_ts')} AS delay",
        )
        .distinct()
    )
    return (
        cumulative_counts(delays, group_keys, "delay")
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                line_count="sum(frequency)",
                late_lines=f"sum(if(delay > {LATE_AFTER_MINUTES}, frequency, 0))",
                mean_delay="sum(delay * frequency) / sum(frequency)",
                median_delay=quantile("delay", 50),
                p90_delay=quantile("delay", 90),
            )
        )
    )


def staffing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines of completed orders whose actual and booked worker counts differ."""
    bronze = Bronze.at(spark, data_dir)
    actual_staffing = (
        get_worked_shifts(bronze.slots.filter(rules.CREW_SLOT), LINE_UUID)
        .groupBy(LINE_UUID)
        .agg(*named_columns(shifts="count(*)", minutes="sum(minutes)"))
    )
    completed_orders = (
        bronze.orders.filter(rules.COMPLETED)
        .select("order_sfid", CONFIRMATION_NUMBER)
        .distinct()
    )
    crew_lines = bronze.lines.filter(rules.CREW_LINE)
    lines = salted_join(crew_lines, completed_orders, "order_sfid", spread_by=LINE_ID)
    return cast_decimals_to_double(
        salted_join(
            lines,
            actual_staffing,
            LINE_UUID,
            "left",
            spread_by=LINE_ID,
            sample_from=crew_lines,
        )
        .selectExpr(
            LINE_ID,
            CONFIRMATION_NUMBER,
            "CAST(workers AS BIGINT) AS workers_booked",
            "coalesce(shifts, 0) AS workers_actual",
            "workers * estimated_duration * 60 AS minutes_planned",
            "coalesce(minutes, 0) AS minutes_worked",
        )
        .filter("workers_actual != workers_booked")
        .distinct()
    )


def worker_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of slots on which one worker was clocked in at the same time."""
    shifts = (
        Bronze.at(spark, data_dir)
        .slots.filter("worker_sfid IS NOT NULL AND clock_out_ts > clock_in_ts")
        .select("worker_sfid", "job_slot_sfid", "clock_in_ts", "clock_out_ts")
        .distinct()
    )
    pairs = find_overlapping_pairs(
        shifts, "worker_sfid", "job_slot_sfid", "clock_in_ts", "clock_out_ts"
    )
    overlap_seconds = seconds_between(
        "second.clock_in_ts", "least(first.clock_out_ts, second.clock_out_ts)"
    )
    return cast_decimals_to_double(
        pairs.selectExpr(
            "worker_sfid",
            "first.job_slot_sfid AS first_slot_sfid",
            "second.job_slot_sfid AS second_slot_sfid",
            f"{overlap_seconds} AS overlap_seconds",
        )
    )


def worker_weekly_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutes worked, pay and hourly rate by worker and shift start week."""
    bronze = Bronze.at(spark, data_dir)
    shifts = get_worked_shifts(
        bronze.slots.filter("worker_sfid IS NOT NULL"),
        "worker_sfid",
        f"{period_start_date('week', 'clock_in_ts')} AS week_start",
    )
    payouts = (
        bronze.transactions.filter(rules.PROCESSED)
        .select("transaction_sfid", "job_slot_sfid", "amount")
        .distinct()
        .groupBy("job_slot_sfid")
        .agg(*named_columns(paid="coalesce(sum(amount), 0)"))
    )
    return cast_decimals_to_double(
        shifts.join(payouts, "job_slot_sfid", "left")
        .groupBy("worker_sfid", "week_start")
        .agg(
            *named_columns(
                shifts="count(*)",
                minutes_worked="sum(minutes)",
                pay="coalesce(sum(paid), 0)",
                unpaid_shifts="count_if(paid IS NULL)",
            )
        )
        .selectExpr("*", f"{safe_divide('pay * 60', 'minutes_worked')} AS hourly_rate")
    )
