"""Audits of orders and amounts that the mart's existing business rules drop or duplicate."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.clock import period_start_date
from movemart.functions.columns import cast_decimals_to_double, named_columns
from movemart.operators.joins import flag_matches, salted_join
from movemart.operators.rollup import ChildAggregation, Measure
from movemart.plans.facts.executed import compute_revenues
from movemart.plans.facts.lines import (
    HAS_CONFIRMATION_NUMBER,
    LINE_ID,
    CONFIRMATION_NUMBER,
    aggregate_by_confirmation_number,
    with_product,
)
from movemart.plans.facts.payments import get_confirmation_number_lookup
from movemart.plans.mart.build import (
    REQUIRED_LINE_MEASURES,
    build_confirmation_facts,
    join_facts_and_dimensions,
)
from movemart.sources.bronze import Bronze


def dropped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that are missing from the mart, each with the first reason that applies."""
    bronze = Bronze.at(spark, data_dir)
    line_measures = {"has_line": Measure("max", "true")} | REQUIRED_LINE_MEASURES
    line_flags = aggregate_by_confirmation_number(
        bronze, ChildAggregation(with_product(bronze, bronze.lines), line_measures)
    )
    reason_expr = f"""CASE
        WHEN {CONFIRMATION_NUMBER} IS NULL THEN 'no_confirmation_number'
        WHEN has_line IS NULL THEN 'no_lines'
        WHEN has_booked_line IS NULL THEN 'no_booked_line'
        WHEN has_timed_line IS NULL THEN 'no_timed_line'
    END"""
    return (
        salted_join(
            bronze.orders,
            line_flags,
            CONFIRMATION_NUMBER,
            "left",
            spread_by="order_sfid",
        )
        .selectExpr(
            "order_sfid",
            CONFIRMATION_NUMBER,
            "order_status",
            f"{reason_expr} AS reason",
        )
        .filter("reason IS NOT NULL")
        .distinct()
    )


def mart_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List confirmation numbers with multiple mart rows and how much a sum overstates their revenue.

    The fan-out is counted without being materialized: identical package lines stay aggregated.
    """
    bronze = Bronze.at(spark, data_dir)
    orders = bronze.orders.filter(HAS_CONFIRMATION_NUMBER)
    package_counts = (
        join_facts_and_dimensions(bronze, orders, build_confirmation_facts(bronze))
        .groupBy(
            CONFIRMATION_NUMBER,
            "executed_revenue",
            "package_code",
            "package_name",
            "package_rows",
        )
        .count()
    )
    return cast_decimals_to_double(
        package_counts.groupBy(CONFIRMATION_NUMBER)
        .agg(
            *named_columns(
                mart_rows="sum(count * coalesce(package_rows, 1))",
                package_rows="coalesce(sum(package_rows), 0)",
                revenue="max(executed_revenue)",
            )
        )
        .filter("mart_rows > 1")
        .join(
            orders.groupBy(CONFIRMATION_NUMBER).agg(
                *named_columns(order_rows="count(*)")
            ),
            CONFIRMATION_NUMBER,
        )
        .selectExpr(
            CONFIRMATION_NUMBER,
            "mart_rows",
            "order_rows",
            "package_rows",
            "revenue * (mart_rows - 1) AS overstated_revenue",
        )
    )


def legacy_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the mart drops or double-counts the revenue of each legacy-rule order.

    Revenue is dropped unless the standard rule also applies. When both rules apply, fixed prices
    included by both are double-counted.
    """
    double_counted_expr = "coalesce(fixed_under_both_rules, 0)"
    finding_expr = f"""CASE
        WHEN NOT is_standard THEN 'lost'
        WHEN {double_counted_expr} != 0 THEN 'double_counted'
        ELSE 'ok'
    END"""
    return cast_decimals_to_double(
        compute_revenues(Bronze.at(spark, data_dir))
        .filter("is_legacy")
        .selectExpr(
            CONFIRMATION_NUMBER,
            "legacy_revenue",
            "standard_revenue",
            f"{double_counted_expr} AS counted_twice",
            f"{finding_expr} AS finding",
        )
    )


def transaction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all transactions by month and category: customer, worker pay, both, or neither."""
    bronze = Bronze.at(spark, data_dir)
    order_ids = bronze.orders.select("order_sfid")
    lines = salted_join(
        bronze.lines, order_ids, "order_sfid", "left_semi", spread_by=LINE_ID
    )
    matched_slots = salted_join(
        bronze.slots,
        lines.select(LINE_ID),
        LINE_ID,
        "left_semi",
        spread_by="job_slot_sfid",
    )
    transactions = bronze.transactions.selectExpr(
        "transaction_sfid",
        "order_uuid",
        "job_slot_sfid",
        "amount",
        f"{period_start_date('month', 'processed_ts')} AS processed_month",
        f"{rules.NOT_A_TIP} AS is_payment",
    ).distinct()
    salt_options = {"spread_by": "transaction_sfid", "sample_from": bronze.transactions}
    confirmation_lookup = get_confirmation_number_lookup(bronze)
    transactions = flag_matches(
        transactions, confirmation_lookup, "order_uuid", "has_order", **salt_options
    )
    transactions = flag_matches(
        transactions, matched_slots, "job_slot_sfid", "is_pay", **salt_options
    )
    coverage_expr = """CASE
        WHEN processed_month IS NULL THEN 'unprocessed'
        WHEN has_order AND is_payment AND is_pay THEN 'both'
        WHEN has_order AND is_payment THEN 'customer'
        WHEN is_pay THEN 'worker'
        WHEN has_order THEN 'excluded_description'
        ELSE 'unmatched'
    END"""
    return cast_decimals_to_double(
        transactions.groupBy(
            "processed_month", *named_columns(coverage=coverage_expr)
        ).agg(
            *named_columns(transactions="count(*)", amount="coalesce(sum(amount), 0)")
        )
    )
