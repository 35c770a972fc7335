"""Reports on revenue, margin and payments."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.clock import period_start_date, minutes_between
from movemart.functions.columns import (
    cast_decimals_to_double,
    named_columns,
    safe_divide,
)
from movemart.operators.as_of import as_of_join
from movemart.operators.joins import salted_join
from movemart.operators.ordered import (
    OrderedGroups,
    previous_non_null,
    row_number,
    running_max,
    running_sum,
    scan,
)
from movemart.operators.rollup import ChildAggregation, Measure
from movemart.operators.skew import stage_unless_small
from movemart.plans.facts.booking import aggregate_booking_versions
from movemart.plans.facts.credits import build_promotion_aggregation
from movemart.plans.facts.executed import compute_revenues
from movemart.plans.facts.lines import (
    HAS_CONFIRMATION_NUMBER,
    CONFIRMATION_NUMBER,
    matched_lines,
)
from movemart.plans.facts.payments import (
    customer_totals,
    get_confirmation_number_lookup,
    build_worker_pay_branch,
)
from movemart.plans.mart.build import build_confirmation_facts
from movemart.sources.bronze import Bronze

# An order is considered settled if the amounts charged and due differ by less than one cent.
SETTLEMENT_TOLERANCE = "0.01"


def market_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mart revenue, payments and worker pay by start market and move month, with subtotals.

    Each confirmation number is counted once, regardless of how many rows it has in the mart.
    """
    bronze = Bronze.at(spark, data_dir)
    amount_columns = (
        "booked_revenue_at_booking",
        "executed_revenue",
        "payment_amount",
        "pro_payment_total",
    )
    payments = customer_totals(bronze).selectExpr(
        CONFIRMATION_NUMBER, "total_amount AS payment_amount"
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in amount_columns}
    monthly_totals = (
        build_confirmation_facts(bronze, build_worker_pay_branch(bronze))
        .join(payments, CONFIRMATION_NUMBER, "left")
        .groupBy(
            "start_market_code",
            *named_columns(
                move_month=period_start_date("month", "booked_start_time_at_move_start")
            ),
        )
        .agg(*named_columns(orders="count(*)", **sum_exprs))
    )
    level_expr = "CASE grouping_id() WHEN 0 THEN 'market_month' WHEN 1 THEN 'market' ELSE 'total' END"
    return cast_decimals_to_double(
        monthly_totals.rollup("start_market_code", "move_month")
        .agg(*named_columns(rollup_level=level_expr, orders="sum(orders)", **sum_exprs))
        .select(
            "rollup_level", "start_market_code", "move_month", "orders", *amount_columns
        )
    )


def order_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each completed order's margin after promotions, goodwill, settlements and worker pay."""
    bronze = Bronze.at(spark, data_dir)
    credit_lines = bronze.lines.filter(rules.CREDIT_LINE)
    credit_aggregation = ChildAggregation(
        credit_lines, {"credited": Measure("sum", "unitprice")}
    )
    margin_expr = "executed_revenue - credits - worker_pay"
    return cast_decimals_to_double(
        compute_revenues(bronze, credit_aggregation, build_worker_pay_branch(bronze))
        .filter(f"is_standard AND {HAS_CONFIRMATION_NUMBER}")
        .selectExpr(
            CONFIRMATION_NUMBER,
            "combined_revenue AS executed_revenue",
            "-coalesce(credited, 0) AS credits",
            "coalesce(pro_payment_total, 0) AS worker_pay",
        )
        .select(
            "*",
            *named_columns(
                margin=margin_expr,
                margin_rate=safe_divide(margin_expr, "executed_revenue"),
            ),
        )
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's executed revenue, net of promotions, with the amount charged."""
    bronze = Bronze.at(spark, data_dir)
    amounts_due = (
        compute_revenues(bronze, build_promotion_aggregation(bronze))
        .filter(f"is_standard AND {HAS_CONFIRMATION_NUMBER}")
        .selectExpr(
            CONFIRMATION_NUMBER,
            "combined_revenue + coalesce(promo_amount, 0) AS amount_due",
        )
    )
    amounts_charged = (
        customer_totals(bronze)
        .filter(HAS_CONFIRMATION_NUMBER)
        .selectExpr(
            CONFIRMATION_NUMBER,
            "coalesce(total_amount_without_refunds, 0) AS amount_charged",
        )
    )
    outcome_expr = f"""CASE
        WHEN amount_due IS NULL THEN 'no_revenue'
        WHEN amount_charged IS NULL THEN 'no_payment'
        WHEN difference <= -{SETTLEMENT_TOLERANCE} THEN 'underpaid'
        WHEN difference >= {SETTLEMENT_TOLERANCE} THEN 'overpaid'
        ELSE 'settled'
    END"""
    return cast_decimals_to_double(
        amounts_due.join(amounts_charged, CONFIRMATION_NUMBER, "full")
        .selectExpr(
            "*", "coalesce(amount_charged, 0) - coalesce(amount_due, 0) AS difference"
        )
        .selectExpr("*", f"{outcome_expr} AS outcome")
    )


def booking_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in booked revenue and planned start for each booking revision.

    Changes are measured against the previous non-null value.
    """
    revisions = scan(
        _get_dated_revisions(Bronze.at(spark, data_dir)),
        by=[CONFIRMATION_NUMBER],
        order=["created_ts"],
        revision=row_number(),
        earlier_revenue=previous_non_null("booked_revenue"),
        earlier_start=previous_non_null("start_ts"),
    )
    return cast_decimals_to_double(
        revisions.selectExpr(
            CONFIRMATION_NUMBER,
            "revision",
            "created_ts",
            "booked_revenue",
            "booked_revenue - earlier_revenue AS revenue_change",
            "start_ts",
            f"{minutes_between('earlier_start', 'start_ts')} AS start_shift_minutes",
        )
    )


def booked_value_at_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer payment to the booked revenue as of the time it was processed."""
    bronze = Bronze.at(spark, data_dir)
    payments = (
        salted_join(
            bronze.transactions.filter(rules.CUSTOMER_PAYMENT),
            get_confirmation_number_lookup(bronze)
            .filter(HAS_CONFIRMATION_NUMBER)
            .distinct(),
            "order_uuid",
            spread_by="transaction_sfid",
        )
        .select("transaction_sfid", CONFIRMATION_NUMBER, "processed_ts", "amount")
        .distinct()
    )
    revisions = _get_dated_revisions(bronze).selectExpr(
        CONFIRMATION_NUMBER, "created_ts AS revision_ts", "booked_revenue"
    )
    return cast_decimals_to_double(
        as_of_join(
            payments,
            revisions,
            [CONFIRMATION_NUMBER],
            "processed_ts",
            "revision_ts",
            "transaction_sfid",
        )
    )


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each order's processed transactions with running and peak balances."""
    entries = stage_unless_small(
        Bronze.at(spark, data_dir)
        .transactions.filter(f"{rules.PROCESSED} AND order_uuid IS NOT NULL")
        .select("transaction_sfid", "order_uuid", "processed_ts", "amount")
        .distinct()
    )
    ledger_window = OrderedGroups(
        entries, ["order_uuid"], ["processed_ts", "transaction_sfid"]
    )
    entries = ledger_window.scan(
        entries, entry_number=row_number(), balance=running_sum("amount")
    )
    return cast_decimals_to_double(
        ledger_window.scan(entries, peak_balance=running_max("balance")).selectExpr(
            "transaction_sfid",
            "order_uuid",
            "entry_number",
            "processed_ts",
            "amount",
            "balance",
            "peak_balance",
        )
    )


def _get_dated_revisions(bronze: Bronze) -> DataFrame:
    lines = matched_lines(bronze).filter(
        f"{rules.BOOKED_LINE} AND {HAS_CONFIRMATION_NUMBER}"
    )
    versions = aggregate_booking_versions(lines.filter("created_ts IS NOT NULL"))
    return versions.select(
        CONFIRMATION_NUMBER, "created_ts", "booked_revenue", "start_ts"
    )
