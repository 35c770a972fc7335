"""Customer payment and worker payout aggregations."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.columns import cast_decimals_to_double, named_columns
from movemart.operators.joins import salted_join
from movemart.operators.rollup import ChildAggregation, Measure, roll_up
from movemart.plans.facts.lines import (
    LINE_ID,
    CONFIRMATION_NUMBER,
    aggregate_by_confirmation_number,
)
from movemart.sources.bronze import Bronze

CUSTOMER_TOTALS = {
    "total_amount": Measure("sum", "amount"),
    "deposit_amount": Measure("sum", "amount", rules.DEPOSIT),
    "refund_amount": Measure("sum", "amount", rules.REFUND),
    "number_of_refunds": Measure(
        "sum", f"if({rules.REFUND} AND amount IS NOT NULL, 1, 0)"
    ),
    "total_amount_without_refunds": Measure("sum", "amount", f"NOT {rules.REFUND}"),
    "deposit_ts": Measure("min", "processed_ts", rules.DEPOSIT),
}


def get_confirmation_number_lookup(bronze: Bronze) -> DataFrame:
    """Map order codes to confirmation numbers, keyed by ``order_uuid`` to join to transactions."""
    return bronze.orders.selectExpr("order_code AS order_uuid", CONFIRMATION_NUMBER)


def customer_totals(bronze: Bronze) -> DataFrame:
    """Aggregate ``CUSTOMER_TOTALS`` for each confirmation number with customer payments."""
    payments = ChildAggregation(
        bronze.transactions.filter(rules.CUSTOMER_PAYMENT), CUSTOMER_TOTALS
    )
    orders = get_confirmation_number_lookup(bronze)
    return roll_up(
        orders,
        "order_uuid",
        CONFIRMATION_NUMBER,
        payments,
        sample_from=bronze.order_sample,
    )


def with_paid_amount(bronze: Bronze, orders: DataFrame, condition: str) -> DataFrame:
    """Add ``paid``: the sum of an order's distinct transactions matching ``condition``, or null."""
    paid_amounts = (
        bronze.transactions.filter(condition)
        .selectExpr("transaction_sfid", "order_uuid AS order_code", "amount")
        .distinct()
        .groupBy("order_code")
        .agg(*named_columns(paid="sum(amount)"))
    )
    return salted_join(
        orders,
        paid_amounts,
        "order_code",
        "left",
        spread_by="order_sfid",
        sample_from=bronze.orders,
    )


def build_worker_pay_branch(bronze: Bronze) -> ChildAggregation:
    """Build the processed payout aggregation, linked to orders via job slots and order lines.

    Payouts are pre-aggregated before each join, reusing the shuffle the join already requires. This
    limits skew: each task emits one row per slot or line, however many payouts or slots it has.
    """
    agg_exprs = named_columns(amount="sum(amount)")
    payouts = (
        bronze.transactions.filter(rules.PROCESSED)
        .groupBy("job_slot_sfid")
        .agg(*agg_exprs)
        .join(bronze.slots.select("job_slot_sfid", LINE_ID), "job_slot_sfid")
        .groupBy(LINE_ID)
        .agg(*agg_exprs)
        .join(bronze.lines.select(LINE_ID, "order_sfid"), LINE_ID)
    )
    return ChildAggregation(payouts, {"pro_payment_total": Measure("sum", "amount")})


def customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's processed customer payments, deposits and refunds, excluding tips."""
    return cast_decimals_to_double(customer_totals(Bronze.at(spark, data_dir)))


def pro_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total worker payouts, including tips."""
    bronze = Bronze.at(spark, data_dir)
    return cast_decimals_to_double(
        aggregate_by_confirmation_number(bronze, build_worker_pay_branch(bronze))
    )
