"""Anomaly detection on order amounts within peer groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from movemart.functions import rules
from movemart.functions.columns import cast_decimals_to_double, named_columns
from movemart.operators.joins import salted_join
from movemart.operators.ordered import row_number, scan
from movemart.plans.facts.lines import LINE_ID, CONFIRMATION_NUMBER
from movemart.plans.facts.payments import build_worker_pay_branch
from movemart.sinks.folders import stage
from movemart.sources.bronze import Bronze

AMOUNT_COLUMNS = ("charged", "refunded", "credited", "worker_pay")
PEER_GROUP = f"CASE WHEN {rules.COMPLETED} OR {rules.CANCELLED} THEN order_status ELSE 'OPEN' END"
_TURNOVER = " + ".join(f"abs({amount})" for amount in AMOUNT_COLUMNS)


def _percent_of_turnover(amount_column: str) -> str:
    return f"CAST(coalesce(round(100 * try_divide({amount_column}, {_TURNOVER})), 0) AS INT)"


# Each signal is discretised to a small integer: a percentage, or a log-scale bin about 10% wide.
SIGNALS = {
    "charge_size": "CAST(round(10 * signum(charged) * log1p(abs(charged))) AS INT)",
    "refund_share": _percent_of_turnover("refunded"),
    "credit_share": _percent_of_turnover("credited"),
    "pay_share": _percent_of_turnover("worker_pay"),
}


def transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by how unusual their mix of charges, refunds, credits and worker pay is.

    Each of four signals is scored within the order's peer group: completed, cancelled or open.
    The score is the negative log of the empirical tail probability, the fraction of peers at least
    as extreme in the same direction (based on Li et al., "ECOD", 2022). ``anomaly_score`` is the
    sum of the four scores and ``main_signal`` is the largest contributor. Duplicate rows are
    counted once, and charges exclude tips.
    """
    order_amounts = cast_decimals_to_double(
        _aggregate_order_amounts(Bronze.at(spark, data_dir))
    )
    orders = stage(
        order_amounts.select("*", *named_columns(peers=PEER_GROUP, **SIGNALS))
    )
    tail_scores = stage(_compute_tail_scores(orders))
    for signal in SIGNALS:
        # Small enough to broadcast: at most three peer groups times a few hundred signal values.
        score_lookup = tail_scores.filter(f"signal = '{signal}'").selectExpr(
            "peers", f"value AS {signal}", f"surprise AS {signal}_surprise"
        )
        orders = orders.join(broadcast(score_lookup), ["peers", signal])

    score_structs = ", ".join(
        f"struct({name}_surprise AS size, '{name}' AS name)" for name in SIGNALS
    )
    scored_orders = orders.selectExpr(
        *order_amounts.columns,
        f"{' + '.join(f'{name}_surprise' for name in SIGNALS)} AS anomaly_score",
        f"greatest({score_structs}).name AS main_signal",
    )
    return scan(
        scored_orders,
        by=[],
        order=["-anomaly_score", "order_sfid"],
        anomaly_rank=row_number(),
    )


def _compute_tail_scores(orders: DataFrame) -> DataFrame:
    """Compute the negative log of the smaller tail probability per peer group, signal and value."""
    partition_by = "PARTITION BY peers, signal"
    left_tail, right_tail = (
        f"sum(count) OVER ({partition_by} ORDER BY value {direction})"
        for direction in ("ASC", "DESC")
    )
    return (
        orders.unpivot(["peers"], list(SIGNALS), "signal", "value")
        .groupBy("peers", "signal", "value")
        .count()
        .selectExpr(
            "*",
            f"ln(sum(count) OVER ({partition_by}) / least({left_tail}, {right_tail})) AS surprise",
        )
    )


def _aggregate_order_amounts(bronze: Bronze) -> DataFrame:
    customer_payments = (
        bronze.transactions.filter(rules.CUSTOMER_PAYMENT)
        .select(
            "transaction_sfid",
            "amount",
            *named_columns(order_code="order_uuid", back=rules.REFUND),
        )
        .distinct()
        .groupBy("order_code")
        .agg(
            *named_columns(
                charged="sum(if(back, 0, amount))", refunded="-sum(if(back, amount, 0))"
            )
        )
    )
    credits = (
        bronze.lines.filter(rules.CREDIT_LINE)
        .select(LINE_ID, "order_sfid", "unitprice")
        .distinct()
        .groupBy("order_sfid")
        .agg(*named_columns(credited="-sum(unitprice)"))
    )
    # Deduplicate first, because payouts are pre-aggregated before they are joined to orders.
    payouts = bronze.transactions.drop("order_uuid", "description")
    deduplicated_inputs = bronze.replacing(
        bronze_transaction=payouts.distinct(),
        bronze_job_slot=bronze.slots.select("job_slot_sfid", LINE_ID).distinct(),
        bronze_order_product=bronze.lines.select(LINE_ID, "order_sfid").distinct(),
    )
    order_payouts = build_worker_pay_branch(deduplicated_inputs).rows
    worker_pay = order_payouts.groupBy("order_sfid").agg(
        *named_columns(worker_pay="sum(amount)")
    )
    orders = bronze.orders.select(
        "order_sfid", "order_code", CONFIRMATION_NUMBER, "order_status"
    )
    return (
        salted_join(
            orders, customer_payments, "order_code", "left", spread_by="order_sfid"
        )
        .dropDuplicates(["order_sfid"])
        .join(credits, "order_sfid", "left")
        .join(worker_pay, "order_sfid", "left")
        .selectExpr(
            "order_sfid",
            CONFIRMATION_NUMBER,
            "order_status",
            *(f"coalesce({column}, 0) AS {column}" for column in AMOUNT_COLUMNS),
        )
    )
