"""Validate order lines before they are used in revenue metrics."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.operators.joins import flag_matches
from movemart.plans.facts.lines import LINE_ID
from movemart.sinks.folders import resolve_output_folder
from movemart.sinks.table import Table
from movemart.sources.bronze import Bronze

# Maps each rejection reason to its SQL predicate. Reasons are reported in this order.
LINE_REJECTION_RULES = {
    "unknown_order": "NOT has_order",
    "unknown_product": "NOT has_product",
    "no_price": "unitprice IS NULL",
    "unknown_strategy": f"({rules.FIXED_PRICE} OR {rules.HOURLY_PRICE}) IS NOT TRUE",
    "ends_before_start": "end_ts < start_ts",
    "negative_quantity": "workers < 0 OR estimated_duration < 0 OR billable_duration < 0",
}


def validated_lines(bronze: Bronze) -> DataFrame:
    """Return distinct order lines with comma-separated rejection ``reasons`` (null if valid)."""
    lines = bronze.lines
    salt_options = {"spread_by": LINE_ID, "sample_from": lines}
    flagged_lines = flag_matches(
        lines, bronze.products, "product_code", "has_product", **salt_options
    )
    flagged_lines = flag_matches(
        flagged_lines, bronze.orders, "order_sfid", "has_order", **salt_options
    )
    rule_exprs = ", ".join(
        f"if({predicate}, '{reason}', NULL)"
        for reason, predicate in LINE_REJECTION_RULES.items()
    )
    reasons_expr = f"nullif(concat_ws(',', {rule_exprs}), '') AS reasons"
    return flagged_lines.selectExpr(*lines.columns, reasons_expr).distinct()


def order_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine each order line and return the validation results.

    Lines are stored in the ``accepted`` and ``quarantine`` partitions of ``validated_lines``. Both
    are published atomically, so a failure cannot leave a line in both partitions or in neither.
    """
    lines = validated_lines(Bronze.at(spark, data_dir))
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/validated_lines")
    table.replace_partitions(
        lines.selectExpr(
            "*", "if(reasons IS NULL, 'accepted', 'quarantine') AS verdict"
        ),
        "verdict",
        ["accepted", "quarantine"],
    )
    return table.read().selectExpr(LINE_ID, "reasons IS NULL AS accepted", "reasons")
