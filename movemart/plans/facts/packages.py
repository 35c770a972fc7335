"""Packages sold on each order."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.columns import named_columns
from movemart.operators.ordered import nulls_last
from movemart.plans.facts.lines import (
    HAS_CONFIRMATION_NUMBER,
    LINE_ID,
    CONFIRMATION_NUMBER,
    matched_lines,
)
from movemart.sources.bronze import Bronze

# Cancelled lines are included.
IS_ACTIVE_PACKAGE = f"({rules.PACKAGE} AND {rules.NOT_REMOVED})"
PACKAGE_SORT_ORDER = ", ".join(
    [*nulls_last("created_ts"), LINE_ID, *nulls_last("product_name")]
)


def package_lines(bronze: Bronze) -> DataFrame:
    """Return matched package lines, excluding removed lines."""
    return matched_lines(bronze).filter(IS_ACTIVE_PACKAGE)


def get_first_packages(bronze: Bronze) -> DataFrame:
    """Return the earliest package and the distinct package line count per confirmation number."""
    return (
        package_lines(bronze)
        .filter(HAS_CONFIRMATION_NUMBER)
        .groupBy(CONFIRMATION_NUMBER)
        .agg(
            *named_columns(
                earliest=f"min(struct({PACKAGE_SORT_ORDER}, product_code))",
                package_lines=f"count(DISTINCT {LINE_ID})",
            )
        )
        .selectExpr(
            CONFIRMATION_NUMBER,
            "earliest.product_code",
            "earliest.product_name AS name",
            "package_lines",
        )
    )


def package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per package line, so an order with several packages has several rows."""
    lines = package_lines(Bronze.at(spark, data_dir))
    return lines.selectExpr(CONFIRMATION_NUMBER, "product_code", "product_name AS name")


def package_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the earliest package per order, so joining it never fans out order rows."""
    return get_first_packages(Bronze.at(spark, data_dir))
