"""Summary of the source data quality issues that affect the order mart."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.operators.joins import salted_join
from movemart.plans.facts.credits import damage_claims
from movemart.plans.facts.lines import LINE_ID
from movemart.plans.quality.checks import (
    KeyCheck,
    build_duplicate_key_check,
    run_checks,
)
from movemart.plans.quality.keys import build_monitored_key_checks
from movemart.sinks.table import publish
from movemart.sources.bronze import Bronze


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish violation counts for seven checks. A failed check does not fail the job.

    Four checks detect duplicate keys. The others count orphaned lines, orders with multiple
    packages, and orders where joining claims to settlements causes fan-out.
    """
    bronze = Bronze.at(spark, data_dir)
    package_codes = bronze.products.filter(rules.PACKAGE).select("product_code")
    package_lines = salted_join(
        bronze.lines.filter(rules.NOT_REMOVED),
        package_codes,
        "product_code",
        "left_semi",
        spread_by=LINE_ID,
    )
    checks = build_monitored_key_checks(bronze) | {
        "orphan_lines": KeyCheck(
            "order_sfid",
            "if(value IS NULL OR other_rows = 0, own_rows, 0)",
            bronze.lines,
            bronze.orders,
        ),
        "several_packages": build_duplicate_key_check(package_lines, "order_sfid"),
        "damage_fanout": KeyCheck(
            "order_sfid",
            "if(least(own_rows, other_rows) > 0 AND greatest(own_rows, other_rows) > 1, 1, 0)",
            damage_claims(bronze),
            bronze.lines.filter(rules.SETTLEMENT),
        ),
    }
    report = run_checks(spark, checks).selectExpr("*", "offenders = 0 AS passed")
    return publish(report, output_dir, "quality_report")
