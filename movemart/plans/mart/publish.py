"""Full builds of the order mart, from the raw tables to the published table."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from movemart.operators.ranking import first_per_group
from movemart.operators.sieve import drop_repeats
from movemart.plans.facts.lines import LINE_ID, CONFIRMATION_NUMBER
from movemart.plans.mart.build import ALL_CORRECTIONS, build_mart
from movemart.plans.quality.checks import run_checks
from movemart.plans.quality.keys import assert_unique, build_monitored_key_checks
from movemart.session import run_concurrently
from movemart.sinks.folders import resolve_output_folder, stage, staging_area
from movemart.sinks.table import Table, publish
from movemart.sources.bronze import Bronze
from movemart.sources.schemas import MART_INPUTS, RECORD_TABLES

log = logging.getLogger(__name__)


def order_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 55-column order table from the eleven raw tables and publish it.

    Preserves the existing calculations, including known quirks: an order has one row per package
    line, and duplicate input rows are all counted. Duplicate keys are never dropped; they are
    logged and counted in the ``order_mart_key_checks`` table.
    """
    bronze = Bronze.at(spark, data_dir).check(RECORD_TABLES)
    output_dir = resolve_output_folder(spark, output_dir)
    with staging_area(spark):
        mart, _ = run_concurrently(
            spark,
            [
                lambda: publish(build_mart(bronze), output_dir, "order_mart"),
                lambda: _log_duplicate_keys(bronze, output_dir),
            ],
        )
    return mart


def _log_duplicate_keys(bronze: Bronze, output_dir: str) -> None:
    results = run_checks(bronze.spark, build_monitored_key_checks(bronze))
    results = publish(results, output_dir, "order_mart_key_checks")
    for check in results.filter("offenders > 0").collect():
        log.warning(
            "%s: %d values can multiply mart rows", check.check_name, check.offenders
        )


def order_mart_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the order table with one row per confirmation number and no double counting.

    Deduplicates the inputs and applies all ``Corrections``. If a confirmation number is still
    duplicated, the job fails and the previously published table is left unchanged.
    """
    bronze = Bronze.at(spark, data_dir).check(MART_INPUTS)
    table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/order_mart_corrected"
    )
    with staging_area(spark):
        mart = build_mart(deduplicate_inputs(bronze), ALL_CORRECTIONS)
        table.replace(mart, check=partial(assert_unique, key=CONFIRMATION_NUMBER))
    return table.read()


def deduplicate_inputs(bronze: Bronze) -> Bronze:
    """Deduplicate the mart's inputs, keeping one lookup row per product, market and account.

    The four large tables each feed several facts, so they are deduplicated once up front.
    """
    orders, lines, slots, transactions = run_concurrently(
        bronze.spark,
        [
            partial(drop_repeats, bronze.orders, ["order_sfid"]),
            partial(drop_repeats, bronze.lines, [LINE_ID]),
            partial(drop_repeats, bronze.slots, ["job_slot_sfid"], whole_rows=False),
            partial(
                drop_repeats,
                bronze.transactions,
                ["transaction_sfid"],
                whole_rows=False,
            ),
        ],
    )
    by_name = "name NULLS LAST"
    return bronze.replacing(
        bronze_order=orders,
        bronze_order_product=lines,
        bronze_job_slot=slots,
        bronze_transaction=transactions,
        bronze_case=bronze.cases.distinct(),
        bronze_order_review=bronze.reviews.distinct(),
        bronze_product=stage(
            first_per_group(
                bronze.products, ["product_code"], f"{by_name}, family NULLS LAST"
            )
        ),
        bronze_market=first_per_group(bronze.markets, ["market_code"], by_name),
        bronze_account=first_per_group(bronze.accounts, ["account_sfid"], by_name),
    )
