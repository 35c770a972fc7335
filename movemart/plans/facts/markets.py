"""Start and end markets for each order."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions.clock import descending_sort_key
from movemart.operators.rollup import ChildAggregation, Measure
from movemart.plans.facts.lines import (
    HAS_CONFIRMATION_NUMBER,
    aggregate_by_confirmation_number,
)
from movemart.sources.bronze import Bronze

MAX_MARKET_MEASURES = {
    "start_market_code": Measure("max", "start_market_code"),
    "end_market_code": Measure("max", "end_market_code"),
}

# Structs compare field by field with nulls lowest, so these order by timestamp, then market code.
FIRST_LAST_MARKET_MEASURES = {
    "start_market_code": Measure(
        "max",
        f"struct({descending_sort_key('start_ts')}, start_market_code AS code)",
        where="start_market_code IS NOT NULL",
        finish="{}.code",
    ),
    "end_market_code": Measure(
        "max",
        "struct(end_ts, end_market_code AS code)",
        where="end_market_code IS NOT NULL",
        finish="{}.code",
    ),
}


def order_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum start and end market codes per order, as reported in the mart."""
    bronze = Bronze.at(spark, data_dir)
    return aggregate_by_confirmation_number(
        bronze, ChildAggregation(bronze.lines, MAX_MARKET_MEASURES)
    ).filter(HAS_CONFIRMATION_NUMBER)


def order_markets_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markets of each order's earliest-starting and latest-ending lines.

    Lines with a null timestamp have the lowest priority. Ties go to the highest market code.
    """
    bronze = Bronze.at(spark, data_dir)
    return aggregate_by_confirmation_number(
        bronze, ChildAggregation(bronze.lines, FIRST_LAST_MARKET_MEASURES)
    ).filter(HAS_CONFIRMATION_NUMBER)
