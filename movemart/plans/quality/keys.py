"""Duplicate detection for join keys that are expected to be unique."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from movemart.functions.columns import named_columns, union_all
from movemart.operators.joins import salted_join
from movemart.operators.skew import stage_unless_small
from movemart.plans.quality.checks import KeyCheck, build_duplicate_key_check
from movemart.session import run_concurrently
from movemart.sources.bronze import Bronze

# The mart's join keys, as (table, column) pairs.
JOIN_KEYS = (
    ("bronze_order", "order_sfid"),
    ("bronze_order", "order_code"),
    ("bronze_order", "confirmation_number"),
    ("bronze_order_product", "order_product_sfid"),
    ("bronze_order_product", "order_product_uuid"),
    ("bronze_job_slot", "job_slot_sfid"),
    ("bronze_product", "product_code"),
    ("bronze_market", "market_code"),
    ("bronze_account", "account_sfid"),
)

# Keys whose duplicates are reported on every mart build.
MONITORED_KEYS = {
    "confirmation_number": "bronze_order",
    "product_code": "bronze_product",
    "market_code": "bronze_market",
    "account_sfid": "bronze_account",
}


class KeyViolationError(ValueError):
    """Raised when a key column contains null or duplicate values."""


def assert_unique(rows: DataFrame, key: str) -> None:
    """Raise ``KeyViolationError`` with sample values if ``key`` contains nulls or duplicates."""
    violations = rows.groupBy(key).count().filter(f"count > 1 OR {key} IS NULL").take(3)
    if violations:
        raise KeyViolationError(
            f"{key} must be unique and not null: {[row[0] for row in violations]}"
        )


def build_monitored_key_checks(bronze: Bronze) -> dict[str, KeyCheck]:
    """Build a duplicate key check for each entry in ``MONITORED_KEYS``."""
    return {
        f"repeated_{key}": build_duplicate_key_check(bronze.table(table), key)
        for key, table in MONITORED_KEYS.items()
    }


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every join key value that occurs in more than one row.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting records.
    """
    bronze = Bronze.at(spark, data_dir).check({table for table, _ in JOIN_KEYS})
    return union_all(
        run_concurrently(
            spark,
            [
                partial(_find_duplicate_keys, bronze, *join_key)
                for join_key in JOIN_KEYS
            ],
        )
    )


def _find_duplicate_keys(bronze: Bronze, table: str, key: str) -> DataFrame:
    """Find duplicates using only the key column, then compare full rows for just those keys."""
    df = bronze.table(table)
    key_counts = df.dropna(subset=key).groupBy(key).count()
    duplicate_keys = stage_unless_small(key_counts.filter("count > 1").select(key))
    return (
        salted_join(df, duplicate_keys, key, "left_semi", spread_by=df.columns)
        .groupBy(*df.columns)
        .count()
        .groupBy(*named_columns(key_value=key))
        .agg(*named_columns(row_count="sum(count)", distinct_rows="count(*)"))
        .selectExpr(f"'{table}' AS table_name", f"'{key}' AS column_name", "*")
    )
