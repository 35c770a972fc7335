"""Cascade order deletes across the raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from movemart.functions.columns import union_all
from movemart.operators.joins import flag_matches, salted_join
from movemart.operators.ranking import first_per_group
from movemart.plans.facts.lines import LINE_ID, CONFIRMATION_NUMBER
from movemart.plans.ingest.change_log import (
    IS_DELETE,
    NEWEST_FIRST,
    changes_to_versions,
    orders_to_versions,
)
from movemart.session import run_concurrently
from movemart.sinks.folders import resolve_output_folder, stage, staging_area
from movemart.sinks.table import Table, publish
from movemart.sources.bronze import Bronze

PURGED_TABLES = (
    "bronze_order",
    "bronze_order_change",
    "bronze_order_product",
    "bronze_order_product_location",
    "bronze_job_slot",
    "bronze_transaction",
    "bronze_case",
    "bronze_order_review",
)
PURGE_COUNTS_SCHEMA = (
    "table_name string, rows_read long, rows_purged long, rows_kept long"
)


class IncompletePurgeError(ValueError):
    """Raised when a purged table still contains a deleted order."""


def deleted_order_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the raw tables without deleted orders or their dependent rows, and return row counts.

    Copies are written to ``purged/<table>`` and deleted IDs to ``deleted_orders``. The change log
    keeps its DELETE records as tombstones so that a late-arriving change cannot restore an order.
    Payments and reviews are retained if a remaining order shares their order code or confirmation
    number. The inputs are not modified.
    """
    bronze = Bronze.at(spark, data_dir).check(PURGED_TABLES)
    output_dir = resolve_output_folder(spark, output_dir)

    def write_purged_table(
        name: str, rows: DataFrame, deleted: DataFrame
    ) -> tuple[str, int, int, int]:
        table = Table(spark, f"{output_dir}/purged/{name}")
        raw_df = bronze.table(name)
        table.replace(
            rows.select(*raw_df.columns), check=partial(assert_purged, deleted=deleted)
        )
        read_count = raw_df.count()
        retained_count = table.read().count()
        return name, read_count, read_count - retained_count, retained_count

    with staging_area(spark):
        latest_versions = _get_latest_order_versions(bronze)
        deleted = latest_versions.filter("is_deleted").select("order_sfid")
        deleted = publish(deleted, output_dir, "deleted_orders")
        retained_rows = _get_retained_rows(
            bronze, deleted, latest_versions.filter("NOT is_deleted")
        )
        write_tasks = [
            partial(write_purged_table, name, rows, deleted)
            for name, rows in retained_rows.items()
        ]
        return spark.createDataFrame(
            run_concurrently(spark, write_tasks), PURGE_COUNTS_SCHEMA
        )


def assert_purged(rows: DataFrame, deleted: DataFrame) -> None:
    """Raise ``IncompletePurgeError`` if any non-DELETE row has a deleted ``order_sfid``."""
    if "order_sfid" not in rows.columns:
        return
    if "change_op" in rows.columns:
        rows = rows.filter(f"({IS_DELETE}) IS NOT TRUE")
    unpurged_sample = (
        rows.select("order_sfid")
        .distinct()
        .join(deleted, "order_sfid", "left_semi")
        .take(3)
    )
    if unpurged_sample:
        raise IncompletePurgeError(
            f"Deleted orders remain: {[row[0] for row in unpurged_sample]}"
        )


def _get_latest_order_versions(bronze: Bronze) -> DataFrame:
    versions = orders_to_versions(bronze.orders).unionByName(
        changes_to_versions(bronze.changes)
    )
    latest_versions = first_per_group(versions, ["order_sfid"], NEWEST_FIRST)
    return stage(
        latest_versions.select(
            "order_sfid", "order_code", CONFIRMATION_NUMBER, "is_deleted"
        )
    )


def _get_retained_rows(
    bronze: Bronze, deleted: DataFrame, retained_orders: DataFrame
) -> dict[str, DataFrame]:
    """Return the rows to retain per table. Key sets are staged so that small ones are broadcast."""
    key_columns = ("order_sfid", "order_code", CONFIRMATION_NUMBER)
    historical_keys = union_all(
        df.select(*key_columns) for df in (bronze.orders, bronze.changes)
    )
    deleted_keys = stage(_semi_join(historical_keys.distinct(), deleted))

    def get_orphaned_keys(column: str, foreign_key: str) -> DataFrame:
        candidate_keys, retained_keys = (
            df.select(column).distinct() for df in (deleted_keys, retained_orders)
        )
        return stage(
            candidate_keys.join(retained_keys, column, "left_anti").toDF(foreign_key)
        )

    deleted_line_ids = stage(_semi_join(bronze.lines, deleted).select(LINE_ID))
    deleted_slot_ids = stage(
        _semi_join(bronze.slots, deleted_line_ids).select("job_slot_sfid")
    )
    changes = flag_matches(
        bronze.changes, deleted, "order_sfid", "is_gone", spread_by="change_id"
    )
    orphaned_codes = get_orphaned_keys("order_code", foreign_key="order_uuid")
    orphaned_numbers = get_orphaned_keys(CONFIRMATION_NUMBER, foreign_key="order_code")
    return {
        "bronze_order": _exclude_keys(bronze.orders, deleted),
        "bronze_order_change": changes.filter(f"NOT is_gone OR {IS_DELETE}"),
        "bronze_order_product": _exclude_keys(bronze.lines, deleted),
        "bronze_order_product_location": _exclude_keys(
            bronze.line_locations, deleted_line_ids
        ),
        "bronze_job_slot": _exclude_keys(bronze.slots, deleted_line_ids),
        "bronze_transaction": _exclude_keys(
            bronze.transactions, deleted_slot_ids, orphaned_codes
        ),
        "bronze_case": _exclude_keys(bronze.cases, deleted),
        "bronze_order_review": _exclude_keys(bronze.reviews, orphaned_numbers),
    }


def _semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return salted_join(df, keys, keys.columns, "left_semi", spread_by=df.columns[:2])


def _exclude_keys(df: DataFrame, *key_sets: DataFrame) -> DataFrame:
    filtered_df = df
    salt_options = {"spread_by": df.columns[:2], "sample_from": df}
    for keys in key_sets:
        filtered_df = salted_join(
            filtered_df, keys, keys.columns, "left_anti", **salt_options
        )
    return filtered_df
