"""Order status history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession

from movemart.operators.ordered import next_value, previous_non_null, scan
from movemart.operators.ranking import first_per_group
from movemart.plans.ingest.change_log import (
    NEWEST_FIRST,
    changes_to_versions,
    orders_to_versions,
)
from movemart.sinks.folders import resolve_output_folder, stage, staging_area
from movemart.sinks.table import Table
from movemart.sources.arrivals import IncrementalFileSource

DELETED_STATUS = "DELETED"


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each order's status as contiguous validity periods for point-in-time reporting.

    Subsequent runs in ``output_dir`` read only new files, combine their statuses with the stored
    ones and rebuild the affected orders' periods. Late-arriving changes can split or merge periods.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    history_table = Table(spark, f"{output_dir}/order_status_history")
    status_table = Table(spark, f"{output_dir}/order_statuses", lookup_by="order_sfid")
    orders = IncrementalFileSource(spark, data_dir, "bronze_order", history_table.path)
    changes = IncrementalFileSource(
        spark, data_dir, "bronze_order_change", history_table.path
    )
    if history_table.exists and not (orders or changes):
        return history_table.read()

    with staging_area(spark):
        statuses = _select_statuses(
            orders_to_versions(orders.rows).unionByName(
                changes_to_versions(changes.rows)
            )
        )
        if status_table.exists:
            statuses = statuses.unionByName(
                status_table.read(matching=statuses.select("order_sfid"))
            )
        deduped_statuses = stage(
            first_per_group(statuses, ["order_sfid", "system_updated_ts"], NEWEST_FIRST)
        )
        status_table.upsert(deduped_statuses, ["order_sfid"])
        history_table.upsert(build_status_periods(deduped_statuses), ["order_sfid"])
    orders.acknowledge()
    changes.acknowledge()
    return history_table.read()


def _select_statuses(versions: DataFrame) -> DataFrame:
    return versions.dropna(subset=["order_sfid", "system_updated_ts"]).selectExpr(
        "order_sfid",
        "system_updated_ts",
        "change_id",
        f"if(is_deleted, '{DELETED_STATUS}', order_status) AS order_status",
    )


def build_status_periods(statuses: DataFrame) -> DataFrame:
    """Collapse consecutive equal statuses into periods. Expects one row per order and timestamp."""
    window_args = {"by": ["order_sfid"], "order": ["system_updated_ts"]}
    period_starts = (
        scan(
            statuses.drop("change_id"),
            **window_args,
            before=previous_non_null("struct(order_status)"),
        )
        .filter("before IS NULL OR NOT before.order_status <=> order_status")
        .drop("before")
    )
    return scan(
        period_starts, **window_args, valid_to=next_value("system_updated_ts")
    ).selectExpr(
        "order_sfid",
        "system_updated_ts AS valid_from",
        "valid_to",
        "order_status",
        "valid_to IS NULL AS is_current",
    )
