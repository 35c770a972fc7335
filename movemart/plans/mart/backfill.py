"""Backfill the order mart, partitioned by booking month."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from movemart.functions.clock import period_start_date
from movemart.functions.columns import cast_decimals_to_double, named_columns
from movemart.plans.facts.lines import CONFIRMATION_NUMBER
from movemart.plans.mart.build import ROW_ORDER, mart_rows
from movemart.plans.mart.scope import (
    scope_inputs_to_orders,
    filter_by_confirmation_numbers,
)
from movemart.sinks.folders import resolve_output_folder, staging_area
from movemart.sinks.table import Table
from movemart.sources.bronze import Bronze
from movemart.sources.schemas import MART_INPUTS

UNDATED = "undated"
ORDER_MONTH = period_start_date("month", "created_ts")
MONTH_LABEL = f"coalesce(CAST({ORDER_MONTH} AS STRING), '{UNDATED}')"


def order_mart_monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
    rebuild: bool = False,
    months_per_step: int = 1,
) -> DataFrame:
    """Write one mart partition per booking month and return totals for all stored months.

    Builds ``first_month`` through ``last_month``. Without bounds, builds every month plus the
    partition for orders with no booking time. Completed months are skipped unless ``rebuild`` is
    set. Rows are computed in one pass into a staging table, then sorted and published
    ``months_per_step`` months at a time. After an interruption, published months are kept and the
    rest resume from the staging table.
    """
    bronze = Bronze.at(spark, data_dir).check(MART_INPUTS)
    target = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/order_mart_by_month"
    )
    staging = Table(spark, f"{target.path}_draft")

    # Both tables record which staging table version each month's rows came from.
    def get_unpublished_months() -> list[str]:
        return sorted(
            month for month, _ in staging.progress.items() - target.progress.items()
        )

    source_months = {
        row[0] for row in bronze.orders.selectExpr(MONTH_LABEL).distinct().collect()
    }
    computed_months = {*target.version.partitions, *staging.progress}
    requested_months = {
        m
        for m in source_months | computed_months | {UNDATED}
        if _in_range(m, first_month, last_month)
    }
    months_to_build = (
        requested_months if rebuild else requested_months - computed_months
    )
    if months_to_build or not staging.exists:
        _stage_months(
            bronze,
            staging,
            sorted(months_to_build),
            needs_all_orders=source_months <= months_to_build,
        )
    for months in batched(
        [month for month in get_unpublished_months() if month in requested_months],
        months_per_step,
    ):
        _publish_months(staging, target, months)
    if not target.exists:
        _publish_months(staging, target, [])
    if staging.progress and not get_unpublished_months():
        staging.replace(staging.read().limit(0))
    return compute_monthly_totals(target.read())


def _in_range(month: str, first_month: date | None, last_month: date | None) -> bool:
    if month == UNDATED:
        return first_month is None and last_month is None
    return (
        (first_month or date.min).replace(day=1)
        <= date.fromisoformat(month)
        <= (last_month or date.max)
    )


def _stage_months(
    bronze: Bronze, staging: Table, months: list[str], needs_all_orders: bool
) -> None:
    """Stage ``months``, also reading orders from other months that share a confirmation number."""
    [month_col] = named_columns(order_month=MONTH_LABEL)
    with staging_area(bronze.spark):
        if not needs_all_orders:
            confirmation_numbers = (
                bronze.orders.filter(month_col.isin(months))
                .select(CONFIRMATION_NUMBER)
                .distinct()
            )
            bronze = scope_inputs_to_orders(
                bronze,
                filter_by_confirmation_numbers(bronze.orders, confirmation_numbers),
            )
        rows = mart_rows(bronze).filter(month_col.isin(months)).select("*", month_col)
        staging_versions = dict.fromkeys(months, staging.version.number + 1)
        staging.replace_partitions(rows, "order_month", months, staging_versions)


def _publish_months(staging: Table, target: Table, months: Sequence[str]) -> None:
    rows = (
        staging.read_partition(*months)
        .select("*", *named_columns(order_month=MONTH_LABEL))
        .orderBy("order_month", CONFIRMATION_NUMBER, *ROW_ORDER)
        .drop("copy")
    )
    staging_versions = {month: staging.progress[month] for month in months}
    target.replace_partitions(rows, "order_month", months, staging_versions)


def compute_monthly_totals(mart: DataFrame) -> DataFrame:
    """Total rows, orders and amounts by month, counting amounts once per confirmation number."""
    amount_columns = ("executed_revenue", "payment_amount")
    confirmation_totals = mart.groupBy(
        *named_columns(order_month=ORDER_MONTH), CONFIRMATION_NUMBER
    ).agg(
        *named_columns(
            mart_rows="count(*)",
            orders="count(DISTINCT order_sfid)",
            **{name: f"CAST(max({name}) AS DECIMAL(38, 4))" for name in amount_columns},
        )
    )
    sum_exprs = {
        name: f"sum({name})" for name in ("mart_rows", "orders", *amount_columns)
    }
    return cast_decimals_to_double(
        confirmation_totals.groupBy("order_month").agg(*named_columns(**sum_exprs))
    )
