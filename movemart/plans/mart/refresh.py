"""Incremental refresh of the published mart from order inserts, updates and deletes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from movemart.functions.columns import union_all
from movemart.plans.facts.lines import CONFIRMATION_NUMBER
from movemart.plans.ingest.changes import CurrentOrders
from movemart.plans.mart.build import build_mart, mart_rows
from movemart.plans.mart.scope import (
    scope_inputs_to_orders,
    filter_by_confirmation_numbers,
)
from movemart.sinks.folders import resolve_output_folder, stage, staging_area
from movemart.sinks.table import Table
from movemart.sources.bronze import Bronze
from movemart.sources.schemas import MART_INPUTS, ORDER_COLUMNS
from movemart.streaming.activity import WORK_LIST
from movemart.streaming.runner import LAST_BATCH_KEY

ORDERS_REVISION_KEY = "orders_revision"
ACTIVITY_BATCH_KEY = "activity_batch"


def order_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
    rebuild: bool = False,
) -> DataFrame:
    """Merge order changes into the mart, rebuilding only the affected confirmation numbers.

    The first run in ``output_dir`` does a full build. Every run then applies pending order and
    change log files. Unaffected rows are not rewritten and keep their ``etl_updated_ts``. New
    lines or payments for an unchanged order are picked up after ``stream_order_activity`` has run
    in the same ``output_dir``, or by a ``rebuild``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    # Open the work list first so that the raw tables contain every row it references.
    work_list = Table(spark, f"{output_dir}/{WORK_LIST}")
    bronze = Bronze.at(spark, data_dir).check(MART_INPUTS)
    current_orders = CurrentOrders(spark, data_dir, f"{output_dir}/order_mart_orders")
    mart = _IncrementalMart(
        Table(spark, f"{output_dir}/order_mart"), current_orders, work_list
    )

    current_orders.start()
    if rebuild or ORDERS_REVISION_KEY not in mart.table.progress:
        mart.build(bronze)
    if current_orders.has_news or mart.is_behind:
        with staging_area(spark):
            inputs = scope_inputs_to_orders(bronze, mart.orders_at_stake())
            mart.catch_up(inputs)
            current_orders.merge_news(batches, after_each=lambda: mart.catch_up(inputs))
    return mart.table.read()


@dataclass
class _IncrementalMart:
    """The published mart, which tracks the last applied orders revision and work list batch.

    An order merge starts only after the mart has caught up. After an interruption, the mart is
    therefore at most one merge behind, and the stored orders record what that merge changed.
    """

    table: Table
    current: CurrentOrders
    work_list: Table

    @property
    def is_behind(self) -> bool:
        return dict(self.table.progress) != self._goal

    def build(self, bronze: Bronze) -> None:
        with staging_area(bronze.spark):
            mart = build_mart(bronze.replacing(bronze_order=self.current.orders()))
            self.table.replace(mart, self._goal)

    def orders_at_stake(self) -> DataFrame:
        """Return every order version this run may need, so the inputs are filtered only once."""
        new_versions = stage(self.current.new_versions().select(*ORDER_COLUMNS))
        old_versions = self.current.orders(matching=new_versions.select("order_sfid"))
        affected_keys = union_all(
            df.select(CONFIRMATION_NUMBER)
            for df in (new_versions, old_versions, self._stale())
        )
        return new_versions.unionByName(
            self.current.orders(matching=stage(affected_keys.distinct()))
        )

    def catch_up(self, inputs: Bronze) -> None:
        if self.is_behind:
            with staging_area(inputs.spark):
                stale_keys = stage(self._stale())
                order_ids = filter_by_confirmation_numbers(
                    inputs.orders, stale_keys
                ).select("order_sfid")
                orders = filter_by_confirmation_numbers(
                    self.current.orders(matching=order_ids), stale_keys
                )
                updates = mart_rows(inputs.replacing(bronze_order=stage(orders))).drop(
                    "copy"
                )
                self.table.upsert(
                    updates,
                    [CONFIRMATION_NUMBER],
                    retire=stale_keys,
                    progress=self._goal,
                )

    @property
    def _goal(self) -> dict[str, int]:
        last_batch_id = self.work_list.progress.get(LAST_BATCH_KEY, -1)
        return {
            ORDERS_REVISION_KEY: self.current.revision,
            ACTIVITY_BATCH_KEY: last_batch_id,
        }

    def _stale(self) -> DataFrame:
        progress = self.table.progress
        changed_keys = self.current.numbers_changed_since(progress[ORDERS_REVISION_KEY])
        if not self.work_list.exists:
            return changed_keys
        pending_activity = self.work_list.read().filter(
            f"batch > {progress.get(ACTIVITY_BATCH_KEY, -1)}"
        )
        return changed_keys.union(
            pending_activity.select(CONFIRMATION_NUMBER)
        ).distinct()
