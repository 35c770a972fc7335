"""Merge the order change log into the order table, handling out-of-order changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from movemart.operators.ranking import first_per_group
from movemart.operators.sieve import drop_repeats
from movemart.operators.skew import stage_unless_small
from movemart.plans.ingest.change_log import (
    NEWEST_FIRST,
    IS_VALID_CHANGE,
    ChangeBatch,
    changes_to_versions,
    get_pending_batches,
    orders_to_versions,
)
from movemart.sinks.folders import resolve_output_folder, staging_area
from movemart.sinks.table import Table
from movemart.sources.arrivals import IncrementalFileSource
from movemart.sources.schemas import ORDER_COLUMNS

LAST_BATCH_KEY = "last_batch"


class CurrentOrders:
    """A table of each order's latest version, updated incrementally from unmerged raw files.

    Deleted orders are kept as tombstones so that an older, late-arriving change cannot restore
    them. Each row also records the revision that wrote it and its previous confirmation number.
    """

    def __init__(self, spark: SparkSession, data_dir: str, path: str):
        self._table = Table(spark, path, lookup_by="order_sfid")
        self._quarantine = Table(spark, f"{path}_quarantine")
        self._new_orders = IncrementalFileSource(spark, data_dir, "bronze_order", path)
        self._new_changes = IncrementalFileSource(
            spark, data_dir, "bronze_order_change", path
        )

    @property
    def revision(self) -> int:
        """The table's version number, which increases with every merge."""
        return self._table.version.number

    def start(self) -> None:
        """Run the initial load from the raw order table if the target does not exist yet."""
        if not self._table.exists:
            metadata_columns = [
                "0 AS merged_in",
                "CAST(NULL AS STRING) AS previous_number",
            ]
            with staging_area(self._table.spark):
                orders = orders_to_versions(
                    drop_repeats(self._new_orders.rows, ["order_sfid"])
                )
                self._table.replace(orders.selectExpr("*", *metadata_columns))
            self._new_orders.acknowledge()

    @property
    def has_news(self) -> bool:
        """Whether there are unmerged raw files."""
        return bool(self._new_orders or self._new_changes)

    def new_versions(self) -> DataFrame:
        """Return the order versions from unmerged files."""
        change_versions = changes_to_versions(self._new_changes.rows)
        return orders_to_versions(self._new_orders.rows).unionByName(change_versions)

    def pending(self, batches: int) -> list[ChangeBatch]:
        """Return unmerged changes in up to ``batches`` batches, oldest first."""
        return get_pending_batches(
            self._new_changes, self._table.progress.get(LAST_BATCH_KEY), batches
        )

    def merge_news(
        self, batches: int, after_each: Callable[[], None] = lambda: None
    ) -> None:
        """Merge late-arriving order rows, then the change log in up to ``batches`` batches."""
        if self._new_orders:
            self._merge_versions(orders_to_versions(self._new_orders.rows))
            self._new_orders.acknowledge()
            after_each()
        for batch in self.pending(batches):
            self.merge(batch)
            after_each()
        self._new_changes.acknowledge()

    def merge(self, batch: ChangeBatch) -> None:
        """Upsert changes that are newer than the stored versions and quarantine invalid ones."""
        invalid_changes = batch.changes.filter(
            f"{IS_VALID_CHANGE} IS NOT TRUE"
        ).distinct()
        self._quarantine.upsert(invalid_changes, ["change_id"])
        self._merge_versions(
            changes_to_versions(batch.changes), **{LAST_BATCH_KEY: batch.name}
        )

    def _merge_versions(self, versions: DataFrame, **progress: str) -> None:
        with staging_area(self._table.spark):
            self._table.upsert(
                self._newer_than_stored(versions), ["order_sfid"], progress=progress
            )

    def _newer_than_stored(self, versions: DataFrame) -> DataFrame:
        latest_versions = stage_unless_small(
            first_per_group(versions, ["order_sfid"], NEWEST_FIRST)
        )
        precedence = "struct(system_updated_ts, change_id)"
        stored_versions = self._table.read(
            matching=latest_versions.select("order_sfid")
        ).selectExpr(
            "order_sfid",
            f"{precedence} AS stored",
            "confirmation_number AS previous_number",
        )
        return (
            latest_versions.join(stored_versions, "order_sfid", "left")
            .filter(f"stored IS NULL OR {precedence} > stored")
            .selectExpr(
                *latest_versions.columns,
                f"{self.revision + 1} AS merged_in",
                "previous_number",
            )
        )

    def orders(self, matching: DataFrame | None = None) -> DataFrame:
        """Return non-deleted orders with the order table's schema."""
        return (
            self._table.read(matching)
            .filter("NOT is_deleted")
            .selectExpr(*ORDER_COLUMNS)
        )

    def numbers_changed_since(self, revision: int) -> DataFrame:
        """Return current and previous confirmation numbers of orders merged after ``revision``."""
        return (
            self._table.read()
            .filter(f"merged_in > {revision}")
            .selectExpr(
                "explode(array(confirmation_number, previous_number)) AS number"
            )
            .filter("number IS NOT NULL")
            .selectExpr("number AS confirmation_number")
            .distinct()
        )


def order_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored order table and return its orders.

    Each run reads only the order and change log files added since the last run in
    ``output_dir``. Applying a batch is idempotent.
    """
    current_orders = CurrentOrders(
        spark, data_dir, f"{resolve_output_folder(spark, output_dir)}/current_orders"
    )
    current_orders.start()
    current_orders.merge_news(batches)
    return current_orders.orders()
