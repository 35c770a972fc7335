"""Read the raw ("bronze") tables with their declared schemas.

A ``data_dir`` is a folder of tables such as ``bronze_order.parquet``, each a file or a folder of
files. It can also be ``catalog:<database>``, for tables in any format registered under names such
as ``<database>.order``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from movemart.files import list_data_files
from movemart.operators.skew import HotKeys
from movemart.session import run_concurrently
from movemart.sources.footers import validate_file_schemas
from movemart.sources.schemas import SCHEMAS, validate_schema

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table after validating its catalog schema or the schema of each of its files."""
    if data_dir.startswith(CATALOG_PREFIX):
        df = spark.table(catalog_name(data_dir, table))
        validate_schema(table, df.schema, data_dir)
        return df.select(*SCHEMAS[table].names)
    path = table_path(data_dir, table)
    validate_file_schemas(spark, table, list_data_files(spark, path))
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def catalog_name(data_dir: str, table: str) -> str:
    """Return the table's qualified name in the catalog."""
    return f"{data_dir.removeprefix(CATALOG_PREFIX)}.`{table.removeprefix('bronze_')}`"


def _table_property(table: str) -> property:
    return property(lambda bronze: bronze.table(table), doc=f"The rows of ``{table}``.")


class Bronze:
    """A set of raw tables, each loaded and validated once on first access."""

    orders = _table_property("bronze_order")
    lines = _table_property("bronze_order_product")
    line_locations = _table_property("bronze_order_product_location")
    locations = _table_property("bronze_location")
    products = _table_property("bronze_product")
    slots = _table_property("bronze_job_slot")
    transactions = _table_property("bronze_transaction")
    cases = _table_property("bronze_case")
    reviews = _table_property("bronze_order_review")
    markets = _table_property("bronze_market")
    accounts = _table_property("bronze_account")
    changes = _table_property("bronze_order_change")
    finance_reviews = _table_property("bronze_finance_review")

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(load_table)
        self._order_keys: HotKeys | None = None
        self._line_keys: HotKeys | None = None

    @property
    def order_sample(self) -> DataFrame | HotKeys:
        """The sample source that joins use to detect hot keys in orders."""
        return self._order_keys or self.orders.selectExpr(
            "*", "order_code AS order_uuid"
        )

    @property
    def line_sample(self) -> DataFrame | HotKeys:
        """The sample source that joins use to detect hot keys in order lines."""
        return self._line_keys or self.lines

    def sampled_once(
        self, order_keys: Sequence[str], line_keys: Sequence[str]
    ) -> Bronze:
        """Return a copy that reuses one hot-key sample per table for all the given join keys."""
        bronze = Bronze(self.spark, self.table)
        bronze._order_keys = HotKeys(bronze.order_sample, order_keys)
        bronze._line_keys = HotKeys(bronze.line_sample, line_keys)
        return bronze

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Bronze:
        """Create an instance that reads from a folder or catalog database."""
        return cls(spark, partial(read_table, spark, data_dir))

    def check(self, tables: Iterable[str]) -> Bronze:
        """Validate the tables eagerly, so a schema error fails the job before any write."""
        run_concurrently(self.spark, [partial(self.table, table) for table in tables])
        return self

    def replacing(self, **overrides: DataFrame) -> Bronze:
        """Return a copy with some tables overridden, e.g. ``replacing(bronze_order=current)``."""
        return Bronze(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.table(name),
        )
