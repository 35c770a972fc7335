"""Transfer orders between a warehouse and the cluster as delimited text extracts."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from movemart.sinks.delimited import read_extract, write_extract
from movemart.sinks.folders import resolve_output_folder
from movemart.sinks.table import Table
from movemart.sources.bronze import Bronze
from movemart.sources.schemas import SCHEMAS


class IncompleteExtractError(ValueError):
    """Raised when an extract's row count does not match its source."""


def load_order_extract(
    spark: SparkSession, extract_path: str, expected_rows: int, table_path: str
) -> DataFrame:
    """Publish an extract to ``table_path`` if all records parse and the row count matches."""

    def validate_row_count(df: DataFrame) -> None:
        if (actual_rows := df.count()) != expected_rows:
            raise IncompleteExtractError(
                f"{extract_path} holds {actual_rows} records, expected {expected_rows}"
            )

    table = Table(spark, table_path)
    table.replace(
        read_extract(spark, extract_path, SCHEMAS["bronze_order"]),
        check=validate_row_count,
    )
    return table.read()


def order_extract_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all orders to a CSV extract, reload it and return the loaded rows."""
    orders = Bronze.at(spark, data_dir).orders
    output_dir = resolve_output_folder(spark, output_dir)
    extract_path = f"{output_dir}/order_extracts/{uuid.uuid4().hex}"
    write_extract(orders, extract_path)
    return load_order_extract(
        spark, extract_path, orders.count(), f"{output_dir}/extracted_orders"
    )
