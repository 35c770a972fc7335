"""Validate every file of a raw table against its declared schema.

Spark infers a table's schema from one file and fills columns missing from other files with nulls,
which would silently understate metrics.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from movemart.files import DataFile
from movemart.functions.columns import named_columns
from movemart.session import run_concurrently
from movemart.sources.schemas import validate_schema

SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"

# A rewritten file has a different size or modification time, so it is validated again.
_validated_files: set[tuple[str, DataFile]] = set()


def validate_file_schemas(
    spark: SparkSession, table: str, data_files: Sequence[DataFile]
) -> None:
    """Raise ``SchemaError`` with the table, column and file if any file fails validation."""

    def validate_file(path: str) -> None:
        validate_schema(table, spark.read.parquet(path).schema, path)

    pending_paths = [
        file.path for file in data_files if (table, file) not in _validated_files
    ]
    sample_paths = (
        _pick_one_file_per_schema(spark, pending_paths)
        if len(pending_paths) > 1
        else pending_paths
    )
    run_concurrently(spark, [partial(validate_file, path) for path in sample_paths])
    _validated_files.update((table, file) for file in data_files)


def _pick_one_file_per_schema(spark: SparkSession, paths: list[str]) -> list[str]:
    """Read the Parquet footers on the executors and return one path per distinct schema.

    Files that Arrow cannot open, e.g. on a file system only Spark supports, are always returned.
    """

    def get_schema_fingerprint(path: str) -> str:
        try:
            footer = pq.read_metadata(path)
        except (OSError, pa.ArrowException):
            return path
        columns = [
            (c.path, c.physical_type, str(c.logical_type)) for c in footer.schema
        ]
        return str((columns, (footer.metadata or {}).get(SPARK_SCHEMA_KEY)))

    def read_footers(batches):
        for batch in batches:
            yield batch.append_column(
                "schema", list(map(get_schema_fingerprint, batch["path"].to_pylist()))
            )

    footers = (
        spark.createDataFrame(pa.table({"path": paths}))
        .mapInArrow(read_footers, "path string, schema string")
        .groupBy("schema")
        .agg(*named_columns(example="min(path)"))
    )
    return sorted(row.example for row in footers.select("example").collect())
