"""Helpers for applying Python functions to size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from movemart import files
from movemart.functions.columns import named_columns
from movemart.llm.frames import get_passthrough_aliases
from movemart.sinks.folders import new_folder_path

SLICE_BYTES = 2 * 1024 * 1024
SLICE_ROWS = 4096
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def replace_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Replace ``input_cols`` with the columns computed by ``func`` and declared in ``result_ddl``.

    ``func`` takes one Arrow array per input column and yields one tuple per row. Each call receives
    about ``SLICE_BYTES`` of the first column, or a single row if that is larger. Other columns pass
    through unless a result column has the same name. Invalid UTF-8 in string inputs is replaced
    with U+FFFD.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)
    passthrough_df = df.drop(*input_cols, *result_schema.names)
    passthrough_aliases = get_passthrough_aliases(passthrough_df)
    input_exprs = {
        name: f"make_valid_utf8({name})" if dtype == "string" else name
        for name, dtype in df.select(*input_cols).dtypes
    }
    df = df.select(*named_columns(**passthrough_aliases, **input_exprs))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch, input_cols[0]):
                results = _to_arrow_arrays(
                    func(*batch_slice.select(input_cols).columns), arrow_schema
                )
                passthrough = batch_slice.drop_columns(input_cols).columns
                yield pa.record_batch(
                    [*passthrough, *results],
                    [*passthrough_aliases, *result_schema.names],
                )

    _configure_session(df.sparkSession)
    schema = StructType([*df.drop(*input_cols).schema, *result_schema])
    return df.mapInArrow(process_batches, schema).toDF(
        *passthrough_df.columns, *result_schema.names
    )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], result_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows, producing any number of rows matching ``result_ddl``."""
    schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_rows(func(_iter_rows(batches))):
            yield pa.record_batch(
                _to_arrow_arrays(chunk, arrow_schema), arrow_schema.names
            )

    _configure_session(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def _slice_batch(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    values = batch[column]
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _chunk_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += sum(len(value) for value in row if type(value) is bytes)
        if chunk_bytes >= SLICE_BYTES or len(chunk) == SLICE_ROWS:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _to_arrow_arrays(rows: Iterable[tuple], schema: pa.Schema) -> list[pa.Array]:
    columns = zip(*rows, strict=True)
    return [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]


@cache
def _configure_session(spark: SparkSession) -> None:
    """Configure each session once. Default to small batches, as each has several off-heap copies."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip and distribute the package to executors when running from a checkout, not an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{new_folder_path(spark, 'library')}.zip"
    files.create_file_atomically(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
