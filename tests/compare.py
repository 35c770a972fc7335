"""Order-independent comparison of results with reference SQL and with each other."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path
from threading import Lock

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from movemart.plain_sql import load_plain_sql
from movemart.sources.schemas import SCHEMAS

LOAD_TIME_COLUMN = "etl_updated_ts"


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB SQL statement against the raw tables in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(statement)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(map(_values_equal, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual) == len(expected)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    table = df.select("*", spark_partition_id().alias("task")).toArrow()
    partition_sizes = Counter(table["task"].to_pylist())
    return max(partition_sizes.values()) / partition_sizes.total()


def spy_on_writes(monkeypatch, callback: Callable[[DataFrame], None]) -> None:
    """Call ``callback`` on every DataFrame before it is staged or published as Parquet."""
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        callback(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)


def spy_on_shuffles(monkeypatch) -> Counter:
    """Count shuffled rows per column across all written DataFrames. AQE must be disabled."""
    shuffle_counts, lock = Counter(), Lock()

    def count_shuffled_rows(plan) -> None:
        if plan.nodeName() == "Exchange":
            num_rows = plan.metrics().apply("shuffleRecordsWritten").value()
            shuffle_counts.update(dict.fromkeys(plan.schema().fieldNames(), num_rows))
        for i in range(plan.children().size()):
            count_shuffled_rows(plan.children().apply(i))

    def record_shuffle_metrics(df: DataFrame) -> None:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        with lock:
            count_shuffled_rows(execution.executedPlan())

    spy_on_writes(monkeypatch, record_shuffle_metrics)
    return shuffle_counts


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a result matches the named reference query, ignoring a mart's load timestamp."""
    expected = run_sql(data_dir, load_plain_sql(query_name))
    if LOAD_TIME_COLUMN in result_df.columns:
        assert sorted([*expected.columns, LOAD_TIME_COLUMN]) == sorted(
            result_df.columns
        )
    else:
        assert result_df.columns == expected.columns
    assert_same_rows(
        collect_sorted_rows(result_df, *expected.columns), expected.fetchall()
    )
