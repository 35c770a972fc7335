"""Load raw tables into validated tables and reconcile the row counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from movemart.functions.columns import named_columns, union_all
from movemart.session import run_concurrently
from movemart.sinks.folders import resolve_output_folder
from movemart.sinks.table import publish
from movemart.sources.bronze import Bronze
from movemart.sources.schemas import RECORD_TABLES


def bronze_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store each raw table, and return its row counts by outcome.

    Rows with a null ID (the first column) go to ``quarantine/<table>``. The rest are deduplicated
    and written to ``checked/<table>``. All schemas are validated before anything is written.
    """
    bronze = Bronze.at(spark, data_dir).check(RECORD_TABLES)
    output_dir = resolve_output_folder(spark, output_dir)
    audit_dfs = run_concurrently(
        spark, [partial(_load_table, bronze, t, output_dir) for t in RECORD_TABLES]
    )
    count_exprs = {
        outcome: f"count_if(fate = '{outcome}')"
        for outcome in ("read", "rejected", "kept")
    }
    return (
        union_all(audit_dfs)
        .groupBy("table_name")
        .agg(*named_columns(**count_exprs))
        .selectExpr(
            "table_name",
            "read AS rows_read",
            "rejected AS rows_rejected",
            "read - rejected - kept AS rows_repeated",
            "kept AS rows_written",
        )
    )


def _load_table(bronze: Bronze, table: str, output_dir: str) -> DataFrame:
    """Load a table and return one audit row per row read or written, plus one for the table."""
    raw_df = bronze.table(table)
    has_id = f"{raw_df.columns[0]} IS NOT NULL"
    rows_by_outcome = {
        "listed": bronze.spark.range(1, numPartitions=1),
        "read": raw_df,
        "rejected": publish(
            raw_df.filter(f"NOT {has_id}"), output_dir, f"quarantine/{table}"
        ),
        "kept": publish(
            raw_df.filter(has_id).distinct(), output_dir, f"checked/{table}"
        ),
    }
    return union_all(
        df.selectExpr(f"'{table}' AS table_name", f"'{outcome}' AS fate")
        for outcome, df in rows_by_outcome.items()
    )
