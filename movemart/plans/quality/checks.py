"""Data quality checks on key values, batched into a single aggregation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from movemart.functions.columns import named_columns, union_all


@dataclass(frozen=True)
class KeyCheck:
    """A check on the values of ``key`` in ``rows`` and, optionally, in ``others``.

    ``offenders`` is a SQL expression for the number of violations per key value. It can reference
    ``value``, ``own_rows`` (its count in ``rows``) and ``other_rows`` (its count in ``others``).
    """

    key: str
    offenders: str
    rows: DataFrame
    others: DataFrame | None = None


def build_duplicate_key_check(df: DataFrame, key: str) -> KeyCheck:
    """Build a check that counts the non-null values of ``key`` that occur in more than one row."""
    return KeyCheck(key, "if(value IS NOT NULL AND own_rows > 1, 1, 0)", df)


def run_checks(spark: SparkSession, checks: Mapping[str, KeyCheck]) -> DataFrame:
    """Return ``check_name`` and ``offenders`` for each check, even if its tables are empty."""
    # Add an uncounted placeholder row per check so that empty inputs still produce a group.
    key_dfs = [
        spark.range(len(checks), numPartitions=1).selectExpr(
            "int(id) AS check", "string(NULL) AS value", "boolean(NULL) AS is_own"
        )
    ]
    for index, check in enumerate(checks.values()):
        key_dfs += [
            df.selectExpr(
                f"{index} AS check", f"{check.key} AS value", f"{is_own} AS is_own"
            )
            for df, is_own in ((check.rows, True), (check.others, False))
            if df is not None
        ]
    check_names = ", ".join(f"'{name}'" for name in checks)
    when_clauses = " ".join(
        f"WHEN {index} THEN {c.offenders}" for index, c in enumerate(checks.values())
    )
    return (
        union_all(key_dfs)
        .groupBy("check", "value")
        .agg(
            *named_columns(
                own_rows="count_if(is_own)", other_rows="count_if(NOT is_own)"
            )
        )
        .groupBy("check")
        .agg(*named_columns(offenders=f"sum(CASE check {when_clauses} END)"))
        .selectExpr(f"array({check_names})[check] AS check_name", "offenders")
    )
