"""The corrected order table as a star schema, for reporting tools."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from movemart.functions.clock import date_of
from movemart.functions.columns import named_columns, union_all
from movemart.operators.joins import salted_join
from movemart.operators.ordered import row_number, scan
from movemart.operators.skew import HotKeys
from movemart.plans.facts.lines import CONFIRMATION_NUMBER, PARTNER_ID
from movemart.plans.mart.build import ALL_CORRECTIONS, mart_rows
from movemart.plans.mart.publish import deduplicate_inputs
from movemart.plans.quality.keys import KeyViolationError, assert_unique
from movemart.session import run_concurrently
from movemart.sinks.folders import resolve_output_folder, stage, staging_area
from movemart.sinks.table import Table
from movemart.sources.bronze import Bronze
from movemart.sources.schemas import MART_INPUTS


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table.

    ``code`` is the natural key column, ``listing`` is the raw table that supplies member names,
    and ``roles`` maps each foreign key in the fact table to its source column in the mart.
    """

    code: str
    listing: str
    roles: dict[str, str]


DIMENSIONS = {
    "market": Dimension(
        "market_code",
        "bronze_market",
        {"start_market_key": "start_market_code", "end_market_key": "end_market_code"},
    ),
    "account": Dimension(
        "account_sfid",
        "bronze_account",
        {"account_key": "account_sfid", "partner_key": PARTNER_ID},
    ),
    "package": Dimension(
        "package_code", "bronze_product", {"package_key": "package_code"}
    ),
}
DATE_ROLES = {
    "booked_date_key": "created_ts",
    "move_date_key": "booked_start_time_at_move_start",
}
CODE_COLUMNS_BY_KEY = {
    key: code
    for dimension in DIMENSIONS.values()
    for key, code in dimension.roles.items()
}


def order_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the corrected mart as facts with market, account, package and date dimensions.

    Writes ``fact_order`` and ``dim_<name>``. Each load overwrites the facts and member names (SCD
    Type 1). Members are never deleted and their surrogate keys are stable; key 0 represents null.
    Dimensions are published first to preserve referential integrity if the job is interrupted.
    Returns the fact table's keys and main measures with the corresponding natural keys.
    """
    bronze = Bronze.at(spark, data_dir).check(MART_INPUTS)
    output_dir = resolve_output_folder(spark, output_dir)
    fact_table = Table(spark, f"{output_dir}/fact_order")
    dim_tables = {
        name: Table(spark, f"{output_dir}/dim_{name}") for name in (*DIMENSIONS, "date")
    }
    with staging_area(spark):
        mart = mart_rows(deduplicate_inputs(bronze), ALL_CORRECTIONS).drop("copy")
        # Prune columns the star schema does not use, so Spark neither computes nor shuffles them.
        mart = stage(
            mart.select(
                CONFIRMATION_NUMBER,
                *CODE_COLUMNS_BY_KEY.values(),
                *DATE_ROLES.values(),
                *_carried(mart),
            )
        )
        load_tasks = [
            partial(_upsert_dimension, dim_tables[name], name, mart, bronze)
            for name in DIMENSIONS
        ]
        run_concurrently(
            spark,
            [*load_tasks, partial(_extend_date_dimension, dim_tables["date"], mart)],
        )
        members = {name: table.read() for name, table in dim_tables.items()}
        fact_table.replace(
            _build_fact_table(mart, members),
            check=partial(assert_keys_resolve, members=members),
        )
    return _with_natural_keys(fact_table.read(), members)


def assert_keys_resolve(facts: DataFrame, members: dict[str, DataFrame]) -> None:
    """Validate the fact table's primary and foreign keys.

    Raises ``KeyViolationError`` unless confirmation numbers are unique and non-null, and each
    key resolves to exactly one dimension member.
    """
    assert_unique(facts, CONFIRMATION_NUMBER)
    roles = {name: dimension.roles for name, dimension in DIMENSIONS.items()} | {
        "date": DATE_ROLES
    }
    stack_args = [
        f"'{name}', bigint({key})" for name, keys in roles.items() for key in keys
    ]
    foreign_keys = facts.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (dimension, key)"
    )
    dim_keys = union_all(
        dim_df.selectExpr(
            f"'{name}' AS dimension", f"bigint({name}_key) AS key", "1 AS member"
        )
        for name, dim_df in members.items()
    )
    violations = (
        foreign_keys.unionByName(dim_keys, allowMissingColumns=True)
        .groupBy("dimension", "key")
        .agg(*named_columns(members="count(member)"))
        .filter("members != 1")
        .take(3)
    )
    if violations:
        raise KeyViolationError(f"Each key must find exactly one member: {violations}")


def _upsert_dimension(table: Table, name: str, mart: DataFrame, bronze: Bronze) -> None:
    """Assign new members surrogate keys above the current maximum, and refresh all names."""
    dimension = DIMENSIONS[name]
    surrogate_key = f"{name}_key"
    natural_key = dimension.code
    lookup_df = bronze.table(dimension.listing)
    if table.exists:
        existing_members = table.read().select(surrogate_key, natural_key)
    else:
        existing_members = bronze.spark.sql(
            f"SELECT 0L AS {surrogate_key}, string(NULL) AS {natural_key}"
        )
    [max_key] = existing_members.selectExpr(f"max({surrogate_key})").first()
    mart_codes = mart.selectExpr(
        f"explode(array({', '.join(dimension.roles.values())})) AS {natural_key}"
    )
    new_codes = (
        mart_codes.dropna().distinct().join(existing_members, natural_key, "left_anti")
    )
    new_members = scan(new_codes, [], [natural_key], rank=row_number()).selectExpr(
        f"{max_key}L + rank", natural_key
    )
    names = lookup_df.groupBy(*named_columns(**{natural_key: lookup_df.columns[0]}))
    names = names.agg(*named_columns(**{f"{name}_name": "min(name)"}))
    table.replace(
        existing_members.union(new_members)
        .join(names, natural_key, "left")
        .select(surrogate_key, *names.columns)
    )


def _date_key(date_expr: str) -> str:
    return f"coalesce(10000 * year({date_expr}) + 100 * month({date_expr}) + day({date_expr}), 0)"


def _extend_date_dimension(table: Table, mart: DataFrame) -> None:
    date_exprs = ", ".join(map(date_of, DATE_ROLES.values()))
    existing_dates = (
        table.read().select("date")
        if table.exists
        else table.spark.sql("SELECT date(NULL)")
    )
    dates = (
        mart.selectExpr(f"explode(array({date_exprs})) AS date")
        .union(existing_dates)
        .distinct()
    )
    date_parts = {part: f"{part}(date)" for part in ("year", "quarter", "month", "day")}
    columns = named_columns(
        date_key=_date_key("date"), date="date", **date_parts, weekday="dayname(date)"
    )
    table.replace(dates.select(*columns))


def _build_fact_table(mart: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    joined_df = mart
    hot_keys = HotKeys(mart, list(CODE_COLUMNS_BY_KEY.values()))
    for name, dimension in DIMENSIONS.items():
        for foreign_key, natural_key in dimension.roles.items():
            key_lookup = (
                members[name]
                .select(f"{name}_key", dimension.code)
                .toDF(foreign_key, natural_key)
            )
            joined_df = salted_join(
                joined_df,
                key_lookup,
                natural_key,
                "left",
                spread_by=CONFIRMATION_NUMBER,
                sample_from=hot_keys,
            )
    return joined_df.selectExpr(
        CONFIRMATION_NUMBER,
        *(f"coalesce({key}, 0) AS {key}" for key in CODE_COLUMNS_BY_KEY),
        *(
            f"{_date_key(date_of(ts_column))} AS {key}"
            for key, ts_column in DATE_ROLES.items()
        ),
        *_carried(mart),
    )


def _carried(mart: DataFrame) -> list[str]:
    """Return the fact table's pass-through columns: the order status and all numeric measures."""
    measures = [
        field.name for field in mart.schema if isinstance(field.dataType, NumericType)
    ]
    return ["order_status", *measures]


def _with_natural_keys(facts: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    joined_df = facts
    hot_keys = HotKeys(facts, list(CODE_COLUMNS_BY_KEY))
    for name, dimension in DIMENSIONS.items():
        for foreign_key, natural_key in dimension.roles.items():
            dim_df = members[name].toDF(
                foreign_key, natural_key, foreign_key.replace("_key", "_name")
            )
            joined_df = salted_join(
                joined_df,
                dim_df,
                foreign_key,
                spread_by=CONFIRMATION_NUMBER,
                sample_from=hot_keys,
            )
    return joined_df.select(
        CONFIRMATION_NUMBER,
        *CODE_COLUMNS_BY_KEY,
        *DATE_ROLES,
        "start_market_code",
        "end_market_code",
        "account_sfid",
        "account_name",
        PARTNER_ID,
        "package_code",
        "executed_revenue",
        "payment_amount",
        "pro_payment_total",
    )
