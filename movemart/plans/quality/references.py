"""Referential integrity checks for null, orphaned or conflicting foreign keys in the raw tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from movemart.functions.columns import named_columns, union_all
from movemart.operators.joins import salted_join
from movemart.plans.facts.crew import LINE_UUID
from movemart.plans.facts.lines import LINE_ID
from movemart.sources.bronze import Bronze
from movemart.sources.schemas import RECORD_TABLES


class ForeignKey(NamedTuple):
    """A child table column that references a parent table column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey(
        "bronze_order", "affiliated_partner_sfid", "bronze_account", "account_sfid"
    ),
    ForeignKey("bronze_order_product", "order_sfid", "bronze_order", "order_sfid"),
    ForeignKey(
        "bronze_order_product", "product_code", "bronze_product", "product_code"
    ),
    ForeignKey(
        "bronze_order_product", "start_market_code", "bronze_market", "market_code"
    ),
    ForeignKey(
        "bronze_order_product", "end_market_code", "bronze_market", "market_code"
    ),
    ForeignKey(
        "bronze_order_product_location", LINE_ID, "bronze_order_product", LINE_ID
    ),
    ForeignKey(
        "bronze_order_product_location",
        "location_sfid",
        "bronze_location",
        "location_sfid",
    ),
    ForeignKey("bronze_job_slot", LINE_ID, "bronze_order_product", LINE_ID),
    ForeignKey("bronze_job_slot", LINE_UUID, "bronze_order_product", LINE_UUID),
    ForeignKey("bronze_transaction", "order_uuid", "bronze_order", "order_code"),
    ForeignKey(
        "bronze_transaction", "job_slot_sfid", "bronze_job_slot", "job_slot_sfid"
    ),
    ForeignKey("bronze_case", "order_sfid", "bronze_order", "order_sfid"),
    ForeignKey(
        "bronze_order_review", "order_code", "bronze_order", "confirmation_number"
    ),
)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned references for each foreign key.

    Child and parent keys are unioned and grouped by value instead of joined, so partial
    aggregation reduces hot keys to counts before the shuffle.
    """
    bronze = Bronze.at(spark, data_dir).check(RECORD_TABLES)
    key_values = union_all(
        bronze.table(table).selectExpr(
            f"{index} AS link", f"{column} AS value", f"{is_child} AS is_child"
        )
        for index, fk in enumerate(FOREIGN_KEYS)
        for table, column, is_child in ((*fk[:2], "true"), (*fk[2:], "false"))
    )
    is_orphan = "value IS NOT NULL AND NOT is_known"
    metrics = {
        "child_rows": "sum(children)",
        "null_rows": "sum(children) FILTER (WHERE value IS NULL)",
        "orphan_rows": f"sum(children) FILTER (WHERE {is_orphan})",
        "orphan_values": f"count_if({is_orphan})",
    }
    fk_counts = (
        key_values.groupBy("link", "value")
        .agg(
            *named_columns(
                children="count_if(is_child)", is_known="bool_or(NOT is_child)"
            )
        )
        .groupBy("link")
        .agg(*named_columns(**metrics))
    )
    values_sql = ", ".join(
        f"({index}, '{fk[0]}', '{fk[1]}')" for index, fk in enumerate(FOREIGN_KEYS)
    )
    return (
        spark.sql(f"VALUES {values_sql} AS links (link, child_table, child_column)")
        .join(fk_counts, "link", "left")
        .selectExpr(
            "child_table",
            "child_column",
            *(f"coalesce({name}, 0) AS {name}" for name in metrics),
        )
    )


def slot_link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the slots whose line uuid and line sfid do not resolve to the same unique line.

    Minutes are joined on the uuid and pay on the sfid, so such a slot's minutes and pay can be
    attributed to different orders, or to none.
    """
    bronze = Bronze.at(spark, data_dir)
    lines_by_sfid = bronze.lines.select(
        LINE_ID, *named_columns(order_by_sfid="order_sfid", found_by_sfid="true")
    )
    lines_by_uuid = bronze.lines.groupBy(LINE_UUID).agg(
        *named_columns(
            first_line=f"min({LINE_ID})",
            last_line=f"max({LINE_ID})",
            order_by_uuid="min(order_sfid)",
        )
    )
    issue_expr = """CASE
        WHEN found_by_sfid IS NULL AND first_line IS NULL THEN 'no_line'
        WHEN found_by_sfid IS NULL THEN 'uuid_only'
        WHEN first_line IS NULL THEN 'sfid_only'
        WHEN first_line != last_line THEN 'shared_uuid'
        ELSE 'different_lines'
    END"""
    salt_options = {"spread_by": "job_slot_sfid", "sample_from": bronze.slots}
    # Safe to filter before the sfid join: if the uuid matches only the sfid's line, that line exists.
    conflicting_slots = (
        salted_join(bronze.slots, lines_by_uuid, LINE_UUID, "left", **salt_options)
        .filter(f"(first_line = last_line AND first_line = {LINE_ID}) IS NOT TRUE")
        .select("job_slot_sfid", LINE_ID, "first_line", "last_line", "order_by_uuid")
        .distinct()
    )
    return (
        salted_join(conflicting_slots, lines_by_sfid, LINE_ID, "left", **salt_options)
        .selectExpr(
            "job_slot_sfid", f"{issue_expr} AS issue", "order_by_sfid", "order_by_uuid"
        )
        .distinct()
    )
