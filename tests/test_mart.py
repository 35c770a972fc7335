"""Tests for mart publishing, incremental refresh and backfill, including crash recovery and reruns."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from movemart.plans.mart.backfill import order_mart_monthly_backfill
from movemart.plans.mart.build import MART_COLUMNS, Corrections, build_mart
from movemart.plans.mart.publish import order_mart, order_mart_corrected
from movemart.plans.mart.refresh import order_mart_refresh
from movemart.plans.mart.star import DIMENSIONS, assert_keys_resolve, order_star_schema
from movemart.plans.quality.keys import KeyViolationError
from movemart.sinks.table import Table
from movemart.sources.bronze import Bronze
from movemart.sources.schemas import MART_INPUTS
from movemart.streaming.activity import stream_order_activity
from movemart.streaming.orders import stream_booked_revenue
from tests.compare import assert_matches_sql, collect_sorted_rows, spy_on_writes
from tests.tables import (
    PRODUCT_CATALOG,
    SimulatedCrash,
    at,
    change,
    append_file,
    line,
    make_unreadable,
    order,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def shop(tables) -> str:
    """Orders a and b in January, c in February with b's confirmation number, and an orphan line."""
    return tables(
        orders=[
            order("a", confirmation_number="ord_a"),
            order("b"),
            order("c", confirmation_number="MV-b", created_ts=at("02-10")),
        ],
        products=PRODUCT_CATALOG,
        lines=[
            line("1", "a", product_code="SMALL"),
            line("2", "a", product_code="LARGE", created_ts=at("01-03")),
            line("3", "b", unitprice=1),
            line("4", "c", unitprice=2),
            line("5", "new", unitprice=4),
        ],
    )


def test_mart_has_one_row_per_package_and_nulls_for_missing_facts(
    spark, shop, output_dir
):
    columns = "order_sfid package_code booked_revenue_at_booking number_of_promos currency".split()
    assert collect_sorted_rows(order_mart(spark, shop, output_dir), *columns) == [
        ("a", "LARGE", None, None, "USD"),
        ("a", "SMALL", None, None, "USD"),
        ("b", None, 3.0, None, "USD"),
        ("c", None, 3.0, None, "USD"),
    ]
    checks = dict(
        collect_sorted_rows(Table(spark, f"{output_dir}/order_mart_key_checks").read())
    )
    assert checks["repeated_confirmation_number"] == 1
    assert checks["repeated_product_code"] == 0


def test_corrected_mart_has_one_row_per_confirmation_number(spark, shop):
    mart = order_mart_corrected(spark, shop)
    rows = collect_sorted_rows(mart, "order_sfid", "package_code", "executed_revenue")
    assert rows == [("a", "SMALL", 400.0), ("b", None, 3.0)]


def test_corrections_apply_independently_and_to_catalog_tables(spark, shop):
    spark.sql("CREATE DATABASE bronze")
    for table in MART_INPUTS:
        name = f"bronze.`{table.removeprefix('bronze_')}`"
        spark.catalog.createTable(name, f"{shop}/{table}.parquet", "parquet")
    mart = build_mart(Bronze.at(spark, "catalog:bronze"), Corrections(one_package=True))
    assert collect_sorted_rows(mart, "order_sfid", "package_code") == [
        ("a", "SMALL"),
        ("b", None),
        ("c", None),
    ]
    streamed_df = stream_booked_revenue(spark, "catalog:bronze")
    assert_matches_sql(streamed_df, "stream_booked_revenue", shop)


def test_rerun_overwrites_table_with_sorted_files(spark, shop, sample_data, output_dir):
    order_mart(spark, shop, output_dir)
    mart = order_mart(spark, sample_data("0.1"), output_dir)
    assert_matches_sql(mart, "order_mart", sample_data("0.1"))
    assert mart.select("etl_updated_ts").distinct().count() == 1

    [folder] = Table(spark, f"{output_dir}/order_mart").current_folders
    files = [pq.read_table(file) for file in sorted(Path(folder).glob("*.parquet"))]
    confirmation_numbers = [
        number for file in files for number in file["confirmation_number"].to_pylist()
    ]
    assert confirmation_numbers == sorted(confirmation_numbers)
    assert tuple(files[0].column_names) == MART_COLUMNS and len(MART_COLUMNS) == 55


def test_refresh_rewrites_only_changed_confirmation_numbers(spark, shop, output_dir):
    [(loaded_at,)] = set(
        collect_sorted_rows(
            order_mart_refresh(spark, shop, output_dir), "etl_updated_ts"
        )
    )
    changes = [
        change(1, "c", "03-01", "03-01", confirmation_number="MV-moved"),
        change(2, "new", "03-01", "03-01", "INSERT"),
        change(3, "a", "01-01", "03-01", "DELETE"),
    ]
    append_file(shop, "changes", changes)
    mart = order_mart_refresh(spark, shop, output_dir)
    rows = collect_sorted_rows(
        mart, "confirmation_number", "executed_revenue", "etl_updated_ts"
    )
    assert [
        (number, revenue, updated_at > loaded_at)
        for number, revenue, updated_at in rows
    ] == [
        ("MV-b", 1.0, True),
        ("MV-moved", 2.0, True),
        ("MV-new", 4.0, True),
        ("ord_a", 400.0, False),
        ("ord_a", 400.0, False),
    ]
    assert collect_sorted_rows(
        order_mart_refresh(spark, shop, output_dir)
    ) == collect_sorted_rows(mart)

    append_file(shop, "lines", [line("6", "new", unitprice=10)])
    rebuilt_mart = order_mart_refresh(spark, shop, output_dir, rebuild=True)
    assert ("MV-new", 14.0) in collect_sorted_rows(
        rebuilt_mart, "confirmation_number", "executed_revenue"
    )


def test_refresh_resumes_after_crash_between_orders_and_mart_commits(
    spark, shop, output_dir, stop_at_commit
):
    append_file(
        shop,
        "changes",
        [change(1, "c", "03-01", "03-01", confirmation_number="MV-moved")],
    )
    stop_at_commit("order_mart", version=2)
    with pytest.raises(SimulatedCrash):
        order_mart_refresh(spark, shop, output_dir)

    append_file(shop, "changes", [change(2, "c", "03-02", "03-01", "DELETE")])
    mart = order_mart_refresh(spark, shop, output_dir)
    assert_matches_sql(mart, "order_mart_refresh", shop)
    affected_df = mart.filter("order_sfid != 'a'")
    assert collect_sorted_rows(affected_df, "order_sfid", "executed_revenue") == [
        ("b", 1.0)
    ]


def test_backfill_resumes_and_rebuilds_individual_partitions(
    spark, shop, output_dir, stop_at_commit
):
    def get_partitions() -> dict:
        return Table(spark, f"{output_dir}/order_mart_by_month").version.partitions

    stop_at_commit("order_mart_by_month", version=2)
    with pytest.raises(SimulatedCrash):
        order_mart_monthly_backfill(spark, shop, output_dir, months_per_step=1)
    january_partition = get_partitions()["2024-01-01"]

    totals = order_mart_monthly_backfill(spark, shop, output_dir)
    assert collect_sorted_rows(totals) == [
        (JANUARY, 3, 2, 403.0, None),
        (FEBRUARY, 1, 1, 3.0, None),
    ]

    append_file(shop, "lines", [line("6", "b", unitprice=10)])
    totals = order_mart_monthly_backfill(
        spark, shop, output_dir, FEBRUARY, FEBRUARY, rebuild=True
    )
    assert collect_sorted_rows(totals) == [
        (JANUARY, 3, 2, 403.0, None),
        (FEBRUARY, 1, 1, 13.0, None),
    ]
    assert get_partitions()["2024-01-01"] == january_partition


def test_interrupted_backfill_resumes_without_rereading_lines(
    spark, shop, output_dir, stop_at_commit
):
    stop_at_commit("order_mart_by_month", version=2)
    with pytest.raises(SimulatedCrash):
        order_mart_monthly_backfill(spark, shop, output_dir)
    assert Table(spark, f"{output_dir}/order_mart_by_month").read().count() == 3
    make_unreadable(shop, "lines")
    totals = order_mart_monthly_backfill(spark, shop, output_dir)
    assert collect_sorted_rows(totals, "mart_rows") == [(1,), (3,)]
    assert Table(spark, f"{output_dir}/order_mart_by_month_draft").read().isEmpty()


def test_refresh_adds_late_arriving_orders_without_changing_other_rows(
    spark, shop, output_dir
):
    append_file(shop, "changes", [change(1, "gone", "03-01", "03-01", "DELETE")])
    append_file(shop, "lines", [line("6", "gone")])
    before = collect_sorted_rows(order_mart_refresh(spark, shop, output_dir))
    append_file(shop, "orders", [order("new"), order("gone"), order("b")])
    mart = order_mart_refresh(spark, shop, output_dir)
    assert_matches_sql(mart, "order_mart_refresh", shop)
    assert (
        collect_sorted_rows(mart.filter("order_sfid != 'new'"))
        == before
        != collect_sorted_rows(mart)
    )


def test_multi_batch_refresh_reads_each_large_table_once(
    spark_at_scale, shop, output_dir, monkeypatch
):
    order_mart_refresh(spark_at_scale, shop, output_dir)
    changes = [
        change(n, "c", f"03-0{n}", f"03-0{n}", confirmation_number=f"MV-{n}")
        for n in (1, 2)
    ]
    append_file(shop, "changes", changes)
    input_files = []
    spy_on_writes(monkeypatch, lambda df: input_files.extend(df.inputFiles()))
    mart = order_mart_refresh(spark_at_scale, shop, output_dir)
    assert_matches_sql(mart, "order_mart_refresh", shop)
    read_counts = Counter(Path(file).parent.stem for file in input_files)
    large_tables = ["order_product", "job_slot", "transaction", "case", "order_review"]
    assert [read_counts[f"bronze_{table}"] for table in large_tables] == [1] * 5


def test_refresh_reprocesses_orders_with_new_lines_from_activity_stream(
    spark, shop, output_dir
):
    stream_order_activity(spark, shop, output_dir)
    [(loaded_at,)] = set(
        collect_sorted_rows(
            order_mart_refresh(spark, shop, output_dir), "etl_updated_ts"
        )
    )
    append_file(shop, "lines", [line("6", "c", unitprice=10)])
    stream_order_activity(spark, shop, output_dir)
    mart = order_mart_refresh(spark, shop, output_dir)
    assert_matches_sql(mart, "order_mart_refresh", shop)
    rows = collect_sorted_rows(mart, "confirmation_number", "etl_updated_ts")
    assert {number for number, updated_at in rows if updated_at > loaded_at} == {"MV-b"}


def test_surrogate_keys_are_stable_across_loads_and_never_reused(
    spark, tables, output_dir
):
    def load_star_schema(*orders: dict, **extra_tables: list):
        lines = [line(sfid, sfid, end_market_code="N") for sfid in "ab"]
        data_dir = tables(
            orders=list(orders), lines=lines, products=PRODUCT_CATALOG, **extra_tables
        )
        return order_star_schema(spark, data_dir, output_dir)

    key_columns = (
        "account_key",
        "partner_key",
        "start_market_key",
        "end_market_key",
        "booked_date_key",
    )
    first_load = load_star_schema(
        order("a", account_sfid="m", affiliated_partner_sfid="z", created_ts=None)
    )
    assert collect_sorted_rows(first_load, *key_columns, "move_date_key") == [
        (1, 2, 0, 1, 0, 20240201)
    ]
    account_rows = [{"account_sfid": "z", "name": name} for name in ("Zoë", "Zed")]
    second_load = load_star_schema(
        order("b", account_sfid="z", affiliated_partner_sfid="a"), accounts=account_rows
    )
    assert collect_sorted_rows(second_load, *key_columns, "account_name") == [
        (2, 3, 0, 1, 20240101, "Zed")
    ]

    dimensions = {
        name: Table(spark, f"{output_dir}/dim_{name}").read()
        for name in (*DIMENSIONS, "date")
    }
    accounts = dimensions["account"]
    assert collect_sorted_rows(accounts) == [
        (0, None, None),
        (1, "m", None),
        (2, "z", "Zed"),
        (3, "a", None),
    ]
    for invalid_accounts in (
        accounts.filter("account_key != 3"),
        accounts.union(accounts),
    ):
        with pytest.raises(KeyViolationError):
            assert_keys_resolve(second_load, dimensions | {"account": invalid_accounts})
