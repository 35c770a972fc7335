"""Test schema validation, loads, CDC merges, quarantine tables and CSV extracts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from movemart.plans.ingest.changes import CurrentOrders, order_upsert
from movemart.plans.ingest.extract import IncompleteExtractError, load_order_extract
from movemart.plans.ingest.history import order_status_history
from movemart.plans.ingest.load import bronze_load
from movemart.plans.ingest.purge import (
    PURGED_TABLES,
    IncompletePurgeError,
    assert_purged,
    deleted_order_purge,
)
from movemart.plans.ingest.quarantine import order_line_quarantine
from movemart.plans.mart.publish import order_mart
from movemart.sinks.delimited import read_extract, write_extract
from movemart.sinks.table import Table
from movemart.sources.bronze import Bronze, read_table
from movemart.sources.schemas import ORDER_COLUMNS, SchemaError
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.messy_tables import generate_messy_tables
from tests.tables import (
    PRODUCT_CATALOG,
    SimulatedCrash,
    at,
    change,
    make_claim,
    append_file,
    line,
    make_unreadable,
    order,
    slot,
    transaction,
)


@pytest.mark.parametrize("job", [bronze_load, order_mart])
@pytest.mark.parametrize(
    ("columns", "fault"),
    [
        ({"location_sfid": ["a"]}, "bronze_location.name is missing"),
        (
            {"location_sfid": ["a"], "name": [1]},
            "bronze_location.name is bigint, expected string",
        ),
    ],
)
def test_schema_mismatch_fails_job_before_writing(
    spark, tables, output_dir, job, columns, fault
):
    data_dir = tables()
    pq.write_table(
        pa.table(columns), f"{data_dir}/bronze_location.parquet/part-00000.parquet"
    )
    with pytest.raises(SchemaError, match=fault):
        job(spark, data_dir, output_dir)
    assert not Path(output_dir).exists()


def test_schema_is_revalidated_when_table_changes(spark, tmp_path):
    path = tmp_path / "bronze_market.parquet"
    pq.write_table(
        pa.table({"name": ["North"], "extra": [1], "market_code": ["N"]}), path
    )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "bronze_market")) == [
        ("N", "North")
    ]
    pq.write_table(pa.table({"market_code": ["N"]}), path)
    with pytest.raises(SchemaError):
        read_table(spark, str(tmp_path), "bronze_market")


def test_load_reconciles_row_counts_and_overwrites_on_rerun(spark, tables, output_dir):
    accounts = [
        ("a", "Old"),
        ("a", "New"),
        ("a", "New"),
        (None, "Lost"),
        (None, "Lost"),
    ]
    data_dir = tables(
        accounts=[{"account_sfid": sfid, "name": name} for sfid, name in accounts]
    )
    bronze_load(spark, data_dir, output_dir)
    assert ("bronze_account", 5, 2, 1, 2) in collect_sorted_rows(
        bronze_load(spark, data_dir, output_dir)
    )
    valid_rows, quarantined_rows = (
        collect_sorted_rows(
            Table(spark, f"{output_dir}/{subdir}/bronze_account").read()
        )
        for subdir in ("checked", "quarantine")
    )
    assert (valid_rows, quarantined_rows) == (
        [("a", "New"), ("a", "Old")],
        accounts[3:],
    )


@pytest.mark.parametrize("batches", [1, 4])
def test_upsert_does_not_depend_on_batch_boundaries(spark, messy_data, batches):
    assert_matches_sql(
        order_upsert(spark, messy_data, batches=batches), "order_upsert", messy_data
    )


def test_late_stale_update_does_not_restore_deleted_order(spark, tables, output_dir):
    data_dir = tables(
        orders=[order("a")], changes=[change(2, "a", "03-02", "03-02", "DELETE")]
    )
    assert collect_sorted_rows(order_upsert(spark, data_dir, output_dir)) == []
    append_file(data_dir, "changes", [change(3, "a", "03-01", "03-09")])
    assert collect_sorted_rows(order_upsert(spark, data_dir, output_dir)) == []
    append_file(
        data_dir, "changes", [change(4, "a", "03-02", "03-02", order_status="BOOKED")]
    )
    assert collect_sorted_rows(
        order_upsert(spark, data_dir, output_dir), "order_status"
    ) == [("BOOKED",)]


def test_merge_is_idempotent_after_crash_and_replay(
    spark, tables, output_dir, stop_at_commit
):
    changes = [
        change(1, "a", "03-01", "03-01", order_status="BOOKED"),
        change(2, "a", "03-02", "03-02", "GAP"),
    ]
    data_dir = tables(orders=[order("a")], changes=changes)
    stop_at_commit("current_orders", version=2)
    with pytest.raises(SimulatedCrash):
        order_upsert(spark, data_dir, output_dir, batches=1)

    current_orders = CurrentOrders(spark, data_dir, f"{output_dir}/current_orders")
    [batch] = current_orders.pending(batches=1)
    current_orders.merge(batch)
    merged_revision = current_orders.revision
    current_orders.merge(batch)
    assert (
        collect_sorted_rows(current_orders.numbers_changed_since(merged_revision)) == []
    )
    assert collect_sorted_rows(current_orders.orders(), "order_status") == [("BOOKED",)]
    quarantine = Table(spark, f"{output_dir}/current_orders_quarantine")
    assert collect_sorted_rows(quarantine.read(), "change_id") == [(2,)]


def test_late_change_corrects_stored_validity_intervals(spark, tables, output_dir):
    data_dir = tables(orders=[order("a")], changes=[change(2, "a", "03-01", "03-01")])
    assert collect_sorted_rows(order_status_history(spark, data_dir, output_dir)) == [
        ("a", at("01-02"), None, "COMPLETED", True)
    ]
    append_file(data_dir, "changes", [change(1, "a", "02-01", "04-01", "DELETE")])
    assert collect_sorted_rows(order_status_history(spark, data_dir, output_dir)) == [
        ("a", at("01-02"), at("02-01"), "COMPLETED", False),
        ("a", at("02-01"), at("03-01"), "DELETED", False),
        ("a", at("03-01"), None, "COMPLETED", True),
    ]


def test_incremental_history_matches_full_rebuild(spark_at_scale, tables, output_dir):
    rows = generate_messy_tables(seed=4)
    data_dir = tables(orders=rows["orders"][5:], changes=rows["changes"][::2])
    order_status_history(spark_at_scale, data_dir, output_dir)
    for table, new_rows in (
        ("changes", rows["changes"][1::2]),
        ("orders", rows["orders"][:5]),
    ):
        append_file(data_dir, table, new_rows)
        history_df = order_status_history(spark_at_scale, data_dir, output_dir)
        assert_matches_sql(history_df, "order_status_history", data_dir)
    order_status_history(spark_at_scale, data_dir, output_dir)
    assert (
        Table(spark_at_scale, f"{output_dir}/order_status_history").version.number == 3
    )


def test_each_line_is_accepted_or_quarantined_once_after_rerun(
    spark, tables, output_dir
):
    invalid_line = line("2", None, unitprice=None, workers=-1)
    data_dir = tables(
        orders=[order("a")],
        products=PRODUCT_CATALOG,
        lines=[line("1", "a"), invalid_line, invalid_line],
    )
    for _ in range(2):
        order_line_quarantine(spark, data_dir, output_dir)
    table = Table(spark, f"{output_dir}/validated_lines")
    columns = ("order_product_sfid", "workers", "reasons")
    assert collect_sorted_rows(table.read_partition("accepted"), *columns) == [
        ("1", None, None)
    ]
    reasons = "unknown_order,no_price,negative_quantity"
    assert collect_sorted_rows(table.read_partition("quarantine"), *columns) == [
        ("2", -1, reasons)
    ]


def test_extract_round_trips_special_characters(spark, output_dir):
    # Synthetic data: every string of up to three characters that are special to a CSV reader.
    special_chars = [
        "",
        "\\",
        '"',
        ",",
        "\n",
        "\r",
        "\0",
        "\t",
        " ",
        "N",
        "n",
        "0",
        "#",
        "\ufeff",
        "é",
    ]
    strings = sorted(
        {a + b + c for a in special_chars for b in special_chars for c in special_chars}
    )
    df = spark.createDataFrame(
        pa.table({"first": [*strings, None], "last": [None, *strings]})
    )
    write_extract(df, output_dir)
    assert collect_sorted_rows(
        read_extract(spark, output_dir, df.schema)
    ) == collect_sorted_rows(df)


def test_malformed_or_incomplete_extract_is_not_published(spark, tmp_path, output_dir):
    # Synthetic extracts; the second is deliberately corrupted.
    header = ",".join(ORDER_COLUMNS)
    record = ",".join(["a", *[r"\N"] * 12])
    (tmp_path / "short.csv").write_text(f"{header}\n{record},\\N\n")
    (tmp_path / "damaged.csv").write_text(f"{header}\n{record},yesterday-ish\n")
    with pytest.raises(IncompleteExtractError, match="holds 1 records, expected 2"):
        load_order_extract(spark, str(tmp_path / "short.csv"), 2, output_dir)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        load_order_extract(spark, str(tmp_path / "damaged.csv"), 1, output_dir)
    assert not Table(spark, output_dir).exists


@pytest.mark.parametrize("job", [bronze_load, order_mart])
@pytest.mark.parametrize("found", ["missing", "double"])
def test_schema_mismatch_in_middle_file_fails_job(
    spark, tables, output_dir, job, found
):
    data_dir = tables(lines=[line("1", "a")])
    second_file, _ = (
        append_file(data_dir, "lines", [line(sfid, "a")]) for sfid in "23"
    )
    read_table(spark, data_dir, "bronze_order_product")
    invalid_table = pq.read_table(second_file).drop("unitprice")
    if found == "double":
        invalid_table = invalid_table.append_column("unitprice", [[1.0]])
    pq.write_table(invalid_table, second_file)
    error_pattern = f"bronze_order_product.unitprice is {found}.*{second_file.name}"
    with pytest.raises(SchemaError, match=error_pattern):
        job(spark, data_dir, output_dir)
    assert not Path(output_dir).exists()


def test_orders_arriving_between_runs_use_same_merge_precedence(
    spark_at_scale, tables, output_dir
):
    changes = [
        change(1, "deleted", "03-01", "03-01", "DELETE"),
        change(2, "tied", "01-02", "03-01", order_status="BOOKED"),
        change(3, "newer", "01-01", "03-01", order_status="BOOKED"),
    ]
    data_dir = tables(orders=[order("a")], changes=changes)
    order_upsert(spark_at_scale, data_dir, output_dir)
    make_unreadable(data_dir, "orders")
    make_unreadable(data_dir, "changes")
    late_orders = [
        *map(order, ["a", "deleted", "tied", "newer"]),
        order("b", system_updated_ts=None),
    ]
    append_file(data_dir, "orders", late_orders)
    orders_df = order_upsert(spark_at_scale, data_dir, output_dir)
    assert collect_sorted_rows(orders_df, "order_sfid", "order_status") == [
        ("a", "COMPLETED"),
        ("b", "COMPLETED"),
        ("newer", "COMPLETED"),
        ("tied", "BOOKED"),
    ]


def test_single_day_log_splits_into_two_batches_and_restart_skips_applied_batch(
    spark, tables, output_dir
):
    data_dir = tables(
        changes=[change(n, "a", "03-01", f"03-01 {n:02}:00") for n in (8, 16)]
    )
    current_orders = CurrentOrders(spark, data_dir, output_dir)
    current_orders.start()
    batches = current_orders.pending(batches=2)
    assert [collect_sorted_rows(batch.changes, "change_id") for batch in batches] == [
        [(8,)],
        [(16,)],
    ]
    current_orders.merge(batches[0])
    [remaining_batch] = CurrentOrders(spark, data_dir, output_dir).pending(batches=2)
    assert remaining_batch.name == batches[1].name


def test_new_order_patches_history_without_reading_processed_files(
    spark, tables, output_dir
):
    data_dir = tables(
        orders=[order("a")], changes=[change(1, "b", "03-01", "03-01", "DELETE")]
    )
    order_status_history(spark, data_dir, output_dir)
    make_unreadable(data_dir, "orders")
    make_unreadable(data_dir, "changes")
    append_file(data_dir, "orders", [order("b")])
    history = collect_sorted_rows(
        order_status_history(spark, data_dir, output_dir), "order_sfid", "order_status"
    )
    assert history == [("a", "COMPLETED"), ("b", "COMPLETED"), ("b", "DELETED")]
    _, patch_dir = Table(spark, f"{output_dir}/order_status_history").current_folders
    assert set(collect_sorted_rows(spark.read.parquet(patch_dir), "order_sfid")) == {
        ("b",)
    }


def test_purge_cascades_but_preserves_rows_shared_with_remaining_orders(
    spark, tables, output_dir, stop_at_commit, tmp_path
):
    data_dir = tables(
        orders=[order("a"), order("b", confirmation_number="MV-a")],
        changes=[
            change(1, "a", "02-01", "02-01", op=None, confirmation_number="MV-old"),
            change(2, "a", "03-01", "03-01", "DELETE"),
            change(3, "b", "01-01", "03-01", "DELETE"),
        ],
        lines=[line("1", "a"), line("1", "a"), line("2", "b"), line("3", None)],
        line_locations=[{"order_product_sfid": sfid} for sfid in ("1", "2", None)],
        slots=[slot("s", "1"), slot("t", "1", order_product_sfid=None)],
        transactions=[
            transaction("pay", 1, job_slot_sfid="s", order_uuid="code-b"),
            transaction("charge", 1, order_uuid="code-a"),
            transaction("stays", 1, job_slot_sfid="t"),
        ],
        cases=[make_claim("x", "a")],
        reviews=[
            {"review_sfid": code, "order_code": code} for code in ("MV-a", "MV-old")
        ],
    )
    stop_at_commit("bronze_job_slot", version=1)
    with pytest.raises(SimulatedCrash):
        deleted_order_purge(spark, data_dir, output_dir)
    assert collect_sorted_rows(deleted_order_purge(spark, data_dir, output_dir)) == [
        ("bronze_case", 1, 1, 0),
        ("bronze_job_slot", 2, 1, 1),
        ("bronze_order", 2, 1, 1),
        ("bronze_order_change", 3, 1, 2),
        ("bronze_order_product", 4, 2, 2),
        ("bronze_order_product_location", 3, 1, 2),
        ("bronze_order_review", 2, 1, 1),
        ("bronze_transaction", 3, 2, 1),
    ]
    deleted_df = Table(spark, f"{output_dir}/deleted_orders").read()
    assert collect_sorted_rows(deleted_df) == [("a",)]
    with pytest.raises(IncompletePurgeError):
        assert_purged(Bronze.at(spark, data_dir).changes, deleted_df)

    for name in PURGED_TABLES:
        [folder] = Table(spark, f"{output_dir}/purged/{name}").current_folders
        (tmp_path / f"{name}.parquet").symlink_to(folder)
    assert set(
        collect_sorted_rows(deleted_order_purge(spark, str(tmp_path)), "rows_purged")
    ) == {(0,)}
    assert_matches_sql(order_upsert(spark, str(tmp_path)), "order_upsert", data_dir)
