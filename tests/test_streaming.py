"""Streaming results match batch results regardless of arrival order, batching and crashes."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from movemart.jobs import all_jobs
from movemart.sinks.table import Table
from movemart.sources.schemas import SchemaError
from movemart.streaming.activity import WORK_LIST, stream_order_activity
from movemart.streaming.orders import (
    stream_booked_revenue,
    stream_market_booking_windows,
    stream_order_edit_sessions,
    stream_order_state,
)
from movemart.streaming.payments import (
    stream_customer_transactions,
    stream_slot_payouts,
    stream_transaction_landing,
)
from movemart.streaming.runner import LAST_BATCH_KEY
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.messy_tables import generate_messy_tables
from tests.tables import (
    PRODUCT_CATALOG,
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

# Job name -> (output table, raw streaming source tables).
STREAMS = {
    "stream_customer_transactions": ("customer_totals", ["transactions"]),
    "stream_booked_revenue": ("booked_revenue", ["lines"]),
    "stream_order_state": ("order_state", ["changes"]),
    "stream_market_booking_windows": ("market_booking_windows", ["lines"]),
    "stream_slot_payouts": ("slot_payouts", ["slots", "transactions"]),
    "stream_order_edit_sessions": ("order_edit_sessions", ["lines"]),
    "stream_order_activity": (
        "order_activity",
        ["lines", "slots", "transactions", "cases", "reviews"],
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_exactly_once_with_crashes_before_and_after_commit(
    spark_at_scale, tables, output_dir, stop_at_commit, name
):
    output_table, source_tables = STREAMS[name]
    rows = generate_messy_tables(seed=2)
    data = tables(**rows | {table: rows[table][::3] for table in source_tables})
    job = all_jobs()[name]
    job(spark_at_scale, data, output_dir)

    for table in source_tables:
        for batch in (rows[table][1::3], rows[table][2::3] + rows[table][:20]):
            append_file(data, table, random.Random(0).sample(batch, len(batch)))
    for after_commit in (False, True):
        stop_at_commit(output_table, version=2, after=after_commit)
        with pytest.raises(StreamingQueryException, match="stopped at"):
            job(spark_at_scale, data, output_dir, files_per_batch=1)
    assert_matches_sql(
        job(spark_at_scale, data, output_dir, files_per_batch=1), name, data
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_order_state", "changes"),
        ("stream_market_booking_windows", "lines"),
        ("stream_order_edit_sessions", "lines"),
        ("stream_transaction_landing", "transactions"),
    ],
)
def test_skewed_duplicates_between_runs_do_not_affect_results(
    spark_at_scale, tables, output_dir, caplog, name, table
):
    rows = generate_messy_tables(seed=2)[table]
    data = tables(**{table: rows[::2]})
    all_jobs()[name](spark_at_scale, data, output_dir)
    append_file(data, table, rows[:2] * 2000 + rows)
    with caplog.at_level("INFO", "movemart.operators.skew"):
        assert_matches_sql(
            all_jobs()[name](spark_at_scale, data, output_dir), name, data
        )
    assert "Splitting 2 hot groups" in caplog.text


def test_existing_table_without_checkpoint_raises(spark, messy_data, output_dir):
    Table(spark, f"{output_dir}/order_edit_sessions").replace(
        spark.range(1), {LAST_BATCH_KEY: 7}
    )
    with pytest.raises(FileNotFoundError, match="_checkpoint is missing"):
        stream_order_edit_sessions(spark, messy_data, output_dir)


def test_landing_deduplicates_transactions_across_runs(spark, tables, output_dir):
    rows = [
        transaction("1", 5, order_uuid="a"),
        transaction("2", 5, job_slot_sfid="s", processed_ts=None),
        transaction("3", None, order_uuid="a"),
        transaction("4", 5),
    ]
    data = tables(transactions=rows)
    stream_transaction_landing(spark, data, output_dir)
    late_transaction = transaction("5", 1, order_uuid="a", processed_ts=at("01-31"))
    append_file(data, "transactions", [*rows, late_transaction])
    landed_df = stream_transaction_landing(spark, data, output_dir)
    months = collect_sorted_rows(
        landed_df.selectExpr("transaction_sfid", "month(processed_month)")
    )
    assert months == [("1", 2), ("2", None), ("5", 1)]
    assert all("/processed_month=" in file for file in landed_df.inputFiles())
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantined_transactions")
    assert collect_sorted_rows(quarantined_df, "transaction_sfid") == [("3",), ("4",)]


def test_late_arriving_line_merges_two_sessions(spark, tables, output_dir):
    times = ["01-01 10:00", "01-01 11:00", "01-01 11:30:00.000001"]
    data = tables(lines=[line(time, "a", created_ts=at(time)) for time in times])
    assert stream_order_edit_sessions(spark, data, output_dir).count() == 3
    append_file(
        data, "lines", [line(sfid, "a", created_ts=at("01-01 10:30")) for sfid in "xy"]
    )
    assert collect_sorted_rows(stream_order_edit_sessions(spark, data, output_dir)) == [
        ("a", at(times[0]), at(times[1]), 4, 3),
        ("a", at(times[2]), at(times[2]), 1, 1),
    ]


def test_slot_is_unmatched_until_payout_within_one_week_arrives(
    spark, tables, output_dir
):
    past_cutoff = transaction(
        "late", 1, job_slot_sfid="s", processed_ts=at("02-08 12:00:01")
    )
    at_cutoff = transaction("due", 2, job_slot_sfid="s", processed_ts=at("02-08 12:00"))
    data = tables(slots=[slot("s", "1")], transactions=[past_cutoff])
    assert collect_sorted_rows(
        stream_slot_payouts(spark, data, output_dir), "transaction_sfid"
    ) == [(None,)]
    append_file(data, "transactions", [at_cutoff])
    assert collect_sorted_rows(
        stream_slot_payouts(spark, data, output_dir), "transaction_sfid"
    ) == [("due",)]


def test_customer_totals_update_incrementally(spark, tables, output_dir):
    deposit = transaction("1", 30, order_uuid="code-a", description="Deposit")
    data = tables(orders=[order("a")], transactions=[deposit])
    stream_customer_transactions(spark, data, output_dir)
    entries = [
        ("Deposit", 5),
        ("Refund", -10),
        ("Refund", None),
        ("Multiple stops", 99),
    ]
    fields = {"order_uuid": "code-a", "processed_ts": at("01-15")}
    new_rows = [
        transaction(f"{amt}", amt, description=desc, **fields) for desc, amt in entries
    ]
    append_file(data, "transactions", [deposit, *new_rows])
    totals_df = stream_customer_transactions(spark, data, output_dir)
    assert collect_sorted_rows(totals_df) == [("MV-a", 55, 65, -10, 1, at("01-15"))]


def test_late_arriving_earlier_version_updates_booked_revenue(
    spark, tables, output_dir
):
    first_seen = line("1", "a", created_ts=at("01-05"))
    data = tables(orders=[order("a")], products=PRODUCT_CATALOG, lines=[first_seen])
    assert collect_sorted_rows(stream_booked_revenue(spark, data, output_dir)) == [
        ("MV-a", 100, 100)
    ]
    append_file(data, "lines", [line("2", "a", unitprice=7), first_seen])
    assert collect_sorted_rows(stream_booked_revenue(spark, data, output_dir)) == [
        ("MV-a", 7, 200)
    ]


def test_order_state_breaks_timestamp_ties_by_highest_id(spark, tables):
    edits = [
        change(2, "a", "03-01", "03-01", "DELETE"),
        change(1, "a", "03-01", "03-09"),
    ]
    data = tables(changes=[*edits, *edits, change(3, "a", "04-01", "04-01", "update")])
    assert collect_sorted_rows(stream_order_state(spark, data)) == [
        ("a", 2, at("03-01"), None, None, True, 2)
    ]


def test_booking_window_start_is_inclusive_and_end_is_exclusive(spark, tables):
    boundary_line = line("1", "a", start_market_code="N", created_ts=at("01-02 06:00"))
    windows_df = stream_market_booking_windows(
        spark, tables(lines=[boundary_line, boundary_line])
    )
    starts = ["01-01 12:00", "01-01 18:00", "01-02 00:00", "01-02 06:00"]
    columns = ("window_start", "line_count", "workers_booked")
    assert collect_sorted_rows(windows_df, *columns) == [
        (at(start), 1, 0) for start in starts
    ]


@pytest.mark.parametrize("name", [*STREAMS, "stream_transaction_landing"])
def test_rerun_skips_already_processed_raw_files(
    spark_at_scale, tables, output_dir, name
):
    _, source_tables = STREAMS.get(name, (None, ["transactions"]))
    rows = generate_messy_tables(seed=3)
    data = tables(**rows | {table: rows[table][5:] for table in source_tables})
    all_jobs()[name](spark_at_scale, data, output_dir)
    for table in source_tables:
        make_unreadable(data, table)
        append_file(data, table, rows[table][:5])
    assert_matches_sql(
        all_jobs()[name](spark_at_scale, data, output_dir), name, tables(**rows)
    )


def test_new_file_with_old_modification_time_is_processed(spark, tables, output_dir):
    data = tables(changes=[change(1, "a", "03-01", "03-01")])
    stream_order_state(spark, data, output_dir)
    os.utime(
        append_file(data, "changes", [change(2, "b", "03-01", "03-01")]), (10**9, 10**9)
    )
    assert stream_order_state(spark, data, output_dir).count() == 2


def test_new_file_with_missing_column_raises_schema_error(spark, tables, output_dir):
    data = tables(orders=[order("a")], products=PRODUCT_CATALOG, lines=[line("1", "a")])
    stream_booked_revenue(spark, data, output_dir)
    file = append_file(data, "lines", [line("2", "a")])
    pq.write_table(pq.read_table(file).drop("unitprice"), file)
    with pytest.raises(SchemaError, match="bronze_order_product.unitprice is missing"):
        stream_booked_revenue(spark, data, output_dir)
    assert Table(spark, f"{output_dir}/booked_revenue").version.number == 1


@pytest.mark.parametrize("sink_committed", [False, True])
def test_landing_recovers_after_crash(spark, tables, output_dir, sink_committed):
    rows = generate_messy_tables(seed=2)["transactions"]
    data = tables(transactions=rows[::2])
    append_file(data, "transactions", rows[::3])
    stream_transaction_landing(spark, data, output_dir, files_per_batch=1)
    # Simulate a crash in the second batch: its data files exist, but its commit is incomplete.
    log_dirs = [
        "transaction_checkpoints/landed/commits",
        "landed_transactions/_spark_metadata",
    ]
    for log_dir in log_dirs[: 1 if sink_committed else 2]:
        for filename in ("1", ".1.crc"):
            Path(output_dir, log_dir, filename).unlink(missing_ok=True)
    append_file(data, "transactions", rows)
    landed_df = stream_transaction_landing(spark, data, output_dir)
    assert_matches_sql(landed_df, "stream_transaction_landing", data)


def test_small_batch_writes_one_file_per_month_partition(spark, messy_data):
    landed_df = stream_transaction_landing(spark, messy_data)
    partition_dirs = [Path(file).parent for file in landed_df.inputFiles()]
    assert len(partition_dirs) == len(set(partition_dirs)) > 1


def test_slot_payouts_handle_skewed_join_key_across_batches(spark_at_scale, tables):
    data = tables(slots=[slot(str(n), "1") for n in range(100)])
    for batch in "ab":
        slot_ids = ["0" if n % 3 == 0 else str(n % 100) for n in range(6000)]
        payouts = [
            transaction(f"{batch}{n}", 1, job_slot_sfid=s)
            for n, s in enumerate(slot_ids)
        ]
        append_file(data, "transactions", payouts)
    slot_payouts_df = stream_slot_payouts(spark_at_scale, data, files_per_batch=1)
    assert_matches_sql(slot_payouts_df, "stream_slot_payouts", data)


def test_payout_and_slot_are_counted_after_their_line_arrives(
    spark, tables, output_dir
):
    uuid_only_slot = slot("t", "1", order_product_sfid=None)
    payouts = [transaction(sfid, 1, job_slot_sfid=sfid) for sfid in "st"]
    data = tables(
        orders=[order("a"), order("b")],
        transactions=payouts,
        cases=[make_claim("c", "b")],
    )
    batches = [
        ("slots", [slot("s", "1"), uuid_only_slot]),
        ("lines", [line("1", "a")]),
        ("cases", [make_claim("c", "b")]),
    ]
    counts = []
    for table, rows in batches:
        append_file(data, table, rows)
        counts.append(
            collect_sorted_rows(stream_order_activity(spark, data, output_dir))
        )
    assert counts[0] == [("MV-b", 0, 0, 0, 1, 0)]
    assert counts[1] == counts[2] == [("MV-a", 1, 2, 1, 0, 0), ("MV-b", 0, 0, 0, 1, 0)]
    work_list_df = Table(spark, f"{output_dir}/{WORK_LIST}").read()
    assert collect_sorted_rows(work_list_df) == [("MV-a", 1), ("MV-b", 0), ("MV-b", 2)]
