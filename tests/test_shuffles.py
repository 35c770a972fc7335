"""Test that large runs prune rows and columns before shuffling. All data is synthetic."""

import pytest
from pyspark.sql import SparkSession

from movemart.operators import sieve
from movemart.plans.facts.crew import actual_pros
from movemart.plans.mart.scope import scope_inputs_to_orders
from movemart.sinks.folders import stage
from movemart.sinks.table import Table
from movemart.sources.bronze import Bronze
from movemart.streaming.activity import stream_order_activity
from tests.compare import assert_matches_sql, collect_sorted_rows, spy_on_shuffles
from tests.tables import (
    PRODUCT_CATALOG,
    append_file,
    line,
    order,
    slot,
    transaction,
    write_tables,
)

ORDERS, LINES = 500, 4000


@pytest.fixture(scope="module")
def books(tmp_path_factory) -> str:
    """Eight lines per order, a paid slot on every fourth line, and a few duplicate rows."""
    ids = [str(n) for n in range(LINES)]
    tables = {
        "orders": [order(sfid) for sfid in ids[:ORDERS]],
        "lines": [line(sfid, str(int(sfid) // 8)) for sfid in ids],
        "slots": [slot(sfid, sfid) for sfid in ids[::4]],
        "transactions": [transaction(sfid, 5, job_slot_sfid=sfid) for sfid in ids[::4]],
    }
    with_duplicates = {name: rows + rows[-3:] for name, rows in tables.items()}
    return write_tables(
        tmp_path_factory.mktemp("books"), products=PRODUCT_CATALOG, **with_duplicates
    )


@pytest.fixture(scope="module")
def sifting(spark) -> SparkSession:
    """A session whose broadcast threshold fits a Bloom filter but not the full key set."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize(("max_bytes", "is_selective"), [(1024, True), (64, False)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    cluster, max_bytes, is_selective
):
    df = cluster.range(10_000).selectExpr("id", "nullif(string(id), '0') AS k")
    bloom = sieve.BloomFilter(df.filter("id < 1000").select("k"), max_bytes)
    passing = collect_sorted_rows(bloom.passing(df, ["k"]))
    failing = collect_sorted_rows(bloom.failing(df, ["k"]))
    assert passing[:1000] == collect_sorted_rows(df.filter("id < 1000"))
    assert sorted(passing + failing) == collect_sorted_rows(df)
    assert bloom.is_selective == (len(passing) < 1600) == is_selective


@pytest.mark.parametrize("fits_a_sieve", [True, False])
def test_input_scoping_avoids_shuffle_when_keys_fit_bloom_filter(
    cluster, books, monkeypatch, fits_a_sieve
):
    if not fits_a_sieve:
        monkeypatch.setattr(sieve, "MAX_KEYS_PER_WORD", 0)
    bronze = Bronze.at(cluster, books)
    shuffle_counts = spy_on_shuffles(monkeypatch)
    inputs = scope_inputs_to_orders(bronze, bronze.orders.filter("order_sfid < 50"))
    for df, expected_count in (
        (inputs.lines, 400),
        (inputs.slots, 100),
        (inputs.transactions, 100),
    ):
        assert (
            df.filter(f"{df.columns[0]} < 400").count()
            == expected_count
            > 0.9 * df.count()
        )
    assert (
        shuffle_counts.keys().isdisjoint(["unitprice", "clock_in_ts", "amount"])
        == fits_a_sieve
    )


def test_lines_without_slots_are_filtered_before_crew_join(sifting, books, monkeypatch):
    shuffle_counts = spy_on_shuffles(monkeypatch)
    assert_matches_sql(stage(actual_pros(sifting, books)), "actual_pros", books)
    assert 0 < shuffle_counts["product_code"] < LINES / 3


def test_key_lookup_shuffles_few_unmatched_rows(sifting, output_dir, monkeypatch):
    table = Table(sifting, output_dir)
    table.replace(sifting.range(10_000).selectExpr("id", "-id AS v"))
    shuffle_counts = spy_on_shuffles(monkeypatch)
    keys = sifting.range(500)
    expected = [(n, -n) for n in range(500)]
    assert collect_sorted_rows(stage(table.read(matching=keys))) == expected
    assert 0 < shuffle_counts["v"] < 1000
    assert (
        collect_sorted_rows(table.read(matching=keys.selectExpr("int(id) AS id")))
        == expected
    )


@pytest.mark.parametrize("most_keys", [sieve.MAX_KEYS_PER_WORD, 0])
def test_deduplication_matches_distinct(cluster, monkeypatch, most_keys):
    monkeypatch.setattr(sieve, "MAX_KEYS_PER_WORD", most_keys)
    df = cluster.range(3000).selectExpr(
        "if(id < 9, NULL, id % 2500) AS k", "id % 3 = 0 AS v"
    )
    assert collect_sorted_rows(sieve.drop_repeats(df, ["k"])) == collect_sorted_rows(
        df.distinct()
    )
    deduplicated_df = sieve.drop_repeats(df, ["k"], whole_rows=False)
    assert collect_sorted_rows(deduplicated_df, "k") == collect_sorted_rows(
        df.select("k").distinct()
    )


def test_activity_stream_logs_each_line_twice_and_counts_it_once(
    sifting, tables, output_dir
):
    ids = [str(n) for n in range(600)]
    lines = [line(sfid, "ab"[int(sfid) % 2]) for sfid in ids]
    data_dir = tables(orders=[order("a"), order("b")], lines=lines[:300] * 2)
    stream_order_activity(sifting, data_dir, output_dir)
    assert Table(sifting, f"{output_dir}/order_activity_log").read().count() == 2 * 300

    append_file(data_dir, "slots", [slot(sfid, sfid) for sfid in ids[::3]] * 2)
    append_file(
        data_dir,
        "transactions",
        [transaction(sfid, 5, job_slot_sfid=sfid) for sfid in ids] * 2,
    )
    stream_order_activity(sifting, data_dir, output_dir)
    append_file(data_dir, "lines", lines)
    counts = collect_sorted_rows(stream_order_activity(sifting, data_dir, output_dir))
    assert counts == [("MV-a", 300, 100, 100, 0, 0), ("MV-b", 300, 100, 100, 0, 0)]
