"""Test audit and analytics jobs on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from movemart.plans.analytics.bundles import product_bundles
from movemart.plans.analytics.estimates import approx_heavy_keys
from movemart.plans.analytics.graphs import account_identity_clusters, market_flow_rank
from movemart.plans.mart.impact import mart_correction_impact
from movemart.plans.quality import keys, mart_audit, references, report, values
from tests.compare import collect_sorted_rows
from tests.tables import (
    PRODUCT_CATALOG,
    at,
    change,
    make_claim,
    line,
    order,
    slot,
    transaction,
)


def test_quality_report_counts_violations_per_check(spark, tables):
    data_dir = tables(
        orders=[order("a"), order("a"), *[order("n", confirmation_number=None)] * 2],
        products=[*PRODUCT_CATALOG, {"product_code": "SMALL", "family": "Package"}],
        lines=[
            line("1", "a", product_code="SMALL"),
            *[line("2", "gone", product_code="LARGE")] * 2,
            line("3", None),
            line("4", "a", product_code="SETTLEMENT"),
        ],
        cases=[make_claim("x", "a"), make_claim("y", "a")],
    )
    assert collect_sorted_rows(report.quality_report(spark, data_dir)) == [
        ("damage_fanout", 1, False),
        ("orphan_lines", 3, False),
        ("repeated_account_sfid", 0, True),
        ("repeated_confirmation_number", 1, False),
        ("repeated_market_code", 0, True),
        ("repeated_product_code", 1, False),
        ("several_packages", 1, False),
    ]


def test_repeated_keys_distinguishes_conflicts_from_exact_duplicates(spark, tables):
    null_keys = {"order_code": None, "confirmation_number": None}
    data_dir = tables(
        orders=[
            *[order("a", **null_keys)] * 2,
            order("a", **null_keys, order_status=None),
        ],
        slots=[slot("s", "1")] * 2,
    )
    assert collect_sorted_rows(keys.repeated_keys(spark, data_dir)) == [
        ("bronze_job_slot", "job_slot_sfid", "s", 2, 1),
        ("bronze_order", "order_sfid", "a", 3, 2),
    ]


@pytest.fixture
def multiplied(tables) -> str:
    """Create a duplicated order with two packages, plus an order with no join fan-out."""
    return tables(
        products=PRODUCT_CATALOG,
        orders=[order("a"), order("a"), order("b")],
        lines=[
            line("1", "a", product_code="SMALL"),
            line("2", "a", product_code="LARGE"),
            line("3", "b"),
        ],
    )


def test_fanout_equals_order_rows_times_package_rows(spark, multiplied):
    # Each line joins to both order rows, producing four package rows and revenue of 400.
    assert collect_sorted_rows(mart_audit.mart_fanout(spark, multiplied)) == [
        ("MV-a", 8, 2, 4, 7 * 400)
    ]


def test_corrections_remove_revenue_inflated_by_fanout(spark, multiplied):
    impact = {
        metric: stats
        for metric, *stats in collect_sorted_rows(
            mart_correction_impact(spark, multiplied)
        )
    }
    assert impact["executed_revenue"] == [1, 8 * 400 + 100, 200 + 100]
    assert impact["payment_amount"] == [0, 0, 0]


def test_each_transaction_has_exactly_one_coverage_category(spark, tables):
    order_ref = {"order_uuid": "code-a"}
    slot_ref = {"job_slot_sfid": "s"}
    rows = [
        transaction("1", 1, **order_ref, **slot_ref),
        transaction("2", 2, **order_ref),
        transaction("3", 3, **order_ref, description="Multiple stops"),
        transaction("4", 4, job_slot_sfid="lost"),
        transaction("5", 5, **order_ref, processed_ts=None),
        transaction("6", 6, **order_ref, **slot_ref, description="Tip"),
    ]
    data_dir = tables(
        orders=[order("a")],
        lines=[line("1", "a")],
        slots=[slot("s", "1")],
        transactions=rows * 2,
    )
    categories = [
        "both",
        "customer",
        "excluded_description",
        "unmatched",
        "unprocessed",
        "worker",
    ]
    coverage_df = mart_audit.transaction_coverage(spark, data_dir)
    assert collect_sorted_rows(coverage_df, "amount", "coverage") == list(
        enumerate(categories, 1)
    )


def test_null_and_orphan_references_are_counted_separately(spark, tables):
    cases = [
        make_claim(str(n), sfid) for n, sfid in enumerate(["a", "A", "A", "b", None])
    ]
    data_dir = tables(orders=[order("a")] * 2, cases=cases)
    audit_rows = collect_sorted_rows(references.orphan_references(spark, data_dir))
    assert len(audit_rows) == 13
    assert ("bronze_case", "order_sfid", 5, 1, 3, 2) in audit_rows


def test_slot_link_conflicts_classifies_each_conflict_type(spark, tables):
    links = {
        "fine": ("1", "uuid-1"),
        "no_line": (None, "?"),
        "uuid_only": ("?", "uuid-2"),
        "sfid_only": ("1", None),
        "shared_uuid": ("3", "shared"),
        "different_lines": ("1", "uuid-2"),
    }
    shared_uuid = {"order_product_uuid": "shared"}
    data_dir = tables(
        lines=[
            line("1", "a"),
            line("2", "b"),
            line("3", "d", **shared_uuid),
            line("4", "c", **shared_uuid),
        ],
        slots=[
            slot(name, sfid, order_product_uuid=uuid)
            for name, (sfid, uuid) in links.items()
        ],
    )
    assert collect_sorted_rows(references.slot_link_conflicts(spark, data_dir)) == [
        ("different_lines", "different_lines", "a", "b"),
        ("no_line", "no_line", None, None),
        ("sfid_only", "sfid_only", "a", None),
        ("shared_uuid", "shared_uuid", "d", "c"),
        ("uuid_only", "uuid_only", None, "b"),
    ]


def test_profile_distinguishes_empty_strings_from_nulls(spark, tables):
    codes = ["", "", "a", "A", None, None, None]
    data_dir = tables(
        lines=[line(str(n), "a", product_code=code) for n, code in enumerate(codes)]
    )
    profile = {
        column: stats
        for column, *stats in collect_sorted_rows(
            values.order_line_profile(spark, data_dir)
        )
    }
    assert (profile["product_code"], profile["workers"]) == ([7, 3, 3, 2], [7, 7, 0, 0])


def test_late_change_counts_exclude_tied_arrivals_and_exact_one_hour_lag(spark, tables):
    changes = [
        change(1, "a", "03-01 10:00", "03-01 11:00"),
        change(2, "a", "03-01 10:30", "03-01 11:00"),
        change(3, "a", "03-01 10:15", "03-02 10:15:00.5"),
    ]
    assert collect_sorted_rows(
        values.late_order_changes(spark, tables(changes=changes * 2))
    ) == [
        (date(2024, 3, 1), 2, 0, 0, 3600),
        (date(2024, 3, 2), 1, 1, 1, 86_400.5),
    ]


def test_duplicate_charge_window_includes_600_second_boundary(spark, tables):
    times = {"1": "10:00", "2": "10:10", "3": "10:20:00.000001", "4": "10:20:00.000001"}
    charges = [
        transaction(
            sfid, 5, order_uuid="x", description=None, processed_ts=at(f"02-02 {time}")
        )
        for sfid, time in times.items()
    ]
    assert collect_sorted_rows(
        values.duplicate_charges(spark, tables(transactions=charges * 2))
    ) == [
        ("2", "x", 5, "1", 600),
        ("4", "x", 5, "3", 0),
    ]


def test_price_outliers_lie_strictly_beyond_three_iqrs_even_when_iqr_is_zero(
    spark, tables
):
    prices = {"LABOR": [-20.01, 10, 10, 15, 15, 20, 20, 50], "TIP": [5, 5, 5, 5.01]}
    lines = [
        line(f"{code}{n}", "a", product_code=code, unitprice=price)
        for code in prices
        for n, price in enumerate(prices[code])
    ]
    outliers_df = values.price_outliers(spark, tables(lines=lines))
    columns = ("unitprice", "lower_quartile", "upper_quartile")
    assert collect_sorted_rows(outliers_df, *columns) == [
        (-20.01, 10, 20),
        (5.01, 5, 5),
    ]


def test_bundles_require_minimum_support_of_two_baskets(spark, tables):
    baskets = {"a": "XXY", "b": "XYZ", "c": "X", "d": "Z"}
    lines = [
        line(sfid + code, sfid, product_code=code)
        for sfid in baskets
        for code in baskets[sfid]
    ]
    lines.append(line("off", "e", product_code="X", order_product_status="CANCELLED"))
    bundles = collect_sorted_rows(product_bundles(spark, tables(lines=lines)))
    assert bundles == [("X + Y", 2, 2, 0.5, pytest.approx(4 / 3))]


def test_heavy_key_threshold_includes_exactly_one_percent(spark, tables):
    lines = [
        line(str(n), "heavy" if n < 4 else str(n), product_code=None)
        for n in range(400)
    ]
    heavy_keys_df = approx_heavy_keys(spark, tables(lines=lines))
    assert collect_sorted_rows(heavy_keys_df) == [("order_sfid", "heavy", 4, 400)]


def test_long_login_chain_and_shared_login_each_form_one_cluster(spark, tables):
    logins = [
        (f"chain{n:03}", f"login{n + offset}") for n in range(300) for offset in (0, 1)
    ]
    logins += [(f"walk-in{n:03}", "kiosk") for n in range(500)] + [
        ("kiosk", None),
        ("solo", None),
    ]
    orders = [
        order(f"{sfid}-{login}", account_sfid=sfid, account_uuid=login)
        for sfid, login in logins
    ]
    clusters_df = account_identity_clusters(spark, tables(orders=orders))
    cluster_sizes_df = clusters_df.groupBy(
        "cluster_sfid", "cluster_accounts", "cluster_orders"
    ).count()
    assert collect_sorted_rows(cluster_sizes_df) == [
        ("chain000", 300, 600, 300),
        ("kiosk", 1, 1, 1),
        ("solo", 1, 1, 1),
        ("walk-in000", 500, 500, 500),
    ]


def test_market_flow_rank_redistributes_rank_from_dangling_nodes(spark, tables):
    trip = line(
        "1", "a", product_code="TRANSIT", start_market_code="A", end_market_code="B"
    )
    # A gets rank only from teleportation; B gets the same amount plus 85% of A's rank.
    assert collect_sorted_rows(market_flow_rank(spark, tables(lines=[trip, trip]))) == [
        ("A", 1, 0, pytest.approx(1 / 2.85, abs=1e-12)),
        ("B", 0, 1, pytest.approx(1.85 / 2.85, abs=1e-12)),
    ]
