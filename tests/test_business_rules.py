"""Test the mart's business rules on small inputs with hand-calculated expected results."""

import pytest

from movemart.plans.facts.booking import (
    booked_revenue,
    booked_revenue_info,
    order_times,
    order_times_info,
)
from movemart.plans.facts.credits import (
    appeasement_info,
    damage_info,
    damage_info_corrected,
    promo_amount,
)
from movemart.plans.facts.crew import (
    actual_pros,
    booked_pros,
    job_slot_times,
    order_actual_times,
)
from movemart.plans.facts.executed import (
    billable_package_duration,
    executed,
    executed_revenue,
    executed_revenue_coalesced,
    legacy_executed,
    non_packages_legacy,
)
from movemart.plans.facts.lines import order_lines, product_info
from movemart.plans.facts.markets import order_markets, order_markets_first_last
from movemart.plans.facts.packages import package, package_first
from movemart.plans.facts.payments import customer_transactions, pro_transactions
from movemart.plans.facts.reviews import order_reviews
from movemart.plans.quality.mart_audit import dropped_orders, legacy_revenue_audit
from tests.compare import collect_sorted_rows
from tests.tables import PRODUCT_CATALOG, at, make_claim, line, order, slot, transaction

HOURLY = {"pricing_strategy_code": "HOURLY"}
QUOTE_FIELDS = {"package_quote_uuid": "quote"}
NULL_TIMESTAMPS = {"start_ts": None, "end_ts": None}


def test_order_markets_use_max_codes_except_in_first_last_variant(spark, tables):
    early_times = {"start_ts": at("02-01 06:00"), "end_ts": at("02-01 07:00")}
    data_dir = tables(
        orders=[order("a")],
        lines=[
            line(
                "1", "a", start_market_code="AAA", end_market_code="YYY", **early_times
            ),
            line("2", "a", start_market_code="MMM", end_market_code="BBB"),
            line(
                "3",
                "a",
                start_market_code="aaa",
                end_market_code="ZZZ",
                **NULL_TIMESTAMPS,
            ),
        ],
    )
    assert collect_sorted_rows(order_markets(spark, data_dir)) == [
        ("MV-a", "aaa", "ZZZ")
    ]
    assert collect_sorted_rows(order_markets_first_last(spark, data_dir)) == [
        ("MV-a", "AAA", "BBB")
    ]


def test_null_timestamps_rank_last_by_start_and_first_by_end(spark, tables):
    data_dir = tables(
        orders=[order("a")],
        lines=[line("1", "a"), line("2", "a", product_code="TIP", **NULL_TIMESTAMPS)],
        line_locations=[
            {"order_product_sfid": "1", "location_sfid": sfid} for sfid in "xy"
        ],
    )
    ranks = collect_sorted_rows(
        product_info(spark, data_dir), "product_code", "start_rn", "end_rn"
    )
    assert ranks == [("LABOR", 1, 2), ("LABOR", 2, 3), ("TIP", 3, 1)]


def test_version_with_null_created_ts_ranks_as_latest(spark, tables):
    rescheduled_times = {"start_ts": at("03-01 08:00"), "end_ts": None}
    data_dir = tables(
        orders=[order("a")],
        products=PRODUCT_CATALOG,
        lines=[
            line("1", "a", unitprice=None),
            line("2", "a", unitprice=20, created_ts=at("01-05")),
            line("3", "a", unitprice=30, created_ts=None, **rescheduled_times),
        ],
    )
    assert collect_sorted_rows(booked_revenue(spark, data_dir)) == [
        ("MV-a", None, 30.0)
    ]
    ranks = collect_sorted_rows(
        booked_revenue_info(spark, data_dir), "booked_revenue", "created_end_rn"
    )
    assert ranks == [(None, 3), (20.0, 2), (30.0, 1)]
    original_times = (at("02-01 09:00"), at("02-01 12:00"))
    assert collect_sorted_rows(order_times(spark, data_dir)) == [
        ("MV-a", *original_times, at("03-01 08:00"), None)
    ]


def test_partner_orders_book_hourly_lines_at_unit_price(spark, tables):
    data_dir = tables(
        orders=[order("a"), order("b", affiliated_partner_sfid="partner")],
        products=PRODUCT_CATALOG,
        lines=[
            line("1", "a", estimated_duration=2.5, **HOURLY),
            line("2", "b", estimated_duration=2.5, **HOURLY),
            line("3", "a", **QUOTE_FIELDS),
            line("4", "a", product_code="TIP"),
            line("5", "a", product_code="UNLISTED"),
        ],
    )
    assert collect_sorted_rows(booked_revenue(spark, data_dir)) == [
        ("MV-a", 250.0, 250.0),
        ("MV-b", 100.0, 100.0),
    ]


def test_hourly_lines_are_billed_for_package_duration_without_rounding(spark, tables):
    data_dir = tables(
        orders=[order("a")],
        products=PRODUCT_CATALOG,
        lines=[
            line(
                "1",
                "a",
                product_code="SMALL",
                unitprice=10.01,
                billable_duration=9,
                **HOURLY,
            ),
            line(
                "2",
                "a",
                product_code="UNLISTED",
                billable_duration=1.25,
                **QUOTE_FIELDS,
            ),
            line(
                "3",
                "a",
                billable_duration=7,
                order_product_status="CANCELLED",
                **QUOTE_FIELDS,
            ),
            line("4", "a"),
        ],
    )
    assert collect_sorted_rows(executed(spark, data_dir)) == [("MV-a", 112.5125)]


def test_legacy_revenue_is_double_counted_or_lost_without_coalesced_key(spark, tables):
    data_dir = tables(
        orders=[
            order("a", confirmation_number="ord_a"),
            order("b", confirmation_number="FJORD-b"),
        ],
        products=PRODUCT_CATALOG,
        lines=[
            line("1", "a"),
            line("2", "a", unitprice=10, billable_duration=3, **HOURLY),
            line("3", "b", unitprice=7, order_product_status="CANCELLED"),
        ],
    )
    assert collect_sorted_rows(executed_revenue(spark, data_dir)) == [
        (None, 7.0),
        ("ord_a", 230.0),
    ]
    assert collect_sorted_rows(executed_revenue_coalesced(spark, data_dir)) == [
        ("FJORD-b", 7.0),
        ("ord_a", 230.0),
    ]
    assert collect_sorted_rows(legacy_revenue_audit(spark, data_dir)) == [
        ("FJORD-b", 7.0, None, 0.0, "lost"),
        ("ord_a", 130.0, 100.0, 100.0, "double_counted"),
    ]


def test_legacy_revenue_excludes_tip_codes_and_confirmation_numbers_with_quotes(
    spark, tables
):
    data_dir = tables(
        orders=[
            order("a", confirmation_number="ord_a"),
            order("b", confirmation_number="ord_b"),
            order("c", confirmation_number="ord_b", order_status="CANCELLED"),
        ],
        products=PRODUCT_CATALOG,
        lines=[
            line("1", "a", product_code="TIP", unitprice=1),
            line("2", "a", product_code="LEGACY_FEE", unitprice=2),
            line("3", "a", product_code="LUNCH", unitprice=4),
            line("4", "b"),
            line("5", "c", **QUOTE_FIELDS),
        ],
    )
    assert collect_sorted_rows(legacy_executed(spark, data_dir)) == [("ord_a", 4.0)]


@pytest.mark.parametrize(
    ("job", "product", "total"),
    [
        (booked_pros, "LABOR", 1 + 2 + 4 + 8 + 16),
        (promo_amount, "PROMOCODE", 1 + 4 + 8),
        (executed, "LABOR", 1 + 8),
        (legacy_executed, "LABOR", 1 + 4),
    ],
)
def test_each_metric_applies_its_own_line_status_filter(
    spark, tables, job, product, total
):
    statuses = {1: "ACTIVE", 2: "REMOVED", 4: "CANCELLED", 8: "Removed", 16: None}
    data_dir = tables(
        orders=[order("a", confirmation_number="ord_a")],
        products=PRODUCT_CATALOG,
        lines=[
            line(str(n), "a", product_code=product, order_product_status=status)
            | {"unitprice": n, "workers": n}
            for n, status in statuses.items()
        ],
    )
    assert collect_sorted_rows(job(spark, data_dir))[0][1] == total


def test_minutes_worked_counts_minute_boundaries_even_in_dst_gap(
    spark_at_scale, tables
):
    shifts = [
        ("02-01 12:00:59", "02-01 12:01:00"),
        ("02-01 12:00:00", "02-01 12:00:59"),
        ("02-01 12:01:00", "02-01 12:00:59"),
        ("03-10 02:30:00", "03-10 03:30:00"),
    ]
    data_dir = tables(
        orders=[order("a")],
        lines=[line("1", "a")],
        slots=[
            slot(f"s{n}", "1", clock_in_ts=at(start), clock_out_ts=at(end))
            for n, (start, end) in enumerate(shifts)
        ],
    )
    minutes = collect_sorted_rows(
        job_slot_times(spark_at_scale, data_dir), "rn", "minutes_worked"
    )
    assert minutes == [(1, 1), (2, 0), (3, -1), (4, 60)]


def test_cancelled_lead_slot_yields_no_actual_times_but_counts_toward_minutes(
    spark, tables
):
    data_dir = tables(
        orders=[order("a")],
        lines=[line("1", "a", product_code="TRANSIT")],
        slots=[
            slot("s1", "1", minimum_qualification_level=4),
            slot(
                "s2", "1", minimum_qualification_level=None, job_slot_status="Cancelled"
            ),
            slot("s3", "1", job_slot_status="Draft"),
        ],
    )
    assert collect_sorted_rows(order_actual_times(spark, data_dir)) == []
    assert collect_sorted_rows(actual_pros(spark, data_dir)) == [
        ("MV-a", 2, 2, 0, 360, 360)
    ]


def test_slot_minutes_join_on_uuid_and_payouts_join_on_sfid(spark, tables):
    data_dir = tables(
        orders=[order("a"), order("b")],
        lines=[line("1", "a"), line("2", "b")],
        slots=[slot("s", "1", order_product_uuid="uuid-2")],
        transactions=[
            transaction("t", 50, job_slot_sfid="s", description="Tip payout")
        ],
    )
    assert collect_sorted_rows(actual_pros(spark, data_dir)) == [
        ("MV-b", 1, 0, 1, 180, None)
    ]
    assert collect_sorted_rows(pro_transactions(spark, data_dir)) == [("MV-a", 50.0)]


def test_customer_totals_exclude_tips_and_refunds_with_null_amount(spark, tables):
    entries = [("Deposit", 40), ("Balance", 60), ("Refund", -5), ("Refund", None)]
    excluded_entries = [
        ("Crew TIP", 1000),
        ("Multiple stop surcharge", 1000),
        (None, 1000),
    ]
    data_dir = tables(
        orders=[order("a")],
        transactions=[
            transaction(f"t{n}", amount, order_uuid="code-a", description=description)
            for n, (description, amount) in enumerate(entries + excluded_entries)
        ],
    )
    totals = collect_sorted_rows(customer_transactions(spark, data_dir))
    assert totals == [("MV-a", 95.0, 40.0, -5.0, 1, 100.0, at("02-02"))]


def test_claim_settlement_join_fans_out_unless_corrected(spark, tables):
    data_dir = tables(
        cases=[
            make_claim("1", "a"),
            make_claim("2", "a"),
            make_claim("3", "b"),
            make_claim("4", "c", is_deleted=None),
        ],
        lines=[
            line(str(n), "a", product_code="SETTLEMENT", unitprice=-10)
            for n in range(3)
        ],
    )
    assert collect_sorted_rows(damage_info(spark, data_dir)) == [
        ("a", 6, 60.0),
        ("b", 1, None),
    ]
    assert collect_sorted_rows(damage_info_corrected(spark, data_dir)) == [
        ("a", 2, 30.0),
        ("b", 1, None),
    ]


def test_mean_rating_is_unrounded_and_review_count_includes_unrated(spark, tables):
    ratings = {"1": 4, "2": 5, "3": None}
    reviews = [
        {"review_sfid": sfid, "order_code": "MV-a", "rating": rating}
        for sfid, rating in ratings.items()
    ]
    assert collect_sorted_rows(order_reviews(spark, tables(reviews=reviews))) == [
        ("MV-a", 4.5, 3)
    ]


def test_dropped_orders_reports_each_exclusion_reason(spark, tables):
    data_dir = tables(
        orders=[order("a", confirmation_number=None), *map(order, "bcde")],
        products=PRODUCT_CATALOG,
        lines=[
            line("1", "a"),
            line("2", "c", **QUOTE_FIELDS),
            line("3", "d", start_ts=None),
            line("4", "e"),
        ],
    )
    assert collect_sorted_rows(
        dropped_orders(spark, data_dir), "order_sfid", "reason"
    ) == [
        ("a", "no_confirmation_number"),
        ("b", "no_lines"),
        ("c", "no_booked_line"),
        ("d", "no_timed_line"),
    ]


def test_package_duration_is_max_over_active_quoted_lines(spark, tables):
    data_dir = tables(
        orders=[order("a"), order("b", order_status="Completed")],
        lines=[
            line(
                "1", "a", **QUOTE_FIELDS, billable_duration=-1, product_code="UNLISTED"
            ),
            line(
                "2",
                "a",
                **QUOTE_FIELDS,
                billable_duration=8,
                order_product_status="CANCELLED",
            ),
            line("3", "a", billable_duration=9),
            line("4", "b", **QUOTE_FIELDS, billable_duration=2),
        ],
    )
    assert collect_sorted_rows(billable_package_duration(spark, data_dir)) == [
        ("MV-a", -1)
    ]


def test_legacy_lines_include_cancelled_lines_and_other_tip_products(spark, tables):
    data_dir = tables(
        products=PRODUCT_CATALOG,
        orders=[order("a", confirmation_number="FJoRD-1"), order("b")],
        lines=[
            line("cancelled", "a", order_product_status="CANCELLED"),
            line("lunch", "a", product_code="LUNCH"),
            line("removed", "a", order_product_status="Removed_by_support"),
            line("quoted", "a", **QUOTE_FIELDS),
            *(
                line(code, "a", product_code=code)
                for code in ("TIP", "LEGACY_FEE", "PROMOCODE")
            ),
            line("modern", "b"),
        ],
    )
    legacy_lines = collect_sorted_rows(
        non_packages_legacy(spark, data_dir), "order_product_uuid"
    )
    assert legacy_lines == [("uuid-cancelled",), ("uuid-lunch",)]


def test_version_times_exclude_tips_and_lines_with_null_start(spark, tables):
    data_dir = tables(
        products=PRODUCT_CATALOG,
        orders=[order("a")],
        lines=[
            line("1", "a", **QUOTE_FIELDS),
            line("2", "a", start_ts=None, end_ts=at("09-09")),
            line("3", "a", product_code="TIP", start_ts=at("01-01")),
            line("4", "a", created_ts=None, end_ts=None),
        ],
    )
    assert collect_sorted_rows(order_times_info(spark, data_dir)) == [
        ("MV-a", None, at("02-01 09:00"), None, 2, 1),
        ("MV-a", at("01-01"), at("02-01 09:00"), at("02-01 12:00"), 1, 2),
    ]


def test_appeasements_are_counted_regardless_of_status_price_or_order(spark, tables):
    appeasement_fields = {
        "product_code": "APPEASEMENT",
        "order_product_status": "REMOVED",
    }
    lines = [line("1", "a", **appeasement_fields, unitprice=-5)] * 2
    lines.append(line("2", None, **appeasement_fields, unitprice=None))
    assert collect_sorted_rows(appeasement_info(spark, tables(lines=lines))) == [
        (None, 1, None),
        ("a", 2, 10),
    ]


def test_packages_exclude_exact_removed_status_and_first_uses_min_id(spark, tables):
    data_dir = tables(
        products=PRODUCT_CATALOG,
        orders=[order("a")],
        lines=[
            line("0", "a", product_code="SMALL", order_product_status="REMOVED"),
            line("1", "a", product_code="SMALL", created_ts=None),
            line("2", "a", product_code="LARGE", order_product_status="CANCELLED"),
            *[line("3", "a", product_code="SMALL", order_product_status="Removed")] * 2,
        ],
    )
    assert collect_sorted_rows(package(spark, data_dir), "name") == [
        ("Large",),
        *[("Small",)] * 3,
    ]
    assert collect_sorted_rows(package_first(spark, data_dir)) == [
        ("MV-a", "LARGE", "Large", 3)
    ]


def test_order_lines_require_matching_order_but_not_product(spark, tables):
    duration_fields = {"pricing_strategy_code": None, "estimated_duration": 2.5}
    data_dir = tables(
        products=PRODUCT_CATALOG,
        orders=[
            order("a", confirmation_number=None),
            order("Ord", affiliated_partner_sfid="p"),
        ],
        lines=[
            line("1", "a", **duration_fields, product_code="UNLISTED"),
            line("2", "Ord", **duration_fields),
            line("3", "gone"),
        ],
    )
    columns = ("order_product_sfid", "family", "booked_amount", "is_legacy")
    assert collect_sorted_rows(order_lines(spark, data_dir), *columns) == [
        ("1", None, 250, False),
        ("2", "Labor", 100, True),
    ]
