"""Test each report against hand-computed results on small inputs, focusing on boundary cases."""

from datetime import date

from movemart.plans.reports import crews, customers, finance, markets
from tests.compare import collect_sorted_rows
from tests.tables import PRODUCT_CATALOG, at, make_claim, line, order, slot, transaction

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_rollup_distinguishes_null_market_from_grand_total(spark, tables):
    data_dir = tables(
        products=PRODUCT_CATALOG,
        orders=[order("a"), order("b"), order("c")],
        lines=[
            line("1", "a", start_market_code="N", product_code="SMALL", unitprice=1),
            line("2", "a", product_code="LARGE", unitprice=2),
            line("3", "b", start_market_code="N", start_ts=at("03-01"), unitprice=10),
            line("4", "c"),
        ],
    )
    columns = "rollup_level start_market_code move_month orders executed_revenue payment_amount"
    assert collect_sorted_rows(
        finance.market_revenue_rollup(spark, data_dir), *columns.split()
    ) == [
        ("market", None, None, 1, 100, 0),
        ("market", "N", None, 2, 13, 0),
        ("market_month", None, FEBRUARY, 1, 100, 0),
        ("market_month", "N", FEBRUARY, 1, 3, 0),
        ("market_month", "N", MARCH, 1, 10, 0),
        ("total", None, None, 3, 113, 0),
    ]


def test_margin_subtracts_active_credits_and_pay_and_has_null_rate_for_zero_revenue(
    spark, tables
):
    promo = {"product_code": "PROMOCODE", "unitprice": -10}
    data_dir = tables(
        products=PRODUCT_CATALOG,
        orders=[order("a"), order("b")],
        lines=[
            line("1", "a"),
            line("2", "a", **promo),
            line("3", "a", **promo, order_product_status="REMOVED"),
            line("4", "b", unitprice=0),
        ],
        slots=[slot("s", "1")],
        transactions=[transaction("t", 40, job_slot_sfid="s")],
    )
    assert collect_sorted_rows(finance.order_margin(spark, data_dir)) == [
        ("MV-a", 100, 10, 40, 50, 0.5),
        ("MV-b", 0, 0, 0, 0, None),
    ]


def test_reconciliation_flags_one_cent_underpayment_and_overpayment(spark, tables):
    payments = {"a": 99.99, "b": 100, "c": 100.01, "e": 5}
    data_dir = tables(
        products=PRODUCT_CATALOG,
        orders=[order(sfid) for sfid in "abcde"],
        lines=[line(sfid, sfid) for sfid in "abcd"],
        transactions=[
            *(
                transaction(sfid, payments[sfid], order_uuid=f"code-{sfid}")
                for sfid in payments
            ),
            transaction("back", -30, order_uuid="code-b", description="Refund"),
        ],
    )
    assert collect_sorted_rows(finance.payment_reconciliation(spark, data_dir)) == [
        ("MV-a", 100, 99.99, -0.01, "underpaid"),
        ("MV-b", 100, 100, 0, "settled"),
        ("MV-c", 100, 100.01, 0.01, "overpaid"),
        ("MV-d", 100, None, -100, "no_payment"),
        ("MV-e", None, 5, 5, "no_revenue"),
    ]


def test_revision_is_compared_with_previous_non_null_value(spark, tables):
    data_dir = tables(
        products=PRODUCT_CATALOG,
        orders=[order("a")],
        lines=[
            line("1", "a", start_ts=at("02-01 09:00:59")),
            line("2", "a", created_ts=at("01-02"), unitprice=None, start_ts=None),
            line(
                "3",
                "a",
                created_ts=at("01-03"),
                unitprice=70,
                start_ts=at("02-01 09:01"),
            ),
            line("4", "a", created_ts=None),
        ],
    )
    columns = ("revision", "booked_revenue", "revenue_change", "start_shift_minutes")
    assert collect_sorted_rows(
        finance.booking_revisions(spark, data_dir), *columns
    ) == [
        (1, 100, None, None),
        (2, None, None, None),
        (3, 70, -30, 1),
    ]


def test_ledger_breaks_ties_by_id_and_tracks_negative_peak_balance(spark, tables):
    amounts = [("B", -5), ("a", None), ("b", 20), ("b", 20), ("c", -3)]
    rows = [transaction(sfid, amount, order_uuid="x") for sfid, amount in amounts]
    data_dir = tables(
        transactions=[*rows, transaction("open", 9, order_uuid="x", processed_ts=None)]
    )
    columns = ("entry_number", "transaction_sfid", "balance", "peak_balance")
    assert collect_sorted_rows(finance.order_ledger(spark, data_dir), *columns) == [
        (1, "B", -5, -5),
        (2, "a", -5, -5),
        (3, "b", 15, 15),
        (4, "c", 12, 15),
    ]


def test_payment_matches_revision_with_same_timestamp(spark, tables):
    payment_times = {"1": "01-01", "2": "01-04 23:59:59", "3": "01-05"}
    data_dir = tables(
        products=PRODUCT_CATALOG,
        orders=[order("a")],
        lines=[
            line("1", "a", created_ts=at("01-02")),
            line("2", "a", created_ts=at("01-05"), unitprice=7),
        ],
        transactions=[
            transaction(
                sfid, 1, order_uuid="code-a", processed_ts=at(payment_times[sfid])
            )
            for sfid in payment_times
        ],
    )
    booked_values = finance.booked_value_at_payment(spark, data_dir)
    assert collect_sorted_rows(
        booked_values, "transaction_sfid", "revision_ts", "booked_revenue"
    ) == [
        ("1", None, None),
        ("2", at("01-02"), 100),
        ("3", at("01-05"), 7),
    ]


def test_partners_with_equal_payments_share_rank_and_next_rank_is_skipped(
    spark, tables
):
    data_dir = tables(
        orders=[
            *(order(sfid, affiliated_partner_sfid=sfid.upper()) for sfid in "abc"),
            order("d", affiliated_partner_sfid="C", order_status="CANCELLED"),
        ],
        accounts=[{"account_sfid": "A", "name": name} for name in ("Zed", "abe", None)],
        transactions=[
            transaction(sfid, 50, order_uuid=f"code-{sfid}") for sfid in "aab"
        ],
    )
    assert collect_sorted_rows(customers.partner_scorecard(spark, data_dir)) == [
        ("A", JANUARY, "Zed", 1, 0, 50, 1, 0.25),
        ("B", JANUARY, None, 1, 0, 50, 1, 0.25),
        ("C", JANUARY, None, 2, 1, 0, 3, 0.5),
    ]


def test_top_accounts_breaks_ties_by_lowest_account_id(spark, tables):
    sfids = "abcdefghijk"
    data_dir = tables(
        products=PRODUCT_CATALOG,
        orders=[
            *(order(sfid, account_sfid=sfid) for sfid in sfids),
            order("z", account_sfid="k"),
        ],
        lines=[line(sfid, sfid, start_market_code="N") for sfid in f"{sfids}z"],
    )
    assert collect_sorted_rows(customers.top_accounts_by_market(spark, data_dir)) == [
        ("N", 1, "k", 2, 200),
        *(("N", rank, sfid, 1, 100) for rank, sfid in enumerate("abcdefghi", 2)),
    ]


def test_cohorts_group_completed_orders_by_calendar_month(spark, tables):
    bookings = [("x", "01-31 23:59"), ("x", "02-01"), ("x", "02-02"), ("y", "01-01")]
    orders = [
        order(time, account_sfid=account, created_ts=at(time))
        for account, time in bookings
    ]
    data_dir = tables(
        orders=[*orders, order("off", account_sfid="z", order_status="CANCELLED")]
    )
    assert collect_sorted_rows(customers.account_cohort_retention(spark, data_dir)) == [
        (JANUARY, 0, 2, 2, 2, 1),
        (JANUARY, 1, 2, 1, 2, 0.5),
    ]


def test_cube_distinguishes_unknown_values_from_subtotals(spark, tables):
    data_dir = tables(
        orders=[order("a"), order("b", order_status="CANCELLED", long_distance=True)]
        * 2
    )
    cube = collect_sorted_rows(customers.cancellation_cube(spark, data_dir))
    assert len(cube) == 8 + 8 * 2
    assert ("all", "all", "all", "all", 2, 1, 0.5) in cube
    assert ("all", "all", "unknown", "all", 1, 0, 0) in cube
    assert ("2024-01", "direct", "true", "unknown", 1, 1, 1) in cube


def test_claim_flags_all_reviews_with_same_confirmation_number(spark, tables):
    ratings = [
        ("MV-a", 1),
        ("MV-a", 4),
        ("MV-a", 0),
        ("MV-c", 5),
        ("MV-c", 10),
        ("MV-x", 3),
    ]
    data_dir = tables(
        orders=[order("a"), order("b", confirmation_number="MV-a"), order("c")],
        cases=[make_claim("1", "b"), make_claim("2", "c", is_deleted=None)],
        lines=[line("1", "c", product_code="APPEASEMENT")],
        reviews=[
            {"review_sfid": str(rating), "order_code": number, "rating": rating}
            for number, rating in ratings
        ],
    )
    assert collect_sorted_rows(
        customers.review_scores_by_incident(spark, data_dir)
    ) == [
        (JANUARY, False, True, 1, 0, 0, 0, 0, 1, 5),
        (JANUARY, True, False, 2, 1, 0, 0, 1, 0, 2.5),
    ]


def test_start_delay_under_sixteen_minutes_is_not_late(spark, tables):
    clock_in_times = ["08:55", "09:02", "09:15:59", "09:16"]
    data_dir = tables(
        lines=[line(time, "a") for time in clock_in_times],
        slots=[
            *(
                slot(time, time, clock_in_ts=at(f"02-01 {time}"))
                for time in clock_in_times
            ),
            slot("off", "09:16", job_slot_status="Cancelled"),
        ],
    )
    assert collect_sorted_rows(crews.start_delay_by_market(spark, data_dir)) == [
        (None, FEBRUARY, 4, 1, 7, 2, 16)
    ]


def test_slot_under_one_minute_counts_as_staffing_gap(spark, tables):
    data_dir = tables(
        orders=[order("a")],
        lines=[
            line("1", "a", workers=2, estimated_duration=1.5),
            line("2", "a", workers=1),
        ],
        slots=[
            slot("s", "1"),
            slot("t", "1", clock_out_ts=at("02-01 09:00:59")),
            slot("u", "2"),
        ],
    )
    assert collect_sorted_rows(crews.staffing_gaps(spark, data_dir)) == [
        ("1", "MV-a", 2, 1, 180, 180)
    ]


def test_adjacent_shifts_do_not_overlap(spark, tables):
    shifts = {
        "a": ("09:00", "12:00"),
        "b": ("12:00", "13:00"),
        "c": ("09:00", "09:00:00.5"),
    }
    slots = [
        slot(
            sfid,
            "1",
            worker_sfid="w",
            clock_in_ts=at(f"02-01 {start}"),
            clock_out_ts=at(f"02-01 {end}"),
        )
        for sfid, (start, end) in shifts.items()
    ]
    assert collect_sorted_rows(
        crews.worker_overlaps(spark, tables(slots=slots * 2))
    ) == [("w", "a", "c", 0.5)]


def test_sunday_overnight_shift_is_assigned_to_clock_in_week(spark, tables):
    overnight = {"clock_in_ts": at("02-04 23:30"), "clock_out_ts": at("02-05 00:30")}
    data_dir = tables(
        slots=[
            slot("s", "1", worker_sfid="w"),
            slot("t", "1", worker_sfid="w", **overnight),
        ],
        transactions=[transaction(sfid, 40, job_slot_sfid="s") for sfid in "xxy"],
    )
    expected = [("w", date(2024, 1, 29), 2, 240, 80, 1, 20)]
    assert collect_sorted_rows(crews.worker_weekly_pay(spark, data_dir)) == expected


def test_peak_crew_splits_lines_at_midnight_with_exclusive_end(spark, tables):
    crew_demand = [(2, "02-01 22:00", "02-02 01:30"), (3, "02-01 20:00", "02-01 22:00")]
    crew_demand += [(1, "02-02 23:00", "02-03 00:00")]
    lines = [
        line(
            start,
            "a",
            start_market_code="N",
            workers=workers,
            start_ts=at(start),
            end_ts=at(end),
        )
        for workers, start, end in crew_demand
    ]
    assert collect_sorted_rows(
        markets.peak_crew_by_market_day(spark, tables(lines=lines))
    ) == [
        ("N", date(2024, 2, 1), 3, at("02-01 20:00"), 10),
        ("N", date(2024, 2, 2), 2, at("02-02 00:00"), 4),
    ]


def test_lane_imbalance_is_computed_against_reverse_lane(spark, tables):
    trips = [
        ("A", "B", 1),
        ("A", "B", 2),
        ("A", "B", None),
        ("B", "A", None),
        ("A", "A", 9),
    ]
    lines = [
        line(
            str(n),
            "a",
            product_code="TRANSIT",
            start_market_code=origin,
            end_market_code=destination,
        )
        | {"billable_duration": hours}
        for n, (origin, destination, hours) in enumerate(trips)
    ]
    data_dir = tables(lines=lines * 2, markets=[{"market_code": "A", "name": "Alpha"}])
    assert collect_sorted_rows(markets.market_lanes(spark, data_dir)) == [
        ("A", "B", "Alpha", None, 3, 1, 0.5, 1.5),
        ("B", "A", None, "Alpha", 1, 3, -0.5, None),
    ]


def test_rolling_seven_day_total_excludes_booking_on_eighth_day(spark, tables):
    data_dir = tables(
        orders=[order("a"), order("b", created_ts=at("01-08"))],
        lines=[line(sfid, sfid, start_market_code="N") for sfid in "ab"],
    )
    assert collect_sorted_rows(markets.daily_bookings_trend(spark, data_dir)) == [
        ("N", JANUARY, 1, 1, 1),
        *(("N", date(2024, 1, day), 0, 1, 1) for day in range(2, 8)),
        ("N", date(2024, 1, 8), 1, 1, 2),
    ]
