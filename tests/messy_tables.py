"""Random raw tables with nulls, ties, duplicates, orphaned foreign keys and skewed keys.

All data is synthetic, including the edge-case strings. The only invariants are that record IDs
are never null and that rows sharing an ID are exact duplicates.
"""

import random
from datetime import datetime, timedelta

from tests.tables import PRODUCT_CATALOG

# Month, quarter and year ends, a leap day, and both DST transitions in New York.
DAYS = [
    datetime(2023, 12, 31),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10),
    datetime(2024, 3, 10),
    datetime(2024, 3, 17),
    datetime(2024, 6, 30),
    datetime(2024, 7, 1),
    datetime(2024, 11, 3),
]
MINUTES = [0, 90, 120, 130, 150, 180, 210, 360, 1439]
MICROSECONDS = [0, 0, 0, 0, 1, 59_999_999]
MARKETS = ["AAA", "BBB", "CCC", "aaa", "ÉÉÉ"]
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "NULL",
        r"\N",
        "\\",
        "\\\\n",
        '"',
        '""',
        'say "no", twice',
        "#first",
        "a\tb ",
    ),
    *("one\ntwo\r\nthree\r", "nul\0byte", "﻿mark", " ", "x" * 9000),
    "déménagement 引越し 🚚",
]


class _RandomDataGenerator(random.Random):
    def maybe(self, *values):
        """Return a random choice from ``values``, or None with 8% probability."""
        return None if self.random() < 0.08 else self.choice(values)

    def reference(self, prefix: str, count: int):
        """Return a nullable foreign key skewed toward ID 0. ID ``count`` has no parent row."""
        return self.maybe(
            f"{prefix}{0 if self.random() < 0.33 else self.randrange(count + 1)}"
        )

    def instant(self):
        minutes = self.choice(MINUTES)
        microseconds = self.choice(MICROSECONDS)
        since_midnight = timedelta(minutes=minutes, microseconds=microseconds)
        return self.maybe(self.choice(DAYS) + since_midnight)

    def span(self, start_column: str, end_column: str) -> dict:
        start = self.instant()
        seconds = self.choice([-600, 0, 1, 1800, 3600, 3600, 7200, 86_400, 200_000])
        end = self.maybe((start or DAYS[0]) + timedelta(seconds=seconds))
        return {start_column: start, end_column: end}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10 + 1)
        self.shuffle(rows)
        return rows


def generate_messy_tables(
    seed: int, n_orders: int = 60, n_lines: int = 600, n_slots: int = 300
) -> dict:
    rng = _RandomDataGenerator(seed)
    product_codes = [product["product_code"] for product in PRODUCT_CATALOG]
    tables = {
        "orders": [_order(rng, f"o{n}", n_orders) for n in range(n_orders)],
        "lines": [
            _generate_line(rng, n, n_orders, product_codes) for n in range(n_lines)
        ],
        "slots": [_generate_slot(rng, n, n_lines) for n in range(n_slots)],
        "transactions": [
            _generate_transaction(rng, n, n_orders, n_slots) for n in range(n_lines)
        ],
        "changes": [_generate_change(rng, n, n_orders) for n in range(2 * n_orders)],
        "line_locations": [
            {
                "order_product_sfid": rng.reference("l", n_lines),
                "location_sfid": rng.reference("p", 9),
            }
            for _ in range(n_slots)
        ],
        "locations": [
            {"location_sfid": f"p{n}", "name": rng.maybe("Depot")} for n in range(9)
        ],
        "products": [
            *PRODUCT_CATALOG,
            {"product_code": "LABOR", "name": "A second listing", "family": "Fee"},
            {"product_code": "SMALL", "name": None, "family": "Package"},
            {"product_code": "LUNCH", "name": "Lunch", "family": None},
            {"product_code": None, "name": "No code", "family": "Package"},
        ],
        "cases": [
            {
                "case_sfid": f"c{n}",
                "order_sfid": rng.reference("o", n_orders),
                "claim_type": rng.maybe(
                    "Damage", "Damage", "Damage", "damage", "Billing"
                ),
                "is_deleted": rng.maybe(False, False, True),
            }
            for n in range(n_orders)
        ],
        "markets": [
            {"market_code": rng.maybe(*MARKETS), "name": rng.maybe("North", "south")}
            for _ in range(5)
        ],
        "accounts": [
            {"account_sfid": f"a{rng.randrange(8)}", "name": rng.maybe("Zoë", "abe")}
            for _ in range(9)
        ],
    }
    confirmation_numbers = [row["confirmation_number"] for row in tables["orders"]]
    tables["reviews"] = [
        {
            "review_sfid": f"r{n}",
            "order_code": rng.maybe(*confirmation_numbers),
            "rating": rng.maybe(*range(7)),
        }
        for n in range(2 * n_orders)
    ]
    return {name: rng.with_copies(rows) for name, rows in tables.items()}


def _order(rng: _RandomDataGenerator, sfid: str | None, n_orders: int) -> dict:
    prefix = rng.choice(["MV-", "MV-", "ord_", "ORD-", "FJORD-", " MV-"])
    confirmation_number = (
        f"{prefix}{rng.randrange(n_orders // 3)}" if rng.random() < 0.95 else "ord"
    )
    return {
        "order_sfid": sfid,
        "order_code": rng.maybe(*[f"code-{sfid}"] * 6, f"code-o{rng.randrange(5)}"),
        "confirmation_number": rng.maybe(confirmation_number),
        "order_status": rng.maybe(
            *["COMPLETED"] * 5, "CANCELLED", "CANCELLED", "Completed"
        ),
        "affiliated_partner_sfid": rng.choice([None, None, rng.reference("a", 8)]),
        "affiliated_partner_code": rng.maybe("AF-1", "AF-2"),
        "account_sfid": rng.reference("a", n_orders // 2),
        "account_uuid": rng.maybe(f"a{rng.randrange(n_orders // 2)}"),
        "is_guaranteed": rng.maybe(True, False),
        "long_distance": rng.maybe(True, False),
        "cancellation_reason": rng.maybe(*EDGE_CASE_STRINGS),
        "cancellation_type": rng.maybe(*EDGE_CASE_STRINGS),
        "created_ts": rng.instant(),
        "system_updated_ts": rng.maybe(*DAYS),
    }


def _generate_line(
    rng: _RandomDataGenerator, n: int, n_orders: int, product_codes: list[str]
) -> dict:
    removed_statuses = [
        "REMOVED",
        "CANCELLED",
        "Removed",
        "removed_by_support",
        "REMOVED ",
    ]
    statuses = ["ACTIVE"] * 8 + removed_statuses
    order_sfid = rng.reference("o", n_orders)
    has_quotes = sum(map(ord, order_sfid or "")) % 2
    return {
        "order_product_sfid": f"l{n}",
        "order_product_uuid": rng.maybe(*[f"u{n}"] * 9, f"u{n // 2}"),
        "order_sfid": order_sfid,
        "product_code": rng.maybe(
            *product_codes, "LABOR", "LABOR", "TRANSIT", "TRANSIT", "transit", ""
        ),
        "unitprice": rng.maybe(
            *["10.01", "10.01", "12.33", "15.00"] * 3, "0", "-7.77", "9999.99"
        ),
        "pricing_strategy_code": rng.maybe(
            "FIXED", "FIXED", "HOURLY", "HOURLY", "fixed"
        ),
        "estimated_duration": rng.maybe("1.25", "2.00", "3.33"),
        "billable_duration": rng.maybe("-1.00", "0", "1.75", "2.01"),
        "order_product_status": rng.maybe(*statuses),
        "package_quote_uuid": rng.choice([None, None, "quote"]) if has_quotes else None,
        "workers": rng.maybe(-1, 0, 1, 2, 2, 3),
        "start_market_code": rng.maybe(*MARKETS, "AAA", "AAA"),
        "end_market_code": rng.maybe(*MARKETS, "ZZZ"),
        "created_ts": rng.choice([rng.instant(), rng.maybe(*DAYS[:3])]),
    } | rng.span("start_ts", "end_ts")


def _generate_slot(rng: _RandomDataGenerator, n: int, n_lines: int) -> dict:
    line_id = rng.reference("", n_lines // 3) or "none"
    return {
        "job_slot_sfid": f"s{n}",
        "order_product_sfid": rng.maybe(*[f"l{line_id}"] * 9, "l1"),
        "order_product_uuid": rng.maybe(f"u{line_id}"),
        "worker_sfid": rng.reference("w", 20),
        "minimum_qualification_level": rng.maybe(1, 2, 3),
        "job_slot_status": rng.maybe(
            *["Assigned"] * 4, "Unassigned", "Cancelled", "assigned"
        ),
    } | rng.span("clock_in_ts", "clock_out_ts")


def _generate_transaction(
    rng: _RandomDataGenerator, n: int, n_orders: int, n_slots: int
) -> dict:
    descriptions = [
        "Deposit",
        "Deposit",
        "Refund",
        "Balance",
        "Crew TIP",
        "Multiple",
        "TİP",
        "",
    ]
    return {
        "transaction_sfid": f"t{n}",
        "order_uuid": rng.choice([None, *[rng.reference("code-o", n_orders)] * 3]),
        "job_slot_sfid": rng.choice([None, rng.reference("s", n_slots)]),
        "description": rng.maybe(*descriptions),
        "amount": rng.maybe("10.01", "10.01", "10.01", "0", "-25.50"),
        "processed_ts": rng.instant(),
    }


def _generate_change(rng: _RandomDataGenerator, n: int, n_orders: int) -> dict:
    return _order(rng, rng.reference("o", n_orders), n_orders) | {
        "change_id": n - 5,
        "change_op": rng.maybe(
            "INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "update"
        ),
        "received_ts": rng.instant() or DAYS[0],
        "system_updated_ts": rng.choice([rng.instant(), rng.maybe(*DAYS)]),
    }
