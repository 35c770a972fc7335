"""Business rules expressed as Spark SQL predicates on the raw columns.

The statuses, product codes, families and descriptions are those written by the booking systems.
String comparisons are exact unless a pattern specifies otherwise, and nulls never match them.
"""

from itertools import product

from movemart.functions.clock import minutes_between

# Orders
COMPLETED = "order_status = 'COMPLETED'"
CANCELLED = "order_status = 'CANCELLED'"
PARTNER_ORDER = "affiliated_partner_sfid IS NOT NULL"

# Legacy booking system orders are matched loosely for executed revenue, and strictly when excluding
# their booked revenue from the mart. Unlike a regex, substring filters support predicate pushdown.
_ORD_CASE_VARIANTS = ["".join(letters) for letters in product("oO", "rR", "dD")]
LEGACY_NUMBER = "({})".format(
    " OR ".join(
        f"contains(confirmation_number, '{variant}')" for variant in _ORD_CASE_VARIANTS
    )
)
BOOKED_REVENUE_WITHHELD = (
    "(startswith(confirmation_number, 'ord') AND length(confirmation_number) > 3)"
)

# Line statuses. The three predicates differ intentionally: each metric is defined by one of them.
ACTIVE_LINE = "order_product_status NOT IN ('REMOVED', 'CANCELLED')"
NOT_REMOVED = "order_product_status != 'REMOVED'"
NOT_REMOVED_CASE_INSENSITIVE = "order_product_status NOT RLIKE '(?i)removed'"

# Pricing. A quoted line is included in the price of its package.
FIXED_PRICE = "pricing_strategy_code = 'FIXED'"
HOURLY_PRICE = "pricing_strategy_code = 'HOURLY'"
QUOTED = "package_quote_uuid IS NOT NULL"
UNQUOTED = "package_quote_uuid IS NULL"

# Product codes
TRUCK = "product_code = 'TRANSIT'"
PROMOTION = "product_code = 'PROMOCODE'"
SETTLEMENT = "product_code = 'SETTLEMENT'"
APPEASEMENT = "product_code = 'APPEASEMENT'"
NEITHER_TIP_NOR_LEGACY_FEE = "product_code NOT IN ('TIP', 'LEGACY_FEE')"

# Product families
SELLABLE = "family NOT IN ('Reduction', 'Tip')"
NOT_A_REDUCTION = "family != 'Reduction'"
PACKAGE = "family = 'Package'"

# Line types
BOOKED_LINE = f"({SELLABLE} AND {UNQUOTED})"
TIMED_LINE = f"({SELLABLE} AND start_ts IS NOT NULL)"
CREDIT_LINE = f"(({PROMOTION} OR {SETTLEMENT} OR {APPEASEMENT}) AND {NOT_REMOVED})"
CREW_LINE = f"(workers > 0 AND {ACTIVE_LINE})"
TRIP = f"({TRUCK} AND {ACTIVE_LINE} AND start_market_code != end_market_code)"

# Partner orders have a flat price per line, regardless of pricing strategy.
BOOKED_AMOUNT = (
    f"if({FIXED_PRICE} OR {PARTNER_ORDER}, unitprice, unitprice * estimated_duration)"
)

# Job slots
CREW_SLOT = "job_slot_status IN ('Assigned', 'Unassigned', 'Cancelled')"
ASSIGNED_SLOT = "job_slot_status = 'Assigned'"
CANCELLED_SLOT = "job_slot_status = 'Cancelled'"
SHIFT_MINUTES = minutes_between("clock_in_ts", "clock_out_ts")

# Transactions. The tip pattern is a plain substring, so it also matches words like "Multiple".
PROCESSED = "processed_ts IS NOT NULL"
NOT_A_TIP = "description NOT RLIKE '(?i)tip'"
DEPOSIT = "description = 'Deposit'"
REFUND = "description = 'Refund'"
CUSTOMER_PAYMENT = f"({PROCESSED} AND {NOT_A_TIP})"

# Support cases
DAMAGE_CLAIM = "(claim_type = 'Damage' AND NOT is_deleted)"

CURRENCY = "USD"
