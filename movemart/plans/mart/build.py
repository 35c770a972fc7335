"""Build the order mart, a wide denormalized table of order facts and dimensions."""

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame

from movemart.functions import rules
from movemart.functions.columns import cast_decimals_to_double, named_columns
from movemart.operators.joins import salted_join
from movemart.operators.ranking import first_per_group
from movemart.operators.repeat import repeat_rows
from movemart.operators.rollup import ChildAggregation, Measure
from movemart.operators.skew import fits_broadcast
from movemart.plans.facts.booking import (
    BOOKED_REVENUES,
    BOOKED_TIMES,
    VERSIONED_LINE,
    VERSION_TOTALS,
)
from movemart.plans.facts.credits import (
    APPEASEMENT_AGGREGATES,
    PROMOTION_MEASURES,
    damage_columns,
    aggregate_incidents,
)
from movemart.plans.facts.crew import (
    ACTUAL_PRO_MEASURES,
    ACTUAL_TIME_MEASURES,
    BOOKED_PRO_MEASURES,
    get_lines_with_crews,
)
from movemart.plans.facts.executed import build_revenue_aggregation, with_revenues
from movemart.plans.facts.lines import (
    HAS_CONFIRMATION_NUMBER,
    LINE_ID,
    CONFIRMATION_NUMBER,
    PARTNER_ID,
    matched_lines,
    aggregate_by_confirmation_number,
    get_lines_with_family,
)
from movemart.plans.facts.markets import FIRST_LAST_MARKET_MEASURES, MAX_MARKET_MEASURES
from movemart.plans.facts.packages import PACKAGE_SORT_ORDER, IS_ACTIVE_PACKAGE
from movemart.plans.facts.payments import customer_totals, build_worker_pay_branch
from movemart.plans.facts.reviews import aggregate_reviews
from movemart.sinks.folders import stage
from movemart.sources.bronze import Bronze


@dataclass(frozen=True)
class Corrections:
    """Opt-in fixes to the baseline metrics. All are off by default to match existing reports."""

    # Use the markets of the earliest and latest lines instead of the maximum market codes.
    first_and_last_market: bool = False
    # Include executed revenue for orders that match only the legacy rule.
    legacy_only_revenue: bool = False
    # Keep only the earliest package instead of one row per package line.
    one_package: bool = False
    # Avoid double counting from join fan-out between claims and settlements.
    damages_counted_once: bool = False
    # Keep only the most recently updated order per confirmation number.
    one_order_per_number: bool = False


NO_CORRECTIONS = Corrections()
ALL_CORRECTIONS = Corrections(
    **{correction.name: True for correction in fields(Corrections)}
)

# A confirmation number is included only if its orders have both booked and timed lines.
REQUIRED_LINE_MEASURES = {
    "has_booked_line": Measure("max", "true", rules.BOOKED_LINE),
    "has_timed_line": Measure("max", "true", rules.TIMED_LINE),
}

# Output columns, in order. Downstream consumers depend on the misspelling "ammount".
MART_COLUMNS = (
    "confirmation_number",
    "order_code",
    "order_sfid",
    "start_market_code",
    "start_market_name",
    "end_market_code",
    "end_market_name",
    "is_guaranteed",
    "executed_revenue",
    "currency",
    "order_status",
    "booked_revenue_at_booking",
    "booked_revenue_at_move_start",
    "package_code",
    "package_name",
    "is_longdistance",
    "affiliated_partner_code",
    "affiliated_partner_sfid",
    "affiliated_partner_name",
    "account_sfid",
    "account_uuid",
    "booked_start_time_at_booking",
    "booked_end_time_at_booking",
    "booked_start_time_at_move_start",
    "booked_end_time_at_move_start",
    "actual_start_time_ts",
    "actual_end_time_ts",
    "number_of_pros_booked",
    "number_of_driver_pros_booked",
    "number_of_labor_pros_booked",
    "number_of_pros_actual",
    "number_of_driver_pros_actual",
    "number_of_labor_pros_actual",
    "total_minutes_worked",
    "transit_minutes_worked",
    "payment_amount",
    "payment_currency",
    "deposit_amount",
    "deposit_ts",
    "total_discount_ammount",
    "number_of_discounts",
    "promo_amount",
    "number_of_promos",
    "appeasement_count",
    "appeasement_amount",
    "cancellation_reason",
    "cancellation_type",
    "order_review_score",
    "number_of_order_reviews",
    "pro_payment_total",
    "number_of_damage_claims",
    "damage_amount",
    "created_ts",
    "modified_at_ts",
    "etl_updated_ts",
)

# Expressions for derived or renamed columns. All others pass through from the order or its facts.
COLUMN_EXPRESSIONS = {
    "currency": f"'{rules.CURRENCY}'",
    "is_longdistance": "long_distance",
    "payment_amount": "round(total_amount, 2)",
    "payment_currency": f"'{rules.CURRENCY}'",
    "total_discount_ammount": "refund_amount",
    "number_of_discounts": "number_of_refunds",
    "number_of_damage_claims": "damage_claims",
    "modified_at_ts": "system_updated_ts",
    "etl_updated_ts": "localtimestamp()",
}

# Secondary sort keys, so that a sort can split one confirmation number's rows across tasks.
ROW_ORDER = ("order_sfid", "copy")

# Join keys of the order and order line tables.
ORDER_KEYS = ("order_sfid", "order_uuid", CONFIRMATION_NUMBER, PARTNER_ID)
LINE_KEYS = (
    "order_sfid",
    "order_product_uuid",
    "product_code",
    "start_market_code",
    "end_market_code",
)


def build_mart(bronze: Bronze, corrections: Corrections = NO_CORRECTIONS) -> DataFrame:
    """Build the mart, sorted by confirmation number."""
    return (
        mart_rows(bronze, corrections)
        .orderBy(CONFIRMATION_NUMBER, *ROW_ORDER)
        .drop("copy")
    )


def mart_rows(bronze: Bronze, corrections: Corrections = NO_CORRECTIONS) -> DataFrame:
    """Return unsorted mart rows, with a ``copy`` index for duplicate package lines."""
    mart_with_counts = cast_decimals_to_double(
        build_mart_with_row_counts(bronze, corrections)
    )
    if corrections.one_package:
        return mart_with_counts.withColumnRenamed("copies", "copy")
    return repeat_rows(
        mart_with_counts, "copies", "copy", spread_by=["order_sfid"]
    ).drop("copies")


def build_mart_with_row_counts(
    bronze: Bronze, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Build the mart with exact amounts, collapsing duplicate package lines to a ``copies`` count.

    Each fact is aggregated to one row per confirmation number before it is joined, so the joins
    share one partitioning and are not skewed by orders with many lines.
    """
    bronze = bronze.sampled_once(ORDER_KEYS, LINE_KEYS)
    crew_aggregation = ChildAggregation(
        get_lines_with_crews(bronze), ACTUAL_TIME_MEASURES | ACTUAL_PRO_MEASURES
    )
    facts = (
        build_confirmation_facts(
            bronze,
            crew_aggregation,
            build_worker_pay_branch(bronze),
            corrections=corrections,
        )
        .join(customer_totals(bronze), CONFIRMATION_NUMBER, "left")
        .join(aggregate_reviews(bronze), CONFIRMATION_NUMBER, "left")
    )
    rows = join_facts_and_dimensions(
        bronze, _get_orders_with_credits(bronze, corrections), facts
    )
    columns = [
        f"{COLUMN_EXPRESSIONS.get(name, name)} AS {name}" for name in MART_COLUMNS
    ]
    return rows.selectExpr(*columns, "coalesce(package_rows, 1) AS copies")


def build_confirmation_facts(
    bronze: Bronze,
    *extra_aggregations: ChildAggregation,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Aggregate order line facts to one row per confirmation number in the mart.

    Facts are left-joined on unique keys, so Spark can prune joins whose columns are never read.
    """
    market_measures = (
        FIRST_LAST_MARKET_MEASURES
        if corrections.first_and_last_market
        else MAX_MARKET_MEASURES
    )
    deduped_measures = {
        name: replace(measure, where=f"is_first_listing AND ({measure.where})")
        for name, measure in (
            market_measures | BOOKED_PRO_MEASURES | PROMOTION_MEASURES
        ).items()
    }
    line_aggregation = build_revenue_aggregation(
        get_lines_with_family(bronze), **deduped_measures, **REQUIRED_LINE_MEASURES
    )
    revenue_condition = (
        "is_standard OR is_legacy" if corrections.legacy_only_revenue else "is_standard"
    )
    return (
        with_revenues(
            aggregate_by_confirmation_number(
                bronze, line_aggregation, *extra_aggregations
            )
        )
        .filter(" AND ".join([HAS_CONFIRMATION_NUMBER, *REQUIRED_LINE_MEASURES]))
        .join(
            _aggregate_bookings_and_packages(bronze, corrections.one_package),
            CONFIRMATION_NUMBER,
            "left",
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(BOOKED_REVENUES)})",
            f"if({revenue_condition}, combined_revenue, NULL) AS executed_revenue",
            *(
                f"if({rules.BOOKED_REVENUE_WITHHELD}, NULL, {n}) AS {n}"
                for n in BOOKED_REVENUES
            ),
        )
    )


def join_facts_and_dimensions(
    bronze: Bronze, orders: DataFrame, facts: DataFrame
) -> DataFrame:
    """Join orders to their facts by confirmation number, and to dimensions that can fan out rows.

    Fan-out comes from the partner and market lookups, which may have duplicate keys, and from
    packages, whose duplicate lines are counted in ``package_rows``.
    """
    facts = facts.selectExpr("* EXCEPT (packages)", "inline_outer(packages)")
    for prefix in ("start", "end"):
        join_key = f"{prefix}_market_code"
        market_names = bronze.markets.selectExpr(
            f"market_code AS {join_key}", f"name AS {prefix}_market_name"
        )
        facts = salted_join(
            facts,
            market_names,
            join_key,
            "left",
            spread_by=CONFIRMATION_NUMBER,
            sample_from=bronze.line_sample,
        )
    salt_options = {"spread_by": "order_sfid", "sample_from": bronze.order_sample}
    orders = salted_join(
        orders, _get_partner_names(bronze), PARTNER_ID, "left", **salt_options
    )
    return salted_join(orders, facts, CONFIRMATION_NUMBER, **salt_options)


def _get_orders_with_credits(bronze: Bronze, corrections: Corrections) -> DataFrame:
    """Join orders to appeasements and damages, keyed by order ID instead of confirmation number."""
    orders = bronze.orders.filter(HAS_CONFIRMATION_NUMBER)
    order_credits = aggregate_incidents(
        bronze, f"{rules.SETTLEMENT} OR {rules.APPEASEMENT}"
    ).select(
        "order_sfid",
        *APPEASEMENT_AGGREGATES,
        *damage_columns(corrections.damages_counted_once),
    )
    orders = salted_join(
        orders,
        order_credits,
        "order_sfid",
        "left",
        spread_by=CONFIRMATION_NUMBER,
        sample_from=bronze.order_sample,
    )
    if corrections.one_order_per_number:
        # Deduplicate last so that orders stay partitioned by confirmation number for the fact join.
        return first_per_group(
            orders,
            [CONFIRMATION_NUMBER],
            "system_updated_ts DESC NULLS LAST, order_sfid",
        )
    return orders


def _get_partner_names(bronze: Bronze) -> DataFrame:
    """Return account names, pre-filtered to the few partner accounts if too large to broadcast."""
    names = bronze.accounts.toDF(PARTNER_ID, "affiliated_partner_name")
    if fits_broadcast(names):
        return names
    return stage(
        names.join(bronze.orders.select(PARTNER_ID).distinct(), PARTNER_ID, "left_semi")
    )


def _aggregate_bookings_and_packages(bronze: Bronze, one_package: bool) -> DataFrame:
    """Aggregate the first and last booking and the ``packages`` of each confirmation number.

    ``packages`` has at most one entry per product listing. Both aggregations need lines joined to
    orders, so they share one pass in which a line counts as a booking, a package or both.
    """
    roles_expr = f"stack(2, false, {VERSIONED_LINE}, true, {IS_ACTIVE_PACKAGE}) AS (as_package, applies)"
    package_template = "struct(package_code, package_name, {} AS package_rows)"
    packages_expr = f"collect_list({package_template.format('line_count')}) FILTER (WHERE as_package)"
    group_keys = {
        "version": "if(as_package, NULL, created_ts)",
        "package_code": "if(as_package, product_code, NULL)",
        "package_name": "if(as_package, product_name, NULL)",
    }
    if one_package:
        # Keep package lines separate until the second aggregation. Selecting the earliest one in
        # the first would force a sort aggregate over all lines instead of a hash aggregate.
        group_keys |= {
            "version": "created_ts",
            LINE_ID: f"if(as_package, {LINE_ID}, NULL)",
        }
        first_package_expr = (
            f"min_by({package_template.format('1L')}, struct({PACKAGE_SORT_ORDER}))"
        )
        packages_expr = f"array({first_package_expr} FILTER (WHERE as_package))"
    return (
        matched_lines(bronze)
        .filter(f"{VERSIONED_LINE} OR {IS_ACTIVE_PACKAGE}")
        .selectExpr("*", roles_expr)
        .filter("applies")
        .groupBy(CONFIRMATION_NUMBER, "as_package", *named_columns(**group_keys))
        .agg(*named_columns(**VERSION_TOTALS, line_count="count(*)"))
        .selectExpr(
            "* EXCEPT (is_booked, is_timed)",
            "version AS created_ts",
            "package_name AS product_name",
            "is_booked AND NOT as_package AS is_booked",
            "is_timed AND NOT as_package AS is_timed",
        )
        .groupBy(CONFIRMATION_NUMBER)
        .agg(*named_columns(**BOOKED_REVENUES, **BOOKED_TIMES, packages=packages_expr))
    )
