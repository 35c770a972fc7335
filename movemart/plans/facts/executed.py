"""Revenue earned on completed orders.

Under the standard rule, a non-package line is billed at its fixed price, or otherwise at its unit
price times the package's billable hours. Under the legacy rule, which covers orders from the
legacy booking system with no package quote, an hourly line is billed for its own hours. If both
rules apply to an order, its executed revenue is the sum of the two amounts.
"""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.columns import cast_decimals_to_double, named_columns
from movemart.operators.rollup import ChildAggregation, Measure
from movemart.plans.facts.lines import (
    CONFIRMATION_NUMBER,
    matched_lines,
    aggregate_by_confirmation_number,
    with_product,
)
from movemart.sources.bronze import Bronze

_PACKAGE_WORK = f"{rules.ACTIVE_LINE} AND {rules.QUOTED}"
_LEGACY_LINE = f"{rules.NOT_REMOVED_CASE_INSENSITIVE} AND {rules.NOT_A_REDUCTION}"
_LEGACY_BILLED = f"is_legacy_line AND {rules.NEITHER_TIP_NOR_LEGACY_FEE}"
_LEGACY_AMOUNT = (
    f"CASE WHEN is_fixed THEN unitprice WHEN {rules.HOURLY_PRICE}"
    " THEN unitprice * billable_duration END"
)


def _completed_order_measure(agg_func: str, value_expr: str, condition: str) -> Measure:
    return Measure(agg_func, value_expr, condition, parents=rules.COMPLETED)


# Package hours are constant within a confirmation number, so sum the hourly prices first and
# multiply once. This avoids a second pass over the lines.
_MEASURES = {
    "package_hours": _completed_order_measure(
        "max", "billable_duration", _PACKAGE_WORK
    ),
    "has_priced_line": _completed_order_measure("max", "true", "is_priced"),
    "fixed_prices": _completed_order_measure(
        "sum", "unitprice", "is_priced AND is_fixed"
    ),
    "hourly_prices": _completed_order_measure(
        "sum", "unitprice", "is_priced AND NOT is_fixed"
    ),
    "has_legacy_quote": Measure("max", "true", f"is_legacy_line AND {rules.QUOTED}"),
    "has_legacy_line": _completed_order_measure("max", "true", _LEGACY_BILLED),
    "legacy_amounts": _completed_order_measure("sum", _LEGACY_AMOUNT, _LEGACY_BILLED),
    "fixed_under_both_rules": _completed_order_measure(
        "sum", "unitprice", f"is_priced AND is_fixed AND {_LEGACY_BILLED}"
    ),
}


def build_revenue_aggregation(
    lines: DataFrame, **extra_measures: Measure
) -> ChildAggregation:
    """Build the aggregation required by ``with_revenues``, plus any extra measures.

    ``lines`` must include the product family.
    """
    lines = lines.selectExpr(
        "*",
        f"coalesce({rules.FIXED_PRICE}, false) AS is_fixed",
        f"{rules.ACTIVE_LINE} AND {rules.BOOKED_LINE} AS is_priced",
        f"{_LEGACY_LINE} AS is_legacy_line",
    )
    return ChildAggregation(lines, _MEASURES | extra_measures)


def with_revenues(totals: DataFrame) -> DataFrame:
    """Add each rule's flag and revenue, and their combined revenue, to per-confirmation totals.

    The columns are ``is_standard``, ``standard_revenue``, ``is_legacy``, ``legacy_revenue`` and
    ``combined_revenue``. Orders with a null confirmation number do not share a package, so their
    billable hours are unknown.
    """
    # Cast first: coalesce would round max-precision decimals of different scales to the lower scale.
    fixed_expr = "CAST(fixed_prices AS DECIMAL(38, 4))"
    hourly_expr = (
        f"if({CONFIRMATION_NUMBER} IS NULL, NULL, hourly_prices * package_hours)"
    )
    is_legacy = (
        f"{rules.LEGACY_NUMBER} AND has_legacy_line AND has_legacy_quote IS NULL"
    )
    return totals.selectExpr(
        "*",
        "has_priced_line IS NOT NULL AS is_standard",
        f"coalesce({fixed_expr} + {hourly_expr}, {fixed_expr}, {hourly_expr}) AS standard_revenue",
        f"coalesce({is_legacy}, false) AS is_legacy",
        f"if({is_legacy}, legacy_amounts, NULL) AS legacy_revenue",
    ).selectExpr(
        "*",
        "coalesce(standard_revenue, 0) + coalesce(legacy_revenue, 0) AS combined_revenue",
    )


def compute_revenues(
    bronze: Bronze, *extra_aggregations: ChildAggregation
) -> DataFrame:
    """Compute the ``with_revenues`` columns and any extra aggregations per confirmation number."""
    revenue_aggregation = build_revenue_aggregation(
        with_product(bronze, bronze.lines.filter(rules.NOT_REMOVED))
    )
    return with_revenues(
        aggregate_by_confirmation_number(
            bronze, revenue_aggregation, *extra_aggregations
        )
    )


def billable_package_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed package's billable hours: the maximum across its active lines."""
    bronze = _load_filtered_bronze(spark, data_dir, rules.COMPLETED)
    measures = {"billable_duration_calc": Measure("max", "billable_duration")}
    return cast_decimals_to_double(
        aggregate_by_confirmation_number(
            bronze, ChildAggregation(bronze.lines.filter(_PACKAGE_WORK), measures)
        )
    )


def non_packages_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable non-package lines of completed orders from the legacy booking system."""
    lines = (
        matched_lines(Bronze.at(spark, data_dir))
        .filter(f"{rules.LEGACY_NUMBER} AND {rules.COMPLETED}")
        .filter(
            f"{_LEGACY_LINE} AND {rules.NEITHER_TIP_NOR_LEGACY_FEE} AND {rules.UNQUOTED}"
        )
        .selectExpr(
            CONFIRMATION_NUMBER,
            "order_product_uuid",
            "product_code",
            "unitprice",
            "pricing_strategy_code",
            "billable_duration",
            "family",
        )
    )
    return cast_decimals_to_double(lines)


def legacy_executed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return executed revenue per order under the legacy rule."""
    # Keep all order statuses: a quote on any order disqualifies the whole confirmation number.
    bronze = _load_filtered_bronze(spark, data_dir, rules.LEGACY_NUMBER)
    return _select_executed_revenue(bronze, "legacy_revenue", "is_legacy")


def executed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return executed revenue per order under the standard rule."""
    bronze = _load_filtered_bronze(spark, data_dir, rules.COMPLETED)
    return _select_executed_revenue(bronze, "standard_revenue", "is_standard")


def executed_revenue_coalesced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combined standard and legacy revenue for each order covered by either rule."""
    return _select_executed_revenue(
        Bronze.at(spark, data_dir), "combined_revenue", "is_standard OR is_legacy"
    )


def executed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combined standard and legacy revenue as reported in the mart.

    Only orders under the standard rule keep their confirmation number. Revenue from legacy-only
    orders is grouped under a null confirmation number, so it never reaches the mart.
    """
    return cast_decimals_to_double(
        compute_revenues(Bronze.at(spark, data_dir))
        .filter("is_standard OR is_legacy")
        .groupBy(
            *named_columns(
                confirmation_number=f"if(is_standard, {CONFIRMATION_NUMBER}, NULL)"
            )
        )
        .agg(*named_columns(executed_revenue="sum(combined_revenue)"))
    )


def _load_filtered_bronze(
    spark: SparkSession, data_dir: str, order_filter: str
) -> Bronze:
    bronze = Bronze.at(spark, data_dir)
    return bronze.replacing(bronze_order=bronze.orders.filter(order_filter))


def _select_executed_revenue(
    bronze: Bronze, revenue_col: str, condition: str
) -> DataFrame:
    revenues = compute_revenues(bronze).filter(condition)
    return cast_decimals_to_double(
        revenues.selectExpr(CONFIRMATION_NUMBER, f"{revenue_col} AS executed_revenue")
    )
