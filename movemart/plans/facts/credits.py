"""Order credits: promotions, appeasements (goodwill credits) and damage settlements."""

from pyspark.sql import Column, DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.columns import cast_decimals_to_double, named_columns
from movemart.operators.rollup import ChildAggregation, Measure
from movemart.plans.facts.lines import LINE_ID, aggregate_by_confirmation_number
from movemart.sources.bronze import Bronze

_APPLIED_PROMOTION = f"{rules.PROMOTION} AND {rules.NOT_REMOVED}"

PROMOTION_MEASURES = {
    "promo_amount": Measure("sum", "unitprice", _APPLIED_PROMOTION),
    "number_of_promos": Measure("sum", "1", _APPLIED_PROMOTION),
}
# Credits have negative prices, so negate the sum to report a positive amount.
APPEASEMENT_AGGREGATES = {
    "appeasement_count": f"sum(1) FILTER (WHERE {rules.APPEASEMENT})",
    "appeasement_amount": f"-sum(unitprice) FILTER (WHERE {rules.APPEASEMENT})",
}


def build_promotion_aggregation(bronze: Bronze) -> ChildAggregation:
    """Build the aggregation over promotion lines, excluding removed lines."""
    return ChildAggregation(bronze.lines.filter(_APPLIED_PROMOTION), PROMOTION_MEASURES)


def damage_claims(bronze: Bronze) -> DataFrame:
    """Return case and order IDs of damage claims that have an order ID and a false deleted flag."""
    claims = bronze.cases.filter(f"{rules.DAMAGE_CLAIM} AND order_sfid IS NOT NULL")
    return claims.select("case_sfid", "order_sfid")


def aggregate_incidents(
    bronze: Bronze, credit_filter: str, distinct: bool = False
) -> DataFrame:
    """Count damage ``claims`` and aggregate the lines matching ``credit_filter`` per order ID.

    Claims and lines are unioned rather than joined, which avoids a many-to-many fan-out.
    """
    lines = bronze.lines.filter(credit_filter).select(
        LINE_ID, "order_sfid", "product_code", "unitprice"
    )
    unioned = damage_claims(bronze).unionByName(lines, allowMissingColumns=True)
    agg_exprs = named_columns(
        claims="count(case_sfid)",
        settlements=f"count_if({rules.SETTLEMENT})",
        settled=f"-sum(unitprice) FILTER (WHERE {rules.SETTLEMENT})",
        **APPEASEMENT_AGGREGATES,
    )
    return (
        (unioned.distinct() if distinct else unioned)
        .groupBy("order_sfid")
        .agg(*agg_exprs)
    )


def damage_columns(counted_once: bool) -> list[Column]:
    """Build ``damage_claims`` and ``damage_amount`` from the output of ``aggregate_incidents``.

    Both are null for orders without claims. Unless ``counted_once`` is set, each claim is counted
    once per settlement and each settlement once per claim.
    """
    claims_expr = "claims" if counted_once else "claims * greatest(settlements, 1)"
    amount_expr = "settled" if counted_once else "settled * claims"
    return named_columns(
        damage_claims=f"if(claims > 0, {claims_expr}, NULL)",
        damage_amount=f"if(claims > 0, {amount_expr}, NULL)",
    )


def promo_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion total and count per order. The total keeps its negative sign."""
    bronze = Bronze.at(spark, data_dir)
    return cast_decimals_to_double(
        aggregate_by_confirmation_number(bronze, build_promotion_aggregation(bronze))
    )


def appeasement_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appeasement count and total per order, regardless of line status."""
    lines = Bronze.at(spark, data_dir).lines.filter(rules.APPEASEMENT)
    return cast_decimals_to_double(
        lines.groupBy("order_sfid").agg(*named_columns(**APPEASEMENT_AGGREGATES))
    )


def damage_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return damage totals as reported in the mart, inflated by claim-settlement fan-out."""
    return _aggregate_damages(Bronze.at(spark, data_dir), counted_once=False)


def damage_info_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return damage totals per order, counting each claim and settlement once."""
    return _aggregate_damages(Bronze.at(spark, data_dir), counted_once=True)


def _aggregate_damages(bronze: Bronze, counted_once: bool) -> DataFrame:
    orders_with_claims = aggregate_incidents(
        bronze, rules.SETTLEMENT, distinct=counted_once
    ).filter("claims > 0")
    return cast_decimals_to_double(
        orders_with_claims.select("order_sfid", *damage_columns(counted_once))
    )
