"""Reports on customers, partners, cancellations and satisfaction.

Duplicate source rows are counted once, except in reports built on the mart.
"""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.clock import period_start_date
from movemart.functions.columns import cast_decimals_to_double, named_columns
from movemart.operators.joins import flag_matches, salted_join
from movemart.operators.ordered import (
    OrderedGroups,
    group_total,
    previous_non_null,
    row_number,
    running_max,
)
from movemart.operators.ranking import top_n_per_group
from movemart.operators.skew import stage_unless_small
from movemart.plans.facts.credits import damage_claims
from movemart.plans.facts.lines import (
    HAS_CONFIRMATION_NUMBER,
    CONFIRMATION_NUMBER,
    PARTNER_ID,
)
from movemart.plans.facts.payments import with_paid_amount
from movemart.plans.mart.build import build_confirmation_facts
from movemart.sources.bronze import Bronze

STAR_RATINGS = range(1, 6)


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the referring partners in each quarter by total payments on their orders."""
    bronze = Bronze.at(spark, data_dir)
    orders = (
        bronze.orders.filter(f"{rules.PARTNER_ORDER} AND created_ts IS NOT NULL")
        .select("order_sfid", "order_code", PARTNER_ID, "order_status", "created_ts")
        .distinct()
    )
    quarterly_totals = stage_unless_small(
        with_paid_amount(bronze, orders, rules.CUSTOMER_PAYMENT)
        .groupBy(
            PARTNER_ID,
            *named_columns(order_quarter=period_start_date("quarter", "created_ts")),
        )
        .agg(
            *named_columns(
                orders="count(*)",
                cancelled_orders=f"count_if({rules.CANCELLED})",
                payments="coalesce(sum(paid), 0)",
            )
        )
    )
    rank_window = OrderedGroups(
        quarterly_totals, ["order_quarter"], ["-payments", PARTNER_ID]
    )
    numbered = rank_window.scan(
        quarterly_totals,
        place=row_number(),
        ahead=previous_non_null("payments"),
        all_orders=group_total("orders"),
    )
    # Tied partners share their lowest row number, matching SQL RANK().
    ranked = rank_window.scan(
        numbered, payment_rank=running_max("if(ahead <=> payments, 0, place)")
    )
    partner_names = bronze.accounts.groupBy(
        *named_columns(affiliated_partner_sfid="account_sfid")
    ).agg(*named_columns(partner_name="min(name)"))
    return cast_decimals_to_double(
        ranked.join(partner_names, PARTNER_ID, "left").selectExpr(
            PARTNER_ID,
            "order_quarter",
            "partner_name",
            "orders",
            "cancelled_orders",
            "payments",
            "payment_rank",
            "orders / all_orders AS order_share",
        )
    )


def top_accounts_by_market(
    spark: SparkSession, data_dir: str, accounts: int = 10
) -> DataFrame:
    """Return the top customers by executed revenue in each start market of the mart."""
    bronze = Bronze.at(spark, data_dir)
    revenues = (
        build_confirmation_facts(bronze)
        .select(CONFIRMATION_NUMBER, "start_market_code", "executed_revenue")
        .dropna()
    )
    order_accounts = bronze.orders.select(CONFIRMATION_NUMBER, "account_sfid").dropna()
    totals = (
        salted_join(
            order_accounts.distinct(),
            revenues,
            CONFIRMATION_NUMBER,
            spread_by="account_sfid",
            sample_from=order_accounts,
        )
        .groupBy("start_market_code", "account_sfid")
        .agg(
            *named_columns(orders="count(*)", executed_revenue="sum(executed_revenue)")
        )
    )
    sort_order = "executed_revenue DESC, account_sfid"
    return cast_decimals_to_double(
        top_n_per_group(
            totals, ["start_market_code"], sort_order, accounts, "place"
        ).selectExpr(
            "start_market_code",
            "CAST(place AS BIGINT) AS revenue_rank",
            "account_sfid",
            "orders",
            "executed_revenue",
        )
    )


def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first-order month.

    Only completed orders count. Both windows run over monthly totals, so partition size is bounded
    by the number of months.
    """
    active_months = (
        Bronze.at(spark, data_dir)
        .orders.filter(
            f"{rules.COMPLETED} AND account_sfid IS NOT NULL AND created_ts IS NOT NULL"
        )
        .groupBy(
            "account_sfid",
            *named_columns(month=period_start_date("month", "created_ts")),
        )
        .agg(*named_columns(orders="count(DISTINCT order_sfid)"))
        .selectExpr("*", "min(month) OVER (PARTITION BY account_sfid) AS cohort_month")
    )
    months_since = (
        "12L * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    return (
        active_months.groupBy("cohort_month", *named_columns(months_since=months_since))
        .agg(*named_columns(orders="sum(orders)", active_accounts="count(*)"))
        .selectExpr(
            "*",
            "max(active_accounts) OVER (PARTITION BY cohort_month) AS cohort_accounts",
        )
        .selectExpr("*", "active_accounts / cohort_accounts AS retention")
    )


def cancellation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation rates over a cube of booking month, channel, distance and guarantee.

    Orders are pre-aggregated at the finest grain so the cube does not expand each order 16 times.
    """
    dimensions = {
        "booking_month": "coalesce(substring_index(CAST(created_ts AS STRING), '-', 2), 'unknown')",
        "channel": f"if({rules.PARTNER_ORDER}, 'partner', 'direct')",
        "long_distance": "coalesce(CAST(long_distance AS STRING), 'unknown')",
        "is_guaranteed": "coalesce(CAST(is_guaranteed AS STRING), 'unknown')",
    }
    return (
        Bronze.at(spark, data_dir)
        .orders.select(
            "order_sfid", *named_columns(**dimensions, is_cancelled=rules.CANCELLED)
        )
        .distinct()
        .groupBy(*dimensions)
        .agg(
            *named_columns(orders="count(*)", cancelled_orders="count_if(is_cancelled)")
        )
        .cube(*dimensions)
        .agg(
            *named_columns(
                orders="sum(orders)", cancelled_orders="sum(cancelled_orders)"
            )
        )
        .selectExpr(
            *(
                f"coalesce({dimension}, 'all') AS {dimension}"
                for dimension in dimensions
            ),
            "orders",
            "cancelled_orders",
            "cancelled_orders / orders AS cancellation_rate",
        )
    )


def review_scores_by_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating distribution by booking month, damage claim flag and appeasement flag."""
    bronze = Bronze.at(spark, data_dir)
    orders = bronze.orders.filter(HAS_CONFIRMATION_NUMBER)
    salt_options = {"spread_by": CONFIRMATION_NUMBER, "sample_from": bronze.orders}
    appeasement_lines = bronze.lines.filter(rules.APPEASEMENT)
    orders = flag_matches(
        orders, damage_claims(bronze), "order_sfid", "had_damage", **salt_options
    )
    orders = flag_matches(
        orders, appeasement_lines, "order_sfid", "had_appeasement", **salt_options
    )
    incidents = orders.groupBy(CONFIRMATION_NUMBER).agg(
        *named_columns(
            booking_month=period_start_date("month", "min(created_ts)"),
            had_damage="bool_or(had_damage)",
            had_appeasement="bool_or(had_appeasement)",
        )
    )
    count_exprs = {"reviews": "count(*)"} | {
        f"stars_{n}": f"count_if(rating = {n})" for n in STAR_RATINGS
    }
    ratings = (
        bronze.reviews.filter(
            f"rating BETWEEN {STAR_RATINGS[0]} AND {STAR_RATINGS[-1]}"
        )
        .distinct()
        .groupBy(*named_columns(confirmation_number="order_code"))
        .agg(*named_columns(**count_exprs, stars="sum(rating)"))
    )
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    return (
        ratings.join(incidents, CONFIRMATION_NUMBER)
        .groupBy("booking_month", "had_damage", "had_appeasement")
        .agg(*named_columns(**sum_exprs, mean_rating="sum(stars) / sum(reviews)"))
    )
