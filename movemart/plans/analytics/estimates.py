"""Approximate metrics from sketches and samples, for when exact results are not worth the cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from movemart.functions import rules
from movemart.functions.clock import period_start_date
from movemart.functions.columns import named_columns, union_all
from movemart.operators.joins import salted_join
from movemart.operators.sampling import stratified_sample
from movemart.operators.skew import get_shuffle_partitions
from movemart.plans.facts.lines import LINE_ID
from movemart.plans.reports.crews import get_worked_shifts
from movemart.sinks.table import publish
from movemart.sources.bronze import Bronze

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
HEAVY_HITTER_PERCENT = 1
MONITORED_LINE_COLUMNS = ("order_sfid", "product_code", "start_market_code")


def approx_active_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customer counts per market and month, per market, per month and overall.

    One sketch per market and month is published as ``active_account_sketches``. Rollups are unions
    of these sketches, so other groupings can be computed without rescanning the raw tables.
    """
    bronze = Bronze.at(spark, data_dir)
    group_cols = ["start_market_code", "move_month"]
    [move_month] = named_columns(move_month=period_start_date("month", "start_ts"))
    # Deduplicate to one row per order, market and month, however many lines the order has.
    moves = (
        bronze.lines.select("order_sfid", "start_market_code", move_month)
        .dropna()
        .distinct()
    )
    customers = bronze.orders.select("order_sfid", "account_sfid").dropna()
    # Hash the ID because HLL sketches ignore empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(account_sfid), {SKETCH_LOG_REGISTERS})"
    sketches = (
        moves.join(customers.dropDuplicates(["order_sfid"]), "order_sfid")
        .groupBy(*group_cols)
        .agg(*named_columns(sketch=sketch_expr))
    )
    level_expr = (
        "array('market_month', 'market', 'month', 'total')[CAST(grouping_id() AS INT)]"
    )
    return (
        publish(sketches, output_dir, "active_account_sketches")
        .cube(*group_cols)
        .agg(
            *named_columns(
                rollup_level=level_expr,
                accounts="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .select("rollup_level", *group_cols, "accounts")
    )


def approx_shift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of shift minutes per product and market."""
    bronze = Bronze.at(spark, data_dir)
    group_cols = ["product_code", "start_market_code"]
    shifts = get_worked_shifts(bronze.slots, LINE_ID)
    lines = bronze.lines.select(LINE_ID, *group_cols)
    quantiles_expr = (
        f"percentile_approx(minutes, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        salted_join(
            shifts, lines, LINE_ID, spread_by="job_slot_sfid", sample_from=bronze.slots
        )
        .distinct()
        .groupBy(*group_cols)
        .agg(*named_columns(shifts="count(*)", at=quantiles_expr))
        .selectExpr(
            *group_cols,
            "shifts",
            "at[0] AS p50_minutes",
            "at[1] AS p90_minutes",
            "at[2] AS p99_minutes",
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, min_percent: int) -> DataFrame:
    """Return values found in at least ``min_percent`` % of a column's non-null rows, with counts.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second scan
    counts only those candidates, so the column's other values are never shuffled.
    """
    values = df.selectExpr(f"{column} AS value").dropna()
    # Partial sketches are merged in one place, so the partition count should not grow with input.
    coalesced = values.coalesce(get_shuffle_partitions(df))
    frequent_items = coalesced.stat.freqItems(["value"], support=min_percent / 200)
    candidates = frequent_items.selectExpr("explode(value_freqItems) AS key_value")
    return (
        values.join(broadcast(candidates), expr("value = key_value"), "left")
        .groupBy("key_value")
        .agg(*named_columns(estimated_rows="count(*)"))
        .selectExpr(
            "collect_list(struct(key_value, estimated_rows)) AS counted",
            "sum(estimated_rows) AS filled_rows",
        )
        .selectExpr(f"'{column}' AS column_name", "inline(counted)", "filled_rows")
        .filter(
            f"key_value IS NOT NULL AND estimated_rows * 100 >= filled_rows * {min_percent}"
        )
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders, products and markets that account for at least 1% of order lines."""
    lines = Bronze.at(spark, data_dir).lines
    return union_all(
        find_heavy_hitters(lines, column, HEAVY_HITTER_PERCENT)
        for column in MONITORED_LINE_COLUMNS
    )


def order_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of orders for manual audit, stratified by status and channel."""
    strata = ["order_status", "has_partner"]
    orders = (
        Bronze.at(spark, data_dir)
        .orders.selectExpr(
            "order_sfid", "order_status", f"{rules.PARTNER_ORDER} AS has_partner"
        )
        .distinct()
    )
    sample = stratified_sample(orders, strata, "order_sfid", one_in, seed)
    return sample.withColumnRenamed("stratum_size", "stratum_orders")
