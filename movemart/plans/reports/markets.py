"""Reports on demand and traffic by market. Duplicate source rows are counted once."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.clock import date_of, seconds_between
from movemart.functions.columns import named_columns, safe_divide
from movemart.operators.intervals import compute_load_profile, split_at_midnight
from movemart.plans.facts.lines import LINE_ID
from movemart.sources.bronze import Bronze

MARKET_COLUMN = "start_market_code"
LANE_COLUMNS = [MARKET_COLUMN, "end_market_code"]


def aggregate_lanes(bronze: Bronze) -> DataFrame:
    """Compute ``trips`` and ``mean_billable_hours`` for each ordered pair of distinct markets."""
    mean_hours = safe_divide("sum(billable_duration)", "count(billable_duration)")
    return (
        bronze.lines.filter(rules.TRIP)
        .select(LINE_ID, *LANE_COLUMNS, "billable_duration")
        .distinct()
        .groupBy(*LANE_COLUMNS)
        .agg(*named_columns(trips="count(*)", mean_billable_hours=mean_hours))
    )


def market_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truck trips between markets and the imbalance between outbound and return trips."""
    bronze = Bronze.at(spark, data_dir)
    market_pair_window = f"PARTITION BY least({', '.join(LANE_COLUMNS)}), greatest({', '.join(LANE_COLUMNS)})"
    lanes = aggregate_lanes(bronze).selectExpr(
        "*", f"sum(trips) OVER ({market_pair_window}) - trips AS return_trips"
    )
    market_names = bronze.markets.groupBy("market_code").agg(
        *named_columns(name="min(name)")
    )
    for prefix in ("start", "end"):
        join_key = f"{prefix}_market_code"
        lanes = lanes.join(
            market_names.toDF(join_key, f"{prefix}_market_name"), join_key, "left"
        )
    return lanes.selectExpr(
        *LANE_COLUMNS,
        "start_market_name",
        "end_market_name",
        "trips",
        "return_trips",
        "(trips - return_trips) / (trips + return_trips) AS imbalance",
        "mean_billable_hours",
    )


def peak_crew_by_market_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent booked workers, peak time and total worker hours per market and day."""
    bookings = (
        Bronze.at(spark, data_dir)
        .lines.filter(
            f"{rules.CREW_LINE} AND {MARKET_COLUMN} IS NOT NULL AND end_ts > start_ts"
        )
        .select(LINE_ID, MARKET_COLUMN, "start_ts", "end_ts", "workers")
        .distinct()
    )
    load_profile = compute_load_profile(
        bookings, MARKET_COLUMN, "start_ts", "end_ts", "workers"
    )
    return (
        split_at_midnight(load_profile, "from_ts", "to_ts", "work_date")
        .groupBy(MARKET_COLUMN, "work_date")
        .agg(
            *named_columns(
                peak_workers="max(load)",
                peak_ts="min(struct(-load, from_ts)).from_ts",
                worker_hours=safe_divide(
                    f"sum(load * {seconds_between('from_ts', 'to_ts')})", "3600"
                ),
            )
        )
    )


def daily_bookings_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per market and day, zero-filling gaps, with trailing 7-day and 28-day totals.

    An order's market is the maximum start market code of its lines. The windows run over daily
    totals, so partition size is bounded by the number of days regardless of order volume.
    """
    bronze = Bronze.at(spark, data_dir)
    order_markets = (
        bronze.lines.filter(f"{MARKET_COLUMN} IS NOT NULL")
        .groupBy("order_sfid")
        .agg(*named_columns(start_market_code=f"max({MARKET_COLUMN})"))
    )
    booking_dates = (
        bronze.orders.filter("created_ts IS NOT NULL")
        .groupBy("order_sfid")
        .agg(*named_columns(day=date_of("max(created_ts)")))
    )
    days_to_next = (
        f"datediff(lead(day) OVER (PARTITION BY {MARKET_COLUMN} ORDER BY day), day)"
    )
    daily_counts = (
        booking_dates.join(order_markets, "order_sfid")
        .groupBy(MARKET_COLUMN, "day")
        .count()
        .selectExpr("*", f"coalesce({days_to_next}, 1) AS days")
        .selectExpr("*", "explode(sequence(0, days - 1)) AS later")
        .selectExpr(
            MARKET_COLUMN,
            "date_add(day, later) AS booking_date",
            "if(later = 0, count, 0) AS orders",
        )
    )
    date_window = f"PARTITION BY {MARKET_COLUMN} ORDER BY booking_date"
    return daily_counts.selectExpr(
        "*",
        *(
            f"sum(orders) OVER ({date_window} ROWS {n - 1} PRECEDING) AS orders_{n}d"
            for n in (7, 28)
        ),
    )
