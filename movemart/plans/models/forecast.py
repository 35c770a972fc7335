"""Worker demand forecasts by market."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.clock import date_of
from movemart.functions.columns import named_columns
from movemart.plans.facts.lines import LINE_ID
from movemart.plans.models.training import HOLDOUT_START
from movemart.sinks.folders import stage
from movemart.sources.bronze import Bronze

MARKET_COLUMN = "start_market_code"
HORIZON_DAYS = 28
# Exactly 52 weeks, so that year-over-year comparisons align on the weekday.
YEAR_DAYS = 364
# The worker volume at which an observed value and its prior get equal weight.
CREDIBILITY_WORKERS = 1000


def market_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START
) -> DataFrame:
    """Forecast worker demand per market for the 28 days from ``first_day``, using earlier demand.

    The forecast is level * seasonal factor * weekday share. The level is the market's demand over
    the last four weeks, shrunk towards its historical share of total demand when volume is low.
    The seasonal factor reflects the change in total demand between the same two periods a year
    earlier. The output also includes actual demand and a seasonal naive baseline: the same
    weekday in the last week of history.
    """
    demand = stage(
        Bronze.at(spark, data_dir)
        .lines.filter(f"{rules.CREW_LINE} AND {MARKET_COLUMN} IS NOT NULL")
        .selectExpr(
            LINE_ID,
            MARKET_COLUMN,
            "workers",
            f"datediff({date_of('start_ts')}, DATE '{first_day}') AS day",
        )
        .filter(f"day < {HORIZON_DAYS}")
        .distinct()
        .groupBy(MARKET_COLUMN, "day")
        .agg(*named_columns(workers="sum(workers)"))
    )
    history = demand.filter("day < 0")
    recent_demand = _sum_workers_between(-HORIZON_DAYS, 0)
    annual_demand = _sum_workers_between(-YEAR_DAYS, 0)
    totals = history.select(
        *named_columns(
            recent=recent_demand,
            year=annual_demand,
            recent_a_year_ago=_sum_workers_between(
                -YEAR_DAYS - HORIZON_DAYS, -YEAR_DAYS
            ),
            coming_a_year_ago=_sum_workers_between(
                -YEAR_DAYS, -YEAR_DAYS + HORIZON_DAYS
            ),
            weekdays=_sum_workers_by_weekday(-YEAR_DAYS),
        )
    ).first()

    seasonal_change = totals.coming_a_year_ago - totals.recent_a_year_ago
    base_demand = totals.recent_a_year_ago
    seasonal_factor = (
        1 + seasonal_change / (base_demand + CREDIBILITY_WORKERS) if base_demand else 1
    )
    daily_factors = ", ".join(
        f"{seasonal_factor * (workers + 1) / (totals.year + 7) * 7 / HORIZON_DAYS}D"
        for workers in totals.weekdays
    )
    prior = f"{annual_demand} * {totals.recent / max(totals.year, 1)}D"
    level = f"{prior} + ({recent_demand} - {prior}) * {prior} / ({prior} + {CREDIBILITY_WORKERS})"
    return (
        history.groupBy(MARKET_COLUMN)
        .agg(*named_columns(level=level, last_week=_sum_workers_by_weekday(-7)))
        .selectExpr("*", f"explode(sequence(0, {HORIZON_DAYS - 1})) AS day")
        .join(demand, [MARKET_COLUMN, "day"], "left")
        .selectExpr(
            MARKET_COLUMN,
            f"date_add(DATE '{first_day}', day) AS work_date",
            "coalesce(workers, 0) AS actual_workers",
            "last_week[pmod(day, 7)] AS baseline_workers",
            f"level * array({daily_factors})[pmod(day, 7)] AS forecast_workers",
        )
    )


def _sum_workers_between(start_offset: int, end_offset: int) -> str:
    return f"coalesce(sum(workers) FILTER (WHERE day >= {start_offset} AND day < {end_offset}), 0)"


def _sum_workers_by_weekday(start_offset: int) -> str:
    """Build a SQL array of weekday totals since ``start_offset``, starting with day 0's weekday."""
    totals = (
        f"coalesce(sum(workers) FILTER (WHERE day >= {start_offset} AND pmod(day, 7) = {weekday}), 0)"
        for weekday in range(7)
    )
    return f"array({', '.join(totals)})"
