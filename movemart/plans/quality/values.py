"""Value checks on the raw tables: column profiles, outliers, duplicates and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.clock import descending_sort_key, date_of, seconds_between
from movemart.functions.columns import cast_decimals_to_double, named_columns, union_all
from movemart.operators.joins import salted_join
from movemart.operators.ordered import previous_non_null, running_min, scan
from movemart.operators.quantiles import cumulative_counts, quantile
from movemart.operators.skew import stage_unless_small
from movemart.plans.facts.lines import LINE_ID
from movemart.sources.bronze import Bronze

DUPLICATE_CHARGE_SECONDS = 600
OUTLIER_IQR_MULTIPLIER = 3


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, distinct and most-frequent-value counts for every column.

    Each column is scanned and aggregated separately in its native type. With a columnar format,
    this reads no more data than one full table scan.
    """
    return union_all(
        df.groupBy(*named_columns(value=f"`{column}`"))
        .count()
        .selectExpr(
            f"'{column}' AS column_name",
            "coalesce(sum(count), 0) AS total_rows",
            "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_rows",
            "count(value) AS distinct_values",
            "coalesce(max(count) FILTER (WHERE value IS NOT NULL), 0) AS top_value_rows",
        )
        for column in df.columns
    )


def order_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the order lines for nulls, cardinality and skew."""
    return profile_columns(Bronze.at(spark, data_dir).lines)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines priced more than three interquartile ranges outside their product's quartiles.

    Quartiles are exact and computed separately for a product's hourly and fixed prices.
    """
    group_keys = ["product_code", "pricing_strategy_code"]
    lines = (
        Bronze.at(spark, data_dir)
        .lines.select(LINE_ID, *group_keys, "unitprice")
        .dropna()
    )
    quartiles = stage_unless_small(
        cumulative_counts(lines.distinct(), group_keys, "unitprice")
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                lower_quartile=quantile("unitprice", 25),
                upper_quartile=quantile("unitprice", 75),
            )
        )
    )
    scaled_iqr = f"{OUTLIER_IQR_MULTIPLIER} * (upper_quartile - lower_quartile)"
    return cast_decimals_to_double(
        salted_join(lines, quartiles, group_keys, spread_by=LINE_ID)
        .filter(
            f"unitprice NOT BETWEEN lower_quartile - {scaled_iqr} AND upper_quartile + {scaled_iqr}"
        )
        .select(*lines.columns, "lower_quartile", "upper_quartile")
        .distinct()
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List charges that duplicate a previous charge on the same order within ten minutes.

    A duplicate has the same amount and description but a different transaction id. A row that was
    ingested twice counts as one charge.
    """
    charges = (
        Bronze.at(spark, data_dir)
        .transactions.filter(f"{rules.PROCESSED} AND amount > 0")
        .filter("order_uuid IS NOT NULL AND job_slot_sfid IS NULL")
        .drop("job_slot_sfid")
        .distinct()
    )
    charges_with_previous = scan(
        charges,
        by=["order_uuid", "amount", "description"],
        order=["processed_ts", "transaction_sfid"],
        before=previous_non_null("struct(transaction_sfid, processed_ts)"),
    )
    return cast_decimals_to_double(
        charges_with_previous.selectExpr(
            "transaction_sfid",
            "order_uuid",
            "amount",
            "before.transaction_sfid AS previous_sfid",
            f"{seconds_between('before.processed_ts', 'processed_ts')} AS gap_seconds",
        ).filter(f"gap_seconds <= {DUPLICATE_CHARGE_SECONDS}")
    )


def late_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and out-of-order counts for order changes by arrival date.

    With each order's changes sorted newest first, a change is out of order if any preceding row
    arrived earlier. Ties on update time are sorted latest arrival first, so they never count as
    out of order relative to each other.
    """
    changes = (
        Bronze.at(spark, data_dir)
        .changes.filter("order_sfid IS NOT NULL AND system_updated_ts IS NOT NULL")
        .select("change_id", "order_sfid", "system_updated_ts", "received_ts")
        .distinct()
    )
    changes = scan(
        changes,
        by=["order_sfid"],
        order=[
            descending_sort_key("system_updated_ts"),
            descending_sort_key("received_ts"),
            "change_id",
        ],
        first_arrival=running_min("received_ts"),
    )
    lag_seconds = seconds_between("system_updated_ts", "received_ts")
    return cast_decimals_to_double(
        changes.groupBy(*named_columns(received_date=date_of("received_ts"))).agg(
            *named_columns(
                changes="count(*)",
                overtaken_changes="count_if(first_arrival < received_ts)",
                changes_over_hour=f"count_if({lag_seconds} > 3600)",
                max_lag_seconds=f"max({lag_seconds})",
            )
        )
    )
