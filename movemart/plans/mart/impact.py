"""Measure the impact of switching from the baseline mart to the corrected mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, LongType

from movemart.functions.columns import named_columns
from movemart.plans.mart.build import ALL_CORRECTIONS, build_mart_with_row_counts
from movemart.plans.mart.publish import deduplicate_inputs
from movemart.sinks.folders import staging_area
from movemart.sinks.table import publish
from movemart.sources.bronze import Bronze
from movemart.sources.schemas import MART_INPUTS


def mart_correction_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the total of each amount and count in the mart before and after the corrections.

    Totals are plain sums over all rows, as a report would compute them. ``orders_changed`` counts
    the orders that appear in both marts with different values.
    """
    bronze = Bronze.at(spark, data_dir).check(MART_INPUTS)
    with staging_area(spark):
        baseline = build_mart_with_row_counts(bronze)
        corrected = build_mart_with_row_counts(
            deduplicate_inputs(bronze), ALL_CORRECTIONS
        )
        return publish(
            _compare_marts(baseline, corrected), output_dir, "mart_correction_impact"
        )


def _compare_marts(baseline: DataFrame, corrected: DataFrame) -> DataFrame:
    metrics = [
        field.name
        for field in baseline.drop("copies").schema
        if isinstance(field.dataType, DecimalType | LongType)
    ]
    # All rows of an order have the same metric values.
    before = baseline.groupBy("order_sfid").agg(
        *named_columns(
            copies="sum(copies)", **{f"old_{name}": f"max({name})" for name in metrics}
        )
    )
    after = corrected.selectExpr("order_sfid", "true AS is_kept", *metrics)
    summary_exprs = ", ".join(f"""struct(
            '{name}' AS figure,
            count_if(is_kept AND NOT old_{name} <=> {name}) AS orders_changed,
            double(coalesce(sum(old_{name} * copies), 0)) AS established_total,
            double(coalesce(sum({name}), 0)) AS corrected_total
        )""" for name in metrics)
    return (
        before.join(after, "order_sfid", "left")
        .selectExpr(f"array({summary_exprs}) AS summaries")
        .selectExpr("inline(summaries)")
    )
