"""Evaluation of the anomaly ranking against finance review results."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions.columns import named_columns
from movemart.operators.ordered import group_total, row_number, scan
from movemart.plans.facts.lines import CONFIRMATION_NUMBER
from movemart.plans.models.anomalies import transaction_anomalies
from movemart.sources.bronze import Bronze


def anomaly_review_yield(
    spark: SparkSession, data_dir: str, bands: int = 10
) -> DataFrame:
    """Build a cumulative gains table for the anomaly ranking, using finance reviews as labels.

    Reviews are sampled at random, so the evaluation is unbiased. Each reviewed confirmation number
    counts once, with its latest non-null verdict and the rank of its most anomalous order. These
    are split into equal-sized ``bands``, most anomalous first. ``share_found`` is the cumulative
    recall of incorrect orders at the end of each band.
    """
    labels = (
        Bronze.at(spark, data_dir)
        .finance_reviews.dropna(subset=[CONFIRMATION_NUMBER, "is_wrong"])
        .groupBy(CONFIRMATION_NUMBER)
        .agg(
            *named_columns(
                is_wrong="max_by(is_wrong, struct(reviewed_ts, finance_review_id))"
            )
        )
    )
    grouped_ranks = transaction_anomalies(spark, data_dir).groupBy(CONFIRMATION_NUMBER)
    reviewed_orders = labels.join(
        grouped_ranks.agg(*named_columns(rank="min(anomaly_rank)")), CONFIRMATION_NUMBER
    )
    cumulative_recall = (
        "try_divide(sum(wrong) OVER (ORDER BY band), sum(wrong) OVER ())"
    )
    return (
        scan(
            reviewed_orders,
            by=[],
            order=["rank"],
            place=row_number(),
            places=group_total(),
        )
        .groupBy(*named_columns(band=f"(place - 1) * {bands} DIV places + 1"))
        .agg(*named_columns(checked="count(*)", wrong="count_if(is_wrong)"))
        .selectExpr(
            "*", "wrong / checked AS wrong_rate", f"{cumulative_recall} AS share_found"
        )
    )
