"""Customer review aggregations."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions.columns import named_columns
from movemart.sources.bronze import Bronze


def aggregate_reviews(bronze: Bronze) -> DataFrame:
    """Return the mean rating and review count per confirmation number (reviews' ``order_code``)."""
    return bronze.reviews.groupBy(*named_columns(confirmation_number="order_code")).agg(
        *named_columns(
            order_review_score="avg(rating)", number_of_order_reviews="count(*)"
        )
    )


def order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's unrounded mean rating and review count, including unrated reviews."""
    return aggregate_reviews(Bronze.at(spark, data_dir))
