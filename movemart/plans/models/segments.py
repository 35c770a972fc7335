"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit

from movemart.functions import rules
from movemart.functions.clock import date_of
from movemart.functions.columns import named_columns
from movemart.plans.facts.payments import with_paid_amount
from movemart.sinks.folders import stage
from movemart.sources.bronze import Bronze

FEATURE_COLUMNS = ("orders", "paid", "recency_days")


def account_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers by order recency, order frequency and amount paid.

    Runs k-means on the three log-transformed, standardised features. Segments are numbered in
    ascending order of the amount paid at their centroid.
    """
    accounts = _build_account_features(Bronze.at(spark, data_dir))
    feature_stats = accounts.selectExpr(
        *(
            f"struct(avg(log1p({feature})), stddev_pop(log1p({feature})))"
            for feature in FEATURE_COLUMNS
        )
    ).first()
    if feature_stats[0][0] is None:
        return accounts.selectExpr("*", "0 AS segment")

    scaled_features = [
        f"(log1p({feature}) - {mean}D) / {stddev}D" if stddev else "0D"
        for feature, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats, strict=True)
    ]
    feature_vector = array_to_vector(expr(f"array({', '.join(scaled_features)})"))
    features_df = accounts.withColumn("features", feature_vector)
    # The default solver fails when there are fewer distinct points than segments.
    model = KMeans(k=segments, seed=0, maxIter=30, tol=0.02, solver="row").fit(
        features_df
    )

    paid_at_centroid = [
        centroid[FEATURE_COLUMNS.index("paid")] for centroid in model.clusterCenters()
    ]
    sorted_cluster_ids = sorted(
        range(len(paid_at_centroid)), key=paid_at_centroid.__getitem__
    )
    segment = array_position(lit(sorted_cluster_ids), col("prediction")) - 1
    return model.transform(features_df).select(
        *accounts.columns, segment.cast("int").alias("segment")
    )


def _build_account_features(bronze: Bronze) -> DataFrame:
    orders = (
        bronze.orders.filter("account_sfid IS NOT NULL AND created_ts IS NOT NULL")
        .select("order_sfid", "order_code", "account_sfid", "created_ts")
        .distinct()
    )
    accounts = stage(
        with_paid_amount(bronze, orders, rules.PROCESSED)
        .groupBy("account_sfid")
        .agg(
            *named_columns(
                orders="count(*)",
                paid="CAST(greatest(sum(paid), 0) AS DOUBLE)",
                last_day=f"unix_date({date_of('max(created_ts)')})",
            )
        )
    )
    latest_day = accounts.selectExpr("coalesce(max(last_day), 0)").first()[0]
    return accounts.selectExpr(
        "* EXCEPT (last_day)", f"{latest_day}L - last_day AS recency_days"
    )
