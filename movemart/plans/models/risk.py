"""Cancellation and damage claim risk models, using features available at booking time."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.clock import seconds_between
from movemart.functions.columns import named_columns
from movemart.operators.joins import flag_matches, salted_join
from movemart.plans.facts.credits import damage_claims
from movemart.plans.facts.lines import LINE_ID
from movemart.plans.models.training import HOLDOUT_START, before, fit_and_save
from movemart.sinks.folders import stage
from movemart.sources.bronze import Bronze

NUM_PRODUCT_FEATURES = 1024
# Number of hash buckets for product codes, which caps the size of each order's product set.
PRODUCT_TOKENS = 4096


def _indicator(condition: str) -> str:
    return f"if({condition}, 1D, 0D)"


def _log_transform(expr: str) -> str:
    return f"log1p(greatest({expr}, 0))"


NUMERIC_FEATURES = {
    "guaranteed": _indicator("is_guaranteed"),
    "far": _indicator("long_distance"),
    "through_partner": _indicator(rules.PARTNER_ORDER),
    "unscheduled": _indicator("first_start_ts IS NULL"),
    "lead_days": _log_transform(
        f"{seconds_between('created_ts', 'first_start_ts')} / 86400"
    ),
    "crew_size": _log_transform("workers"),
    "longest_hours": _log_transform("hours"),
}


def build_booking_features(bronze: Bronze, orders: DataFrame) -> DataFrame:
    """Build one feature row per distinct order, with its ``created_ts`` and ``order_status``.

    To avoid data leakage, uses only lines created no later than the order, and only line columns
    that do not change after booking.
    """
    orders = orders.filter("created_ts IS NOT NULL").select(
        "order_sfid",
        "created_ts",
        "order_status",
        "is_guaranteed",
        "long_distance",
        "affiliated_partner_sfid",
    )
    booking_times = orders.selectExpr(
        "order_sfid", "created_ts AS booked_ts"
    ).distinct()
    product_token = f"CAST(pmod(xxhash64(product_code), {PRODUCT_TOKENS}) AS STRING)"
    line_aggregates = (
        salted_join(bronze.lines, booking_times, "order_sfid", spread_by=LINE_ID)
        .filter("created_ts <= booked_ts")
        .select(
            "order_sfid",
            LINE_ID,
            "product_code",
            "workers",
            "estimated_duration",
            "start_ts",
        )
        .distinct()
        .groupBy("order_sfid")
        .agg(
            *named_columns(
                products=f"collect_set({product_token})",
                workers="sum(workers)",
                hours="max(estimated_duration)",
                first_start_ts="min(start_ts)",
            )
        )
    )
    return (
        orders.dropDuplicates(["order_sfid"])
        .join(line_aggregates, "order_sfid", "left")
        .select(
            "order_sfid",
            "created_ts",
            "order_status",
            *named_columns(products="coalesce(products, array())", **NUMERIC_FEATURES),
        )
    )


def score_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the predicted probability as ``risk`` to the output of ``build_booking_features``."""
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(features).select(*features.columns, risk)


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train and save a cancellation model, then score all orders in the holdout period."""
    bronze = Bronze.at(spark, data_dir)
    label_expr = (
        f"CASE WHEN {rules.CANCELLED} THEN true WHEN {rules.COMPLETED} THEN false END"
    )
    orders = build_booking_features(bronze, bronze.orders).selectExpr(
        "*", f"{label_expr} AS cancelled"
    )
    return _train_and_score(
        orders, "cancelled", "cancellation_risk", output_dir, holdout_start
    )


def damage_claim_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train and save a damage claim model, then score completed orders in the holdout period."""
    bronze = Bronze.at(spark, data_dir)
    completed_orders = flag_matches(
        build_booking_features(bronze, bronze.orders.filter(rules.COMPLETED)),
        damage_claims(bronze),
        "order_sfid",
        "had_claim",
        spread_by="created_ts",
        sample_from=bronze.orders,
    )
    return _train_and_score(
        completed_orders, "had_claim", "damage_claim_risk", output_dir, holdout_start
    )


def _train_and_score(
    orders: DataFrame,
    label_column: str,
    model_name: str,
    output_dir: str | None,
    holdout_start: date,
) -> DataFrame:
    orders = stage(orders)
    train_filter = before("created_ts", holdout_start)
    train_df = orders.filter(
        f"{train_filter} AND {label_column} IS NOT NULL"
    ).selectExpr("products", *NUMERIC_FEATURES, f"{_indicator(label_column)} AS label")
    # One dummy row per class lets the model fit even if the training data is missing a class.
    prior_df = orders.sparkSession.range(2, numPartitions=1).selectExpr(
        "array() AS products",
        *(f"0D AS {feature}" for feature in NUMERIC_FEATURES),
        "double(id) AS label",
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="products",
                outputCol="basket",
                numFeatures=NUM_PRODUCT_FEATURES,
            ),
            VectorAssembler(
                inputCols=[*NUMERIC_FEATURES, "basket"], outputCol="features"
            ),
            LogisticRegression(family="binomial", regParam=0.01, maxIter=50, tol=1e-5),
        ]
    )
    model = fit_and_save(
        pipeline, train_df.unionByName(prior_df), output_dir, model_name
    )
    scored_orders = score_risk(model, orders.filter(f"NOT {train_filter}"))
    return scored_orders.select("order_sfid", label_column, "risk")
