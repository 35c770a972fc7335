"""Regression model for the billable hours of an order line."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from movemart.functions.clock import date_of
from movemart.functions.columns import cast_decimals_to_double, named_columns
from movemart.plans.facts.lines import LINE_ID
from movemart.plans.models.training import HOLDOUT_START, before, fit_and_save
from movemart.sources.bronze import Bronze

# Categorical features are hashed, so null and unseen values need no special handling.
FEATURES = {
    "product": "product_code",
    "market": "start_market_code",
    "leaves_market": "CAST(start_market_code != end_market_code AS STRING)",
    "crew_size": "CAST(workers AS STRING)",
    "weekday": f"CAST(weekday({date_of('start_ts')}) AS STRING)",
    "start_hour": "CAST(hour(start_ts) AS STRING)",
    "log_estimate": "ln(estimated_duration)",
}


def build_line_features(lines: DataFrame) -> DataFrame:
    """Return features and both durations for each distinct line with a crew and estimated hours."""
    crew_lines = lines.filter("workers > 0 AND estimated_duration > 0")
    duration_columns = ["estimated_duration", "billable_duration"]
    return crew_lines.select(
        LINE_ID, *duration_columns, *named_columns(**FEATURES)
    ).distinct()


def predict_hours(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return the line ID, durations and ``predicted_duration`` per ``build_line_features`` row."""
    return cast_decimals_to_double(
        model.transform(features).selectExpr(
            LINE_ID,
            "estimated_duration",
            "billable_duration",
            "estimated_duration * exp(prediction) AS predicted_duration",
        )
    )


def billable_hours_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train and save a model of the billed-to-estimated ratio, then predict holdout line hours."""
    lines = Bronze.at(spark, data_dir).lines
    train_filter = before("created_ts", holdout_start)
    train_df = build_line_features(
        lines.filter(f"{train_filter} AND billable_duration > 0")
    ).selectExpr(*FEATURES, "ln(billable_duration) - log_estimate AS label")
    # A dummy row with label 0 (an exact estimate) lets the model fit before anything is billed.
    prior_df = spark.sql("SELECT 0D AS label")
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(FEATURES), outputCol="features", numFeatures=1024
            ),
            # The normal equation solver needs one pass over the training data, regardless of size.
            LinearRegression(solver="normal", regParam=0.005),
        ]
    )
    train_df = train_df.unionByName(prior_df, allowMissingColumns=True)
    model = fit_and_save(pipeline, train_df, output_dir, "billable_hours")
    return predict_hours(
        model, build_line_features(lines.filter(f"NOT {train_filter}"))
    )
