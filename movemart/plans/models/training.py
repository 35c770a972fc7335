"""Shared helpers for time-based train/holdout splits, model fitting and persistence."""

import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from movemart.sinks.folders import resolve_output_folder
from movemart.sinks.table import Table, publish

# Models are trained on data before this date and evaluated on data from this date onwards.
HOLDOUT_START = date(2024, 7, 1)


def before(ts_column: str, cutoff_date: date) -> str:
    """Return a SQL predicate for timestamps before the start of ``cutoff_date``."""
    return f"({ts_column} < TIMESTAMP_NTZ '{cutoff_date}')"


def fit_and_save(
    pipeline: Pipeline, train_df: DataFrame, output_dir: str | None, model_name: str
) -> PipelineModel:
    """Fit the pipeline, save it as a new version of ``model_name``, and mark it as current."""
    spark = train_df.sparkSession
    output_dir = resolve_output_folder(spark, output_dir)
    model = pipeline.fit(train_df)
    version_dir = f"models/{model_name}/{uuid.uuid4().hex}"
    model.save(f"{output_dir}/{version_dir}")
    publish(
        spark.sql(f"SELECT '{version_dir}' AS folder"),
        output_dir,
        f"models/{model_name}/current",
    )
    return model


def load_model(spark: SparkSession, output_dir: str, model_name: str) -> PipelineModel:
    """Load the most recently saved version of ``model_name`` from ``output_dir``."""
    version_dir = (
        Table(spark, f"{output_dir}/models/{model_name}/current").read().first().folder
    )
    return PipelineModel.load(f"{output_dir}/{version_dir}")
