"""Hash bucketing on one column, so that key lookups read only the matching partition folders."""

import math

from pyspark.sql import DataFrame, SparkSession

from movemart import files
from movemart.operators import skew

BUCKET_COLUMN = "bucket"
TARGET_BUCKET_BYTES = 64 * 1024 * 1024
MIN_BUCKETS = 16


def estimate_bucket_count(df: DataFrame) -> int:
    """Return a power of two that keeps buckets near ``TARGET_BUCKET_BYTES``, or 1 for a small input."""
    if skew.is_small(df):
        return 1
    size_bytes = skew.estimate_input_bytes(df)
    target_count = (
        0 if size_bytes >= skew.UNKNOWN_SIZE else size_bytes / TARGET_BUCKET_BYTES
    )
    return 2 ** math.ceil(math.log2(max(target_count, MIN_BUCKETS)))


def with_bucket(df: DataFrame, column: str, num_buckets: int) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and rebalance on it. Adaptive execution splits oversized buckets."""
    return df.selectExpr("*", _bucket_expr(column, num_buckets)).hint(
        "rebalance", BUCKET_COLUMN
    )


def get_bucket_ids(keys: DataFrame, column: str, num_buckets: int) -> list[int]:
    """Collect the distinct bucket ids for ``keys``. At most ``num_buckets`` ids are returned."""
    return [
        bucket
        for (bucket,) in keys.selectExpr(_bucket_expr(column, num_buckets))
        .distinct()
        .collect()
    ]


def list_bucket_folders(
    spark: SparkSession, folder: str, num_buckets: int, bucket_ids: list[int]
) -> list[str]:
    """List the subfolders for ``bucket_ids``, computed with ``num_buckets`` or a multiple of it."""
    bucket_pattern = ",".join(map(str, {bucket % num_buckets for bucket in bucket_ids}))
    return files.glob_paths(spark, f"{folder}/{BUCKET_COLUMN}={{{bucket_pattern}}}")


def _bucket_expr(column: str, num_buckets: int) -> str:
    return f"pmod(xxhash64({column}), {num_buckets}) AS {BUCKET_COLUMN}"
