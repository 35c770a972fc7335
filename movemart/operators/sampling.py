"""Exact, deterministic stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from movemart.operators.ordered import group_total, row_number, scan


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, downsample_factor: int, seed: int
) -> DataFrame:
    """Sample exactly one in ``downsample_factor`` rows, rounded up, from every stratum.

    Rows are ranked by a hash of ``seed`` and their unique ``key``, so the sample does not depend on
    input order. Adds the ``stratum_size`` and the sampling ``weight``.
    """
    sample_size = f"(stratum_size + {downsample_factor - 1}) DIV {downsample_factor}"
    ranked = scan(
        df,
        strata,
        [f"xxhash64({seed}L, {key})", key],
        _draw=row_number(),
        stratum_size=group_total(),
    )
    return ranked.filter(f"_draw <= {sample_size}").selectExpr(
        "* EXCEPT (_draw)", f"stratum_size / ({sample_size}) AS weight"
    )
