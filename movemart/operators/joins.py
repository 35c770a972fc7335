"""Equi-joins that handle skewed join keys on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from movemart.operators import skew

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    sample_from: DataFrame | skew.HotKeys | None = None,
) -> DataFrame:
    """Return ``df.join(lookup, on, how)``, salting the hot keys of ``df``.

    Rows with a hot key, including null, are distributed across tasks by a hash of ``spread_by``,
    and only that key's lookup rows are replicated to each. The salt is deterministic, so a retried
    task sends every row to the same partition. Skew among rows with equal ``spread_by`` values is
    left to adaptive query execution, which can split this join because both sides come directly
    from a shuffle. Sampling and salting are skipped if ``df`` is small or ``lookup`` can be
    broadcast.

    Hot keys are detected in a sample of ``sample_from``, which defaults to ``df``. Pass the
    underlying table when ``df`` is a stream or expensive to compute, or ``HotKeys`` to reuse a
    sample.
    """
    if how not in JOIN_TYPES:
        raise ValueError(
            f"Copying lookup rows would change a {how!r} join; use {JOIN_TYPES}."
        )
    join_keys = _as_list(on)
    sample_source = df if sample_from is None else sample_from
    has_shared_sample = isinstance(sample_source, skew.HotKeys)
    if skew.is_small(sample_source.rows if has_shared_sample else sample_source):
        return df.join(lookup, join_keys, how)
    if skew.fits_broadcast(lookup):
        return df.join(broadcast(lookup), join_keys, how)
    if how in ("left_semi", "left_anti"):
        # Duplicate keys do not affect the result, but would be replicated to every salt bucket.
        lookup = lookup.select(*join_keys).distinct()
    if has_shared_sample:
        hot_groups = sample_source.of(*join_keys)
    else:
        # Unless unmatched rows are kept, Spark drops null keys before the shuffle.
        shuffle_input = (
            sample_source
            if how in ("left", "left_anti")
            else sample_source.dropna(subset=join_keys)
        )
        hot_groups = skew.find_hot_groups(shuffle_input, join_keys)
    if not hot_groups:
        return df.join(lookup, join_keys, how)

    is_hot = skew.in_groups_condition(hot_groups, join_keys)
    bucket_counts_by_hash = ", ".join(
        f"{group.digest}L, {group.pieces}" for group in hot_groups
    )
    num_buckets = f"map({bucket_counts_by_hash})[{skew.key_hash_expr(join_keys)}]"
    salt_expr = (
        f"CAST(pmod({skew.key_hash_expr(_as_list(spread_by))}, {num_buckets}) AS INT)"
    )
    all_salts_expr = f"explode(sequence(0, if({is_hot}, {num_buckets} - 1, 0)))"
    return (
        df.selectExpr("*", f"if({is_hot}, {salt_expr}, 0) AS _piece")
        .join(
            lookup.selectExpr("*", f"{all_salts_expr} AS _piece"),
            [*join_keys, "_piece"],
            how,
        )
        .drop("_piece")
    )


def flag_matches(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    flag_col: str,
    *,
    spread_by: str | Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's ``on`` value exists in ``lookup``."""
    lookup_keys = lookup.select(on).distinct().selectExpr(on, "true AS _known")
    joined = salted_join(
        df, lookup_keys, on, "left", spread_by=spread_by, sample_from=sample_from
    )
    return joined.selectExpr("* EXCEPT (_known)", f"_known IS NOT NULL AS {flag_col}")


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
