"""Input filtering by confirmation number for incremental builds of the mart."""

from pyspark.sql import DataFrame

from movemart.operators.joins import flag_matches, salted_join
from movemart.operators.sieve import BloomFilter
from movemart.operators.skew import fits_broadcast, is_small
from movemart.plans.facts.lines import LINE_ID, CONFIRMATION_NUMBER
from movemart.sinks.folders import stage
from movemart.sources.bronze import Bronze


def filter_by_confirmation_numbers(
    orders: DataFrame, confirmation_numbers: DataFrame
) -> DataFrame:
    """Return all orders with these confirmation numbers, since each contributes to the mart rows."""
    return salted_join(
        orders,
        confirmation_numbers,
        CONFIRMATION_NUMBER,
        "left_semi",
        spread_by="order_sfid",
    )


def scope_inputs_to_orders(bronze: Bronze, orders: DataFrame) -> Bronze:
    """Stage ``orders`` and their related rows, reading each large table once.

    To avoid shuffling the large tables, small key sets are broadcast directly and larger ones as
    Bloom filters. The few false positives match no order in the mart's joins.
    """
    orders = stage(orders)
    lines = _prefilter_by_keys(bronze.lines, orders.select("order_sfid"))
    slots = _prefilter_by_keys(
        bronze.slots, lines.select(LINE_ID), lines.select("order_product_uuid")
    )
    transactions = _prefilter_by_keys(
        bronze.transactions,
        orders.selectExpr("order_code AS order_uuid"),
        slots.select("job_slot_sfid"),
    )
    return bronze.replacing(
        bronze_order=orders,
        bronze_order_product=lines,
        bronze_job_slot=slots,
        bronze_transaction=transactions,
        bronze_case=_prefilter_by_keys(bronze.cases, orders.select("order_sfid")),
        bronze_order_review=_prefilter_by_keys(
            bronze.reviews, orders.selectExpr(f"{CONFIRMATION_NUMBER} AS order_code")
        ),
    )


def _prefilter_by_keys(df: DataFrame, *key_sets: DataFrame) -> DataFrame:
    """Keep rows that may match any of the single-column ``key_sets``; return small tables as is."""
    if is_small(df):
        return df
    flagged_df = df
    flag_columns = [f"matches_{keys.columns[0]}" for keys in key_sets]
    for keys, flag_column in zip(key_sets, flag_columns, strict=True):
        if (
            not fits_broadcast(keys)
            and (bloom_filter := BloomFilter(keys.dropna())).is_selective
        ):
            flagged_df = bloom_filter.flag(flagged_df, keys.columns, flag_column)
        else:
            flagged_df = flag_matches(
                flagged_df,
                keys,
                keys.columns[0],
                flag_column,
                spread_by=df.columns[0],
                sample_from=df,
            )
    return stage(flagged_df.filter(" OR ".join(flag_columns)).selectExpr(*df.columns))
