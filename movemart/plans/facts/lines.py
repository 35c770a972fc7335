"""Order lines joined to orders and products, the basis for all line-level facts.

Facts are reported per confirmation number, which several orders may share. Unless a job states
otherwise, duplicate source rows are counted, and duplicate order or product rows fan out the
matching lines. The corrected mart deduplicates its inputs before computing the same facts.
"""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.clock import descending_sort_key
from movemart.functions.columns import cast_decimals_to_double, named_columns
from movemart.operators.joins import salted_join
from movemart.operators.ordered import OrderedGroups, nulls_last, running_sum
from movemart.operators.repeat import repeat_rows
from movemart.operators.rollup import ChildAggregation, roll_up
from movemart.operators.skew import fits_broadcast, stage_unless_small
from movemart.sinks.table import publish
from movemart.sources.bronze import Bronze

CONFIRMATION_NUMBER = "confirmation_number"
HAS_CONFIRMATION_NUMBER = f"{CONFIRMATION_NUMBER} IS NOT NULL"
LINE_ID = "order_product_sfid"
PARTNER_ID = "affiliated_partner_sfid"


def select_order_headers(bronze: Bronze) -> DataFrame:
    """Select the order columns required by line-level facts."""
    return bronze.orders.selectExpr(
        "order_sfid", CONFIRMATION_NUMBER, "order_status", PARTNER_ID
    )


def with_product(bronze: Bronze, lines: DataFrame) -> DataFrame:
    """Add ``product_name`` and ``family``, which are null for codes missing from the catalogue."""
    catalogue = bronze.products.selectExpr(
        "product_code", "name AS product_name", "family"
    )
    return salted_join(
        lines,
        catalogue,
        "product_code",
        "left",
        spread_by=LINE_ID,
        sample_from=bronze.line_sample,
    )


def get_lines_with_family(bronze: Bronze) -> DataFrame:
    """Left join lines to the product catalogue, adding ``family`` and ``is_first_listing``.

    Each line appears once per matching catalogue row. Measures that do not depend on the catalogue
    can share this scan by filtering on ``is_first_listing``.
    """
    listings = (
        bronze.products.groupBy("product_code")
        .agg(*named_columns(families="sort_array(collect_list(struct(family)))"))
        .selectExpr("product_code", "posexplode(families.family) AS (listing, family)")
    )
    salt_options = {"spread_by": LINE_ID, "sample_from": bronze.line_sample}
    if fits_broadcast(bronze.products):
        lines = bronze.lines.join(listings.hint("broadcast"), "product_code", "left")
    else:
        lines = salted_join(
            bronze.lines, listings, "product_code", "left", **salt_options
        )
    return lines.selectExpr(
        "* EXCEPT (listing)", "coalesce(listing, 0) = 0 AS is_first_listing"
    )


def with_order_header(bronze: Bronze, lines: DataFrame) -> DataFrame:
    """Join lines to their order headers, dropping lines with no matching order."""
    headers = select_order_headers(bronze)
    return salted_join(
        lines, headers, "order_sfid", spread_by=LINE_ID, sample_from=bronze.line_sample
    )


@lru_cache(maxsize=1)
def matched_lines(bronze: Bronze) -> DataFrame:
    """Return lines that have a matching order, enriched with order header and product columns.

    The plan is memoized so that facts in the same job sample the lines for hot keys only once.
    """
    return with_order_header(bronze, with_product(bronze, bronze.lines))


def aggregate_by_confirmation_number(
    bronze: Bronze, required: ChildAggregation, *optional: ChildAggregation
) -> DataFrame:
    """Roll up measures from rows keyed by ``order_sfid`` to one row per confirmation number."""
    headers = select_order_headers(bronze)
    sample = bronze.order_sample
    return roll_up(
        headers,
        "order_sfid",
        CONFIRMATION_NUMBER,
        required,
        *optional,
        sample_from=sample,
    )


def order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each line with its order details, product details and booked amount."""
    lines = matched_lines(Bronze.at(spark, data_dir)).selectExpr(
        LINE_ID,
        "order_sfid",
        CONFIRMATION_NUMBER,
        "order_status",
        PARTNER_ID,
        "product_code",
        "product_name",
        "family",
        "order_product_status",
        "package_quote_uuid",
        "created_ts",
        f"{rules.BOOKED_AMOUNT} AS booked_amount",
        f"coalesce({rules.LEGACY_NUMBER}, false) AS is_legacy",
    )
    return publish(cast_decimals_to_double(lines), output_dir, "order_lines")


def product_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line and address, ranked within its order by scheduled start and end.

    ``start_rn`` counts from the earliest start (nulls last) and ``end_rn`` from the latest end
    (nulls first). Lines are ranked by a running sum of their row counts and expanded afterwards,
    which keeps the address rows out of the sorts.
    """
    bronze = Bronze.at(spark, data_dir)
    output_cols = [
        "product_code",
        "start_market_code",
        "end_market_code",
        "start_ts",
        "end_ts",
    ]
    lines = (
        with_order_header(bronze, bronze.lines)
        .groupBy(LINE_ID, CONFIRMATION_NUMBER, *output_cols)
        .count()
        .join(_count_addresses_per_line(bronze), LINE_ID, "left")
        .selectExpr(
            LINE_ID,
            CONFIRMATION_NUMBER,
            *output_cols,
            "count * coalesce(addresses, 1) AS copies",
        )
    )
    lines = stage_unless_small(lines)
    by_start = OrderedGroups(
        lines, [CONFIRMATION_NUMBER], [*nulls_last("start_ts"), LINE_ID]
    )
    by_end = OrderedGroups(
        lines, [CONFIRMATION_NUMBER], [descending_sort_key("end_ts"), LINE_ID]
    )
    ranked = by_start.scan(lines, last_start_rn=running_sum("copies"))
    ranked = by_end.scan(ranked, values_from=lines, last_end_rn=running_sum("copies"))
    return repeat_rows(
        ranked, "copies", "copy", spread_by=[LINE_ID], counts_from=lines
    ).selectExpr(
        CONFIRMATION_NUMBER,
        *output_cols,
        "last_start_rn - copies + copy AS start_rn",
        "last_end_rn - copies + copy AS end_rn",
    )


def _count_addresses_per_line(bronze: Bronze) -> DataFrame:
    """Count addresses per line: each link counts once per location row, or once if unmatched."""
    duplicate_locations = (
        bronze.locations.groupBy("location_sfid").count().filter("count > 1")
    )
    links = salted_join(
        bronze.line_locations,
        duplicate_locations,
        "location_sfid",
        "left",
        spread_by=LINE_ID,
    )
    return links.groupBy(LINE_ID).agg(
        *named_columns(addresses="sum(coalesce(count, 1))")
    )
