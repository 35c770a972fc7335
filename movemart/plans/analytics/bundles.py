"""Market basket analysis of products that are frequently ordered together."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.columns import named_columns
from movemart.operators.joins import salted_join
from movemart.sinks.folders import stage
from movemart.sources.bronze import Bronze

MIN_SUPPORT_PERCENT = 1
MIN_ORDERS = 2
BUNDLE_SCHEMA = (
    "bundle STRING, products BIGINT, orders BIGINT, support DOUBLE, lift DOUBLE"
)


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product sets that appear in at least 1% of orders, as candidates for new packages.

    ``lift`` is the ratio of a set's observed support to its expected support under independence.
    Infrequent products cannot be in a frequent itemset, so they are filtered out before baskets
    are collected. This bounds the basket size even for orders with very many lines.
    """
    lines = Bronze.at(spark, data_dir).lines.filter(rules.ACTIVE_LINE)
    items = lines.select("order_sfid", "product_code").dropna()
    order_count = items.select("order_sfid").distinct().count()
    min_orders = max(MIN_ORDERS, math.ceil(order_count * MIN_SUPPORT_PERCENT / 100))
    frequent_products = stage(
        items.groupBy("product_code").count().filter(f"count >= {min_orders}")
    )
    baskets = stage(
        salted_join(
            items,
            frequent_products,
            "product_code",
            "left_semi",
            spread_by="order_sfid",
        )
        .groupBy("order_sfid")
        .agg(*named_columns(items="collect_set(product_code)"))
        .select("items")
    )
    if not (basket_count := baskets.count()):
        return spark.createDataFrame([], BUNDLE_SCHEMA)
    # FP-growth uses ceil(minSupport * basket_count); subtracting 0.5 makes that exactly min_orders.
    model = FPGrowth(minSupport=(min_orders - 0.5) / basket_count).fit(baskets)
    return _with_lift(stage(model.freqItemsets), order_count)


def _with_lift(itemsets: DataFrame, order_count: int) -> DataFrame:
    item_support = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS product_code", f"freq / {order_count} AS own_support"
    )
    return (
        itemsets.filter("size(items) > 1")
        .selectExpr(
            "sort_array(items) AS codes", "freq", "explode(items) AS product_code"
        )
        .join(item_support, "product_code")
        .groupBy("codes", "freq")
        .agg(*named_columns(products="count(*)", expected="exp(sum(ln(own_support)))"))
        .selectExpr(
            "array_join(codes, ' + ') AS bundle",
            "products",
            "freq AS orders",
            f"freq / {order_count} AS support",
            f"freq / {order_count} / expected AS lift",
        )
    )
