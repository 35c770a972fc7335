"""Graph analyses of accounts and markets."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions.columns import named_columns
from movemart.operators.components import connected_components
from movemart.operators.joins import salted_join
from movemart.operators.pagerank import pagerank
from movemart.plans.reports.markets import aggregate_lanes
from movemart.sinks.folders import stage
from movemart.sources.bronze import Bronze


def account_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts transitively connected by shared logins to identify duplicate customers.

    Accounts are linked to their login's minimum account ID rather than pairwise, so a widely
    shared login, such as a kiosk's, adds only one edge per account.
    """
    orders = Bronze.at(spark, data_dir).orders.filter("account_sfid IS NOT NULL")
    logins = orders.select("account_uuid", "account_sfid").dropna()
    shared_logins = (
        logins.groupBy("account_uuid")
        .agg(
            *named_columns(
                anchor="min(account_sfid)",
                is_shared="min(account_sfid) < max(account_sfid)",
            )
        )
        .filter("is_shared")
    )
    edges = salted_join(logins, shared_logins, "account_uuid", spread_by="account_sfid")
    components = connected_components(
        edges.selectExpr("account_sfid AS a", "anchor AS b")
    )

    accounts = stage(
        orders.groupBy("account_sfid")
        .agg(*named_columns(orders="count(DISTINCT order_sfid)"))
        .join(components.toDF("account_sfid", "component"), "account_sfid", "left")
        .selectExpr(
            "account_sfid", "orders", "coalesce(component, account_sfid) AS component"
        )
    )
    clusters = accounts.groupBy("component").agg(
        *named_columns(
            cluster_sfid="min(account_sfid)",
            cluster_accounts="count(*)",
            cluster_orders="sum(orders)",
        )
    )
    members = salted_join(accounts, clusters, "component", spread_by="account_sfid")
    return members.drop("component", "orders")


def market_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by their long-run share of trucks, using PageRank weighted by trip count."""
    edges = aggregate_lanes(Bronze.at(spark, data_dir)).selectExpr(
        "start_market_code AS source", "end_market_code AS target", "trips AS weight"
    )
    return pagerank(edges).selectExpr(
        "node AS market_code",
        "weight_out AS trips_out",
        "weight_in AS trips_in",
        "share AS flow_share",
    )
