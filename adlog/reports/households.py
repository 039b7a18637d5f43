"""Household reports that group user IDs by shared IP address."""

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.operators.aggregates import aggregate_by
from adlog.operators.components import connected_components
from adlog.operators.joins import join_lookup
from adlog.operators.users import select_known_user_rows
from adlog.storage.scratch import checkpoint


@query
def household_components(
    spark: SparkSession, folder: str, gateway_users: int = 10
) -> DataFrame:
    """Group users into households using connected components over shared IP addresses.

    An IP with more than ``gateway_users`` users is treated as a gateway and creates no edges. The household ID
    is the smallest user ID in the component.
    """
    user_ips = checkpoint(
        select_known_user_rows(Dataset(spark, folder).standard)
        .selectExpr("user_id", "ip")
        .distinct()
    )
    # One user over the threshold is enough to detect a gateway, and Spark applies this limit before the shuffle.
    rank_expr = "row_number() OVER (PARTITION BY ip ORDER BY user_id) AS place"
    edges = (
        user_ips.filter("ip <> ''")
        .selectExpr("*", rank_expr)
        .filter(f"place <= {gateway_users + 1}")
        .selectExpr(
            "*",
            "min(user_id) OVER (PARTITION BY ip) AS first",
            "max(place) OVER (PARTITION BY ip) AS users",
        )
        .filter(f"users <= {gateway_users}")
    )
    labels = connected_components(edges.selectExpr("user_id AS a", "first AS b"))
    households = aggregate_by(
        labels, ["label"], "min(node) AS household_id", "count(*) AS household_size"
    )
    members = join_lookup(labels, households, ["label"]).withColumnRenamed(
        "node", "user_id"
    )
    return (
        user_ips.select("user_id")
        .distinct()
        .join(members, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(household_id, user_id) AS household_id",
            "coalesce(household_size, 1) AS household_size",
        )
    )
