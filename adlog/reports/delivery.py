"""Ad delivery, placement and revenue reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.functions.events import CLICKS, IMPRESSIONS, IS_IMPRESSION, IS_TOUCH, REVENUE
from adlog.functions.numbers import parse_digits
from adlog.functions.text import normalize_user_id, referrer_host
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.lookups import get_latest_rows
from adlog.storage.scratch import checkpoint

HIERARCHY = ("advertiser_id", "campaign_id", "site_id", "placement_id")
DISTINCT_USERS_EXPR = f"count(DISTINCT {normalize_user_id()}) AS users"


@query
def advertiser_daily_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily impressions, clicks, users and click-through rate per advertiser, across all its tables."""
    data = Dataset(spark, folder)
    daily = aggregate_by(
        data.standard,
        ["advertiser_id", "to_date(event_date) AS event_day"],
        IMPRESSIONS,
        CLICKS,
        f"count_if(NOT {IS_TOUCH}) AS other_events",
        DISTINCT_USERS_EXPR,
    )
    return daily.join(data.dictionary(), "advertiser_id", "left").selectExpr(
        "advertiser_id",
        "event_day",
        "advertiser_name",
        "impressions",
        "clicks",
        "other_events",
        "users",
        "try_divide(clicks, impressions) AS click_rate",
    )


@query
def campaign_site_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly delivery per campaign and site, using their current names."""
    data = Dataset(spark, folder)
    monthly = aggregate_by(
        data.standard.filter(IS_TOUCH),
        [
            "trunc(to_date(event_date), 'month') AS month_start",
            "campaign_id",
            "site_id",
        ],
        IMPRESSIONS,
        CLICKS,
    )
    latest_lookups = checkpoint(
        get_latest_rows(
            data.lookup_rows().filter("table_name IN ('Campaigns', 'Sites')")
        )
    )
    for dimension, table in (("campaign", "Campaigns"), ("site", "Sites")):
        lookup = latest_lookups.filter(f"table_name = '{table}'").selectExpr(
            "lookup_id", f"get(cells, 1) AS {dimension}_name"
        )
        monthly = monthly.join(
            lookup, expr(f"lookup_id = string({dimension}_id)"), "left"
        ).drop("lookup_id")
    return monthly.selectExpr(
        "month_start",
        "campaign_id",
        "site_id",
        "campaign_name",
        "site_name",
        "impressions",
        "clicks",
        "try_divide(impressions, sum(impressions) OVER (PARTITION BY month_start, campaign_id)) AS impression_share",
    )


@query
def campaign_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report delivery, rich-media interactions and conversions attributed by the ad server for each campaign."""
    data = Dataset(spark, folder)
    campaign_id_expr = f"coalesce({parse_digits('campaign_id', 9)}, 0) AS campaign_id"
    facts = [
        data.standard.selectExpr("campaign_id", "event_type_id"),
        data.rich.selectExpr(campaign_id_expr, "true AS is_interaction"),
        data.conversions.selectExpr(
            campaign_id_expr, "true AS is_conversion", "revenue"
        ),
    ]
    totals = aggregate_by(
        stack(facts),
        ["campaign_id"],
        IMPRESSIONS,
        CLICKS,
        "count(is_interaction) AS interactions",
        "count(is_conversion) AS conversions",
        REVENUE,
    )
    return totals.selectExpr(
        "*", "try_divide(1000 * double(revenue), impressions) AS revenue_per_mille"
    )


@query
def delivery_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up delivery and exact reach at every level from placement to the grand total."""
    user_totals = aggregate_by(
        Dataset(spark, folder).standard.filter(IS_TOUCH),
        [*HIERARCHY, f"{normalize_user_id()} AS viewer"],
        IMPRESSIONS,
        CLICKS,
    )
    rollup_totals = user_totals.rollup(*HIERARCHY).agg(
        expr(f"{len(HIERARCHY)} - bit_count(grouping_id()) AS depth"),
        expr("sum(impressions) AS impressions"),
        expr("sum(clicks) AS clicks"),
        expr("count(DISTINCT if(impressions > 0, viewer, NULL)) AS reach"),
    )
    return rollup_totals.selectExpr(
        "depth", *HIERARCHY, "impressions", "clicks", "reach"
    )


@query
def referrer_top_hosts(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Report each advertiser's top referrer hosts by impression count."""
    impressions = Dataset(spark, folder).standard.filter(IS_IMPRESSION)
    host_counts = aggregate_by(
        impressions,
        ["advertiser_id", f"coalesce({referrer_host('referrer')}, '(none)') AS host"],
        "count(*) AS impressions",
    )
    # Compute the totals outside the window so that Spark can apply the top-N limit in each task before the shuffle.
    top_hosts = host_counts.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY advertiser_id ORDER BY impressions DESC, host) AS host_rank",
    ).filter(f"host_rank <= {top}")
    totals = aggregate_by(impressions, ["advertiser_id"], "count(*) AS total")
    return top_hosts.join(totals, "advertiser_id").selectExpr(
        "advertiser_id",
        "host",
        "host_rank",
        "impressions",
        "impressions / total AS impression_share",
    )


@query
def conversion_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report conversions, quantity and revenue per advertiser, tag and day, with month-to-date revenue."""
    daily = aggregate_by(
        Dataset(spark, folder).conversions,
        [
            "coalesce(advertiser_id, 0) AS advertiser_id",
            "coalesce(conversion_tag_id, '') AS conversion_tag_id",
            "to_date(conversion_date) AS conversion_day",
        ],
        "count(*) AS conversions",
        DISTINCT_USERS_EXPR,
        "coalesce(sum(quantity), 0) AS quantity",
        REVENUE,
    )
    month_window = "PARTITION BY advertiser_id, conversion_tag_id, trunc(conversion_day, 'month') ORDER BY conversion_day"
    return daily.selectExpr(
        "*", f"sum(revenue) OVER ({month_window}) AS revenue_month_to_date"
    )
