"""User journey reports: sessions, timelines, conversion paths and funnels."""

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.feeds import CONVERSION, RICH, STANDARD
from adlog.functions.events import CLICKS, IS_CLICK, IS_IMPRESSION, REVENUE
from adlog.functions.times import DAY, MINUTE, from_seconds, period_number
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.sequences import (
    after,
    before,
    split_skewed_keys,
    with_run_start,
    with_running_aggregates,
)
from adlog.operators.users import (
    USER_ADVERTISER_KEY,
    build_converter_histories,
    select_known_user_rows,
    select_user_conversions,
    select_user_impressions,
    select_user_touches,
)
from adlog.storage.scratch import checkpoint, create_result_folder
from adlog.storage.tables import Table

# (feed, ID column) pairs, in the order used to break ties between rows in the same second.
TIMELINE_FEEDS = (
    (STANDARD, "event_id"),
    (RICH, "event_id"),
    (CONVERSION, "conversion_id"),
)
TIMELINE_SCHEMA = (
    "user_id STRING, step_no BIGINT, feed STRING, event_time TIMESTAMP_NTZ, record_id STRING, "
    "advertiser_id INT, event_type_id TINYINT, gap_seconds BIGINT"
)

PERIOD_KEY = ["user_id", "period"]
PERIOD_MEASURES = (
    "min(second) AS first_second",
    "max(second) AS last_second",
    "count(*) AS events",
    CLICKS,
    "min(struct(second, site_id)).site_id AS entry_site_id",
)
SESSION_KEY = ["user_id", "run_start"]
SESSION_MEASURES = (
    f"{from_seconds('run_start')} AS session_start",
    f"{from_seconds('max(last_second)')} AS session_end",
    "sum(events) AS events",
    "sum(clicks) AS clicks",
)
ENTRY_SITE_EXPR = "min_by(entry_site_id, first_second) AS entry_site_id"


@query
def user_sessions(
    spark: SparkSession, folder: str, gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize each user's ad events, ending a session after more than ``gap_seconds`` of inactivity."""
    events = select_known_user_rows(Dataset(spark, folder).standard).selectExpr(
        "user_id",
        f"{period_number('second', gap_seconds)} AS period",
        "second",
        "event_type_id",
        "site_id",
    )
    non_skewed, skewed = split_skewed_keys(events, ["user_id"])
    sessions = _sessionize(non_skewed, gap_seconds)
    return (
        sessions
        if skewed is None
        else sessions.unionByName(_sessionize_skewed_users(skewed, gap_seconds))
    )


def _sessionize(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize events with a single shuffle. Each user's events must fit in one task."""
    periods = aggregate_by(
        events.repartition("user_id"),
        PERIOD_KEY,
        *PERIOD_MEASURES,
        "collect_set(site_id) AS sites",
    )
    site_count_expr = (
        "bigint(size(array_distinct(flatten(collect_list(sites))))) AS sites"
    )
    sessionized = with_run_start(periods, ["user_id"], gap_seconds)
    return aggregate_by(
        sessionized, SESSION_KEY, *SESSION_MEASURES, site_count_expr, ENTRY_SITE_EXPR
    ).drop("run_start")


def _sessionize_skewed_users(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize skewed users, windowing over scalar per-period aggregates and counting sites separately."""
    sessionized = checkpoint(
        with_run_start(
            aggregate_by(events, PERIOD_KEY, *PERIOD_MEASURES), ["user_id"], gap_seconds
        )
    )
    visits = (
        events.select(*PERIOD_KEY, "site_id").distinct().join(sessionized, PERIOD_KEY)
    )
    site_counts = aggregate_by(visits, SESSION_KEY, "count(DISTINCT site_id) AS sites")
    return (
        aggregate_by(sessionized, SESSION_KEY, *SESSION_MEASURES, ENTRY_SITE_EXPR)
        .join(site_counts, SESSION_KEY)
        .drop("run_start")
    )


@query
def user_timeline(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Union the three feeds into a numbered timeline per user and write it to a table for journey analysis."""
    dataset = Dataset(spark, folder)
    steps = stack(
        select_known_user_rows(dataset.facts(feed), feed.time_column).selectExpr(
            "user_id",
            "second",
            f"{rank} AS feed_rank",
            f"{id_column} AS record_id",
            "advertiser_id",
            "event_type_id",
        )
        for rank, (feed, id_column) in enumerate(TIMELINE_FEEDS, start=1)
    )
    numbered = with_running_aggregates(
        steps,
        key=["user_id"],
        ties=["feed_rank", "event_type_id", "record_id", "advertiser_id"],
        earlier_steps=before("sum", "1"),
        previous_second=before("max", "second"),
    )
    feed_names = ", ".join(f"'{feed.name}'" for feed, _ in TIMELINE_FEEDS)
    timeline = Table(
        spark, output or create_result_folder(spark, "timeline"), TIMELINE_SCHEMA
    )
    timeline.replace(
        numbered.selectExpr(
            "*",
            "earlier_steps + 1 AS step_no",
            f"elt(feed_rank, {feed_names}) AS feed",
            f"{from_seconds('second')} AS event_time",
            "second - previous_second AS gap_seconds",
        )
    )
    return timeline.read()


@query
def conversion_paths(
    spark: SparkSession, folder: str, lookback_days: int = 30, path_length: int = 5
) -> DataFrame:
    """Count the site sequences that lead to conversions. Each touch is attributed only to the next conversion."""
    dataset = Dataset(spark, folder)
    histories = with_running_aggregates(
        build_converter_histories(dataset.standard, dataset.conversions),
        key=USER_ADVERTISER_KEY,
        ties=["is_conversion", "site_id"],
        goal=after("min", "if(is_conversion, struct(second, conversion_id), NULL)"),
        following=after("min", "struct(second, is_conversion, site_id)"),
    )
    # Collapse consecutive touches on the same site to the last one. Keep conversion rows to preserve empty paths.
    is_path_step = f"NOT following.site_id <=> site_id AND goal.second - second <= {lookback_days * DAY}"
    steps = histories.filter(f"is_conversion OR {is_path_step}").selectExpr(
        "coalesce(conversion_id, goal.conversion_id) AS path_id",
        "advertiser_id",
        "second",
        "site_id",
        "revenue",
    )
    recency_expr = "row_number() OVER (PARTITION BY path_id ORDER BY second DESC, site_id DESC NULLS FIRST)"
    paths = aggregate_by(
        steps.selectExpr("*", f"{recency_expr} AS recency").filter(
            f"recency <= {path_length + 1}"
        ),
        ["path_id", "advertiser_id"],
        "sort_array(collect_list(struct(recency, string(site_id) AS site)), false).site AS sites",
        "max(revenue) AS revenue",
    )
    site_path_expr = "array_join(sites, '>') AS site_path"
    return aggregate_by(
        paths, ["advertiser_id", site_path_expr], "count(*) AS conversions", REVENUE
    )


@query
def advertiser_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count users per advertiser at each stage of the ordered funnel: impression, click, conversion."""
    dataset = Dataset(spark, folder)
    touches = select_user_touches(dataset.standard)
    reached_users = checkpoint(
        aggregate_by(
            touches,
            USER_ADVERTISER_KEY,
            f"min(if({IS_IMPRESSION}, second, NULL)) AS shown",
            f"bool_or({IS_CLICK}) AS has_clicks",
        ).filter("shown IS NOT NULL")
    )
    clicks = (
        touches.filter(IS_CLICK)
        .selectExpr(*USER_ADVERTISER_KEY, "second")
        .join(reached_users.filter("has_clicks"), list(USER_ADVERTISER_KEY))
    )
    funnel_stages = [
        reached_users,
        clicks.filter("second >= shown").selectExpr(
            *USER_ADVERTISER_KEY, "second AS clicked"
        ),
        select_user_conversions(dataset.conversions).selectExpr(
            *USER_ADVERTISER_KEY, "second AS converted"
        ),
    ]
    user_funnels = aggregate_by(
        stack(funnel_stages),
        USER_ADVERTISER_KEY,
        "min(shown) AS shown",
        "min(clicked) AS clicked",
        "max(converted) AS converted",
    )
    return aggregate_by(
        user_funnels.filter("shown IS NOT NULL"),
        ["advertiser_id"],
        "count(*) AS reached",
        "count(clicked) AS clicked",
        "count_if(converted >= clicked) AS click_converted",
        "count_if(converted >= shown) - count_if(converted >= clicked) AS view_converted",
    )


@query
def frequency_to_conversion(
    spark: SparkSession, folder: str, top_frequency: int = 20
) -> DataFrame:
    """Compute the first-conversion rate by impression frequency, to help choose a frequency cap."""
    dataset = Dataset(spark, folder)
    first_conversions = aggregate_by(
        select_user_conversions(dataset.conversions),
        USER_ADVERTISER_KEY,
        "min(second) AS first_conversion",
    )
    impressions = select_user_impressions(dataset.standard).selectExpr(
        *USER_ADVERTISER_KEY, "second"
    )
    user_frequencies = aggregate_by(
        impressions.join(first_conversions, list(USER_ADVERTISER_KEY), "left"),
        USER_ADVERTISER_KEY,
        "count_if(first_conversion IS NULL OR second <= first_conversion) AS seen",
        "count(first_conversion) > 0 AS converted",
    )
    frequency_buckets = aggregate_by(
        user_frequencies.filter("seen > 0"),
        ["advertiser_id", f"int(least(seen, {top_frequency})) AS frequency"],
        "count(*) AS users",
        "count_if(converted) AS converters",
    )
    cumulative_users_expr = (
        "sum(users) OVER (PARTITION BY advertiser_id ORDER BY frequency DESC)"
    )
    return frequency_buckets.selectExpr(
        "*", f"converters / {cumulative_users_expr} AS conversion_rate"
    )
