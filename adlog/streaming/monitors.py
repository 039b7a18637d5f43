"""Streaming monitors for impressions and clicks: campaign pacing, user frequency and click bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from adlog.functions.events import CLICKS, IMPRESSIONS, IS_CLICK, IS_TOUCH
from adlog.functions.times import from_seconds, hour_start, period_number, to_seconds
from adlog.operators.aggregates import aggregate_by
from adlog.operators.sequences import with_run_start
from adlog.storage.scratch import checkpoint
from adlog.storage.tables import KeyedTable
from adlog.streaming.sinks import Progress, upsert_changes

BURST_GAP_SECONDS = 60
BURST_CLICKS = 5


def get_hourly_delivery_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for ``track_hourly_delivery``."""
    schema = (
        "campaign_id INT, hour_start TIMESTAMP_NTZ, impressions BIGINT, clicks BIGINT"
    )
    return KeyedTable(spark, path, schema, key=["campaign_id", "hour_start"])


def track_hourly_delivery(
    events: DataFrame, table: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Maintain impression and click counts per campaign and clock hour."""
    touches_df = events.filter(IS_TOUCH).selectExpr(
        "*", f"{hour_start('event_date')} AS hour_start"
    )
    return upsert_changes(
        aggregate_by(touches_df, table.key, IMPRESSIONS, CLICKS), table, progress
    )


def get_user_frequency_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for ``track_user_frequency``."""
    schema = (
        "user_id STRING, campaign_id INT, impressions BIGINT, clicks BIGINT, "
        "first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, last_site_id INT"
    )
    return KeyedTable(spark, path, schema, key=["user_id", "campaign_id"])


def track_user_frequency(
    events: DataFrame, table: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Maintain an exposure profile per user and campaign, using constant state per key."""
    touches_df = events.filter(f"{IS_TOUCH} AND user_id <> ''").withColumn(
        "user_id", expr("lower(user_id)")
    )
    profiles_df = aggregate_by(
        touches_df,
        table.key,
        IMPRESSIONS,
        CLICKS,
        "min(event_date) AS first_seen",
        "max(event_date) AS last_seen",
        "max(struct(event_date, site_id)).site_id AS last_site_id",
    )
    return upsert_changes(profiles_df, table, progress)


class BurstAlerts:
    """Alerts on bursts of rapid clicks from a single IP address.

    The stream maintains one aggregate per IP and minute. After each micro-batch, the affected IPs are
    re-sessionized from those aggregates, so a late click can extend a burst or merge two. A superseded alert
    is retracted with a tombstone row whose ``clicks`` is null.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.minutes = KeyedTable(
            spark,
            f"{folder}/click_minutes",
            "ip STRING, period BIGINT, first_second BIGINT, last_second BIGINT, clicks BIGINT, advertisers ARRAY<INT>",
            key=["ip", "period"],
        )
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            "ip STRING, burst_start TIMESTAMP_NTZ, burst_end TIMESTAMP_NTZ, clicks BIGINT, advertisers BIGINT",
            key=["ip", "burst_start"],
        )

    def current(self) -> DataFrame:
        return self.alerts.read().filter("clicks IS NOT NULL")

    def track(self, events: DataFrame, progress: Progress) -> StreamingQuery:
        clicks_df = events.filter(f"{IS_CLICK} AND ip <> ''").selectExpr(
            "*", f"{to_seconds('event_date')} AS second"
        )
        minute_stats_df = aggregate_by(
            clicks_df,
            ["ip", f"{period_number('second', BURST_GAP_SECONDS)} AS period"],
            "min(second) AS first_second",
            "max(second) AS last_second",
            "count(*) AS clicks",
            "collect_set(advertiser_id) AS advertisers",
        )
        return progress.start(minute_stats_df, self._update, mode="update")

    def _update(self, updates_df: DataFrame, _: int) -> None:
        updates_df = checkpoint(updates_df)
        self.minutes.upsert(updates_df)
        affected_ips_df = updates_df.select("ip").distinct()
        bursts_df = _detect_bursts(
            self.minutes.read().join(affected_ips_df, "ip", "left_semi")
        )
        alerts_df = self.current().join(affected_ips_df, "ip", "left_semi")
        joined_df = bursts_df.join(
            alerts_df.selectExpr(*self.alerts.key, "clicks AS raised_clicks"),
            self.alerts.key,
            "full",
        )
        self.alerts.upsert(joined_df.filter("NOT clicks <=> raised_clicks"))


def _detect_bursts(minute_stats_df: DataFrame) -> DataFrame:
    exploded_df = with_run_start(minute_stats_df, ["ip"], BURST_GAP_SECONDS).selectExpr(
        "*", "posexplode(advertisers) AS (position, advertiser_id)"
    )
    sessions_df = aggregate_by(
        exploded_df,
        ["ip", f"{from_seconds('run_start')} AS burst_start"],
        f"{from_seconds('max(last_second)')} AS burst_end",
        "sum(clicks) FILTER (WHERE position = 0) AS clicks",
        "count(DISTINCT advertiser_id) AS advertisers",
    )
    return sessions_df.filter(f"clicks >= {BURST_CLICKS}")
