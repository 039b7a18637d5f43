"""Fraud reports that identify non-billable traffic and conversions."""

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.functions.events import CLICKS, IMPRESSIONS, IS_CLICK, IS_IMPRESSION
from adlog.functions.times import HOUR, MINUTE, period_number
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.joins import bloom_prefilter
from adlog.operators.sequences import before, with_running_aggregates
from adlog.operators.users import select_known_user_rows, select_user_touches
from adlog.storage.scratch import checkpoint

FRAUD_RULES = {
    "burst": "peak_events >= 10",
    "click_heavy": "clicks >= 5 AND clicks > impressions",
    "many_ips": "ips >= 5",
}


@query
def invalid_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Flag users whose daily activity suggests a bot or proxy, so that their traffic can be disputed."""
    events = select_known_user_rows(Dataset(spark, folder).standard)
    user_day_key = ["user_id", "event_day"]
    # Pre-aggregate by second to cap each window partition at 86,400 rows, regardless of event volume.
    per_second = aggregate_by(
        events, [*user_day_key, "second"], IMPRESSIONS, CLICKS, "count(*) AS events"
    )
    minute_window = (
        f"PARTITION BY user_id, event_day ORDER BY second RANGE {MINUTE - 1} PRECEDING"
    )
    activity = aggregate_by(
        per_second.selectExpr("*", f"sum(events) OVER ({minute_window}) AS recent"),
        user_day_key,
        "sum(impressions) AS impressions",
        "sum(clicks) AS clicks",
        "max(recent) AS peak_events",
    )
    ip_counts = aggregate_by(
        events, user_day_key, "count(DISTINCT nullif(ip, '')) AS ips"
    )
    reasons_expr = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in FRAUD_RULES.items()
    )
    return (
        activity.join(ip_counts, user_day_key)
        .filter(" OR ".join(f"({condition})" for condition in FRAUD_RULES.values()))
        .selectExpr(
            *user_day_key,
            "impressions",
            "clicks",
            "ips",
            "peak_events",
            f"array_compact(array({reasons_expr})) AS reasons",
        )
    )


@query
def double_fired_conversions(
    spark: SparkSession, folder: str, within_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Find conversions that a page reload fired again with a new ID, which key-based deduplication misses."""
    # Wrap the columns in a struct for null-safe comparison.
    conversions = select_known_user_rows(
        Dataset(spark, folder).conversions, "conversion_date"
    ).selectExpr(
        "user_id",
        "struct(advertiser_id, conversion_tag_id, order_id, revenue) AS sale",
        "second",
        "conversion_id",
    )
    with_previous = with_running_aggregates(
        conversions,
        ["user_id", "sale"],
        ["conversion_id"],
        previous=before("max", "struct(second, conversion_id)"),
    )
    duplicate_candidates = with_previous.selectExpr(
        "conversion_id",
        "previous.conversion_id AS previous_id",
        "second - previous.second AS gap_seconds",
        "sale.revenue",
    )
    return duplicate_candidates.filter(f"gap_seconds <= {within_seconds}")


@query
def click_impression_match(
    spark: SparkSession, folder: str, within_seconds: int = HOUR
) -> DataFrame:
    """Match each click to the user's latest impression of the same ad and placement, keeping unmatched clicks."""
    standard = Dataset(spark, folder).standard
    match_key = ["user_id", "placement_id", "entity_id"]
    touches = select_user_touches(standard).selectExpr(
        "*", f"{period_number('second', within_seconds)} AS period"
    )
    click_periods = touches.filter(IS_CLICK).selectExpr(
        *match_key, "explode(array(period - 1, period)) AS period"
    )
    click_columns = ["adv_table", "event_id", "event_date"]
    candidates = bloom_prefilter(
        touches, click_periods, [*match_key, "period"]
    ).selectExpr(*match_key, *click_columns, "second", "event_type_id")
    with_last_impression = with_running_aggregates(
        checkpoint(candidates),
        match_key,
        ties=["event_type_id"],
        shown=before("max", f"if({IS_IMPRESSION}, struct(second, event_id), NULL)"),
    )
    within_lookback = f"second - shown.second <= {within_seconds}"
    matched = with_last_impression.filter(IS_CLICK).selectExpr(
        *click_columns,
        f"if({within_lookback}, shown.event_id, NULL) AS impression_id",
        f"if({within_lookback}, second - shown.second, NULL) AS delay_seconds",
    )
    return stack(
        [
            matched,
            standard.filter(f"{IS_CLICK} AND user_id = ''").selectExpr(*click_columns),
        ]
    )
