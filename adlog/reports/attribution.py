"""Attribution of conversions to the ads and sites that preceded them.

These models avoid joining conversions to touches: a user with a million of each would produce a trillion pairs.
"""

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.functions.events import IS_CLICK, IS_IMPRESSION, REVENUE
from adlog.functions.numbers import parse_digits
from adlog.functions.times import DAY, WEEK, period_number
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.chains import GOAL, START, compute_absorption_probabilities
from adlog.operators.joins import bloom_prefilter_if_small
from adlog.operators.sequences import after, before, with_running_aggregates
from adlog.operators.users import (
    USER_ADVERTISER_KEY,
    build_converter_histories,
    union_touches_and_conversions,
    select_user_conversions,
)
from adlog.storage.scratch import checkpoint

LOOKBACK_DAYS = 30

# The time frame key for multi-touch attribution, and the row roles in tie-break order for equal timestamps.
FRAME_KEY = (*USER_ADVERTISER_KEY, "frame")
OWN_TOUCH, CONVERSION, LENT_TOUCH = 0, 1, 2


def attribute_last_touch(
    standard: DataFrame, conversions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return every conversion with its attributed touch (``winner``), ``touch_type`` and ``lag_seconds``.

    The attributed touch is the latest click for the same user and advertiser within the lookback window,
    falling back to the latest impression.
    """
    touch_struct = (
        "struct(second, event_id, adv_table, campaign_id, site_id, entity_id)"
    )
    histories = with_running_aggregates(
        build_converter_histories(standard, conversions),
        key=USER_ADVERTISER_KEY,
        ties=["is_conversion"],
        click=before("max", f"if({IS_CLICK}, {touch_struct}, NULL)"),
        impression=before("max", f"if({IS_IMPRESSION}, {touch_struct}, NULL)"),
    )
    has_click, has_impression = (
        f"second - {kind}.second <= {lookback_days * DAY}"
        for kind in ("click", "impression")
    )
    conversion_columns = [
        "conversion_id",
        "advertiser_id",
        "revenue",
        "winner_entity_id",
    ]
    attributed = histories.filter("is_conversion").selectExpr(
        *conversion_columns,
        "second",
        f"CASE WHEN {has_click} THEN 'click' WHEN {has_impression} THEN 'impression' ELSE 'none' END AS touch_type",
        f"CASE WHEN {has_click} THEN click WHEN {has_impression} THEN impression END AS winner",
    )
    unattributable = conversions.filter("user_id = '' OR advertiser_id IS NULL")
    return stack(
        [
            attributed.selectExpr(
                "* EXCEPT (second)", "second - winner.second AS lag_seconds"
            ),
            unattributable.selectExpr(*conversion_columns, "'none' AS touch_type"),
        ]
    )


@query
def last_touch_attribution(
    spark: SparkSession, folder: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Attribute each conversion to the user's last click for that advertiser, falling back to the last impression."""
    data = Dataset(spark, folder)
    return attribute_last_touch(
        data.standard, data.conversions, lookback_days
    ).selectExpr(
        "conversion_id",
        "revenue",
        "touch_type",
        "winner.event_id",
        "winner.campaign_id",
        "winner.site_id",
        "winner.entity_id",
        "lag_seconds",
    )


@query
def winner_agreement(
    spark: SparkSession, folder: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Reconcile the ad server's attribution of each conversion with the last touch in the logs."""
    data = Dataset(spark, folder)
    attributions = attribute_last_touch(
        data.standard, data.conversions, lookback_days
    ).selectExpr(
        "*",
        f"{parse_digits('winner_entity_id', 9)} AS by_server",
        "winner.entity_id AS by_log",
    )
    verdict_expr = """CASE WHEN by_server = by_log THEN 'same'
                      WHEN by_server <> by_log THEN 'different'
                      WHEN by_server IS NOT NULL THEN 'server_only'
                      WHEN by_log IS NOT NULL THEN 'log_only'
                      ELSE 'neither' END AS verdict"""
    return aggregate_by(
        attributions,
        ["coalesce(advertiser_id, 0) AS advertiser_id", verdict_expr],
        "count(*) AS conversions",
        REVENUE,
    )


@query
def conversion_lag(
    spark: SparkSession, folder: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Report the time from the attributed click or impression to conversion, to help choose attribution windows."""
    data = Dataset(spark, folder)
    group_columns = ["advertiser_id", "touch_type"]
    # Compute exact quantiles from a histogram, which has at most one row per group and second of the lookback window.
    histogram = aggregate_by(
        attribute_last_touch(data.standard, data.conversions, lookback_days).filter(
            "touch_type <> 'none'"
        ),
        [*group_columns, "lag_seconds"],
        "count(*) AS times",
    ).selectExpr(
        "*",
        "sum(times) OVER (PARTITION BY advertiser_id, touch_type ORDER BY lag_seconds) AS so_far",
        "sum(times) OVER (PARTITION BY advertiser_id, touch_type) AS total",
    )
    return aggregate_by(
        histogram,
        group_columns,
        "sum(times) AS conversions",
        "min(lag_seconds) FILTER (WHERE 2 * so_far >= total) AS median_seconds",
        "min(lag_seconds) FILTER (WHERE 10 * so_far >= 9 * total) AS p90_seconds",
        f"sum(if(lag_seconds <= {DAY}, times, 0)) AS within_day",
        f"sum(if(lag_seconds <= {WEEK}, times, 0)) AS within_week",
    )


@query
def multi_touch_attribution(
    spark: SparkSession, folder: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Split each conversion across the sites of the preceding touches, using linear and time-decay attribution.

    Events are bucketed into frames as long as the lookback window, and each touch is copied into the next frame
    as a ``LENT_TOUCH``. A conversion's touches are then its frame's original touches up to its offset, plus the
    copied touches from its offset onward, which takes two running sums. Two more running sums in the opposite
    direction allocate the credit to the touches. No subtraction is used, so large revenues cannot cause
    floating-point cancellation errors in small ones.
    """
    data = Dataset(spark, folder)
    frame_seconds = lookback_days * DAY
    # Time decay with a one-week half-life: the weight doubles each week, relative to the start of the row's frame.
    weight_expr = (
        f"pow(2, (second - if(role = {LENT_TOUCH}, {frame_seconds}, 0)) / {WEEK})"
    )
    touch_credits = checkpoint(
        _with_touch_credits(_assign_time_frames(data, frame_seconds), weight_expr)
    )

    credit_columns = ("even_share", "share_per_weight", "even_revenue")
    cumulative_credits = with_running_aggregates(
        touch_credits,
        FRAME_KEY,
        ["role"],
        **{f"{name}_before": before("sum", name) for name in credit_columns},
        **{f"{name}_after": after("sum", name) for name in credit_columns},
    )
    linear_credit, credit_per_weight, revenue = (
        f"if(role = {OWN_TOUCH}, {name}_after, {name}_before)"
        for name in credit_columns
    )
    return aggregate_by(
        cumulative_credits.filter(f"role <> {CONVERSION}"),
        ["advertiser_id", "site_id"],
        f"sum({linear_credit}) AS linear_conversions",
        f"sum({credit_per_weight} * {weight_expr}) AS decay_conversions",
        f"sum({revenue}) AS linear_revenue",
    )


@query
def markov_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's removal effect: the relative drop in an advertiser's conversion probability without it.

    A journey is a user's sequence of sites for one advertiser up to the first conversion. Journeys are never
    materialized: each touch only looks up the previous site, and the transition counts form one Markov chain
    per advertiser.
    """
    data = Dataset(spark, folder)
    steps = with_running_aggregates(
        union_touches_and_conversions(data.standard, data.conversions),
        key=USER_ADVERTISER_KEY,
        ties=["is_conversion", "site_id"],
        converted_before=before("min", "if(is_conversion, second, NULL)"),
        previous=before("max", "if(is_conversion, NULL, struct(second, site_id))"),
    ).filter("converted_before IS NULL AND NOT (is_conversion AND previous IS NULL)")
    transitions = aggregate_by(
        steps,
        [
            "advertiser_id AS chain",
            f"coalesce(previous.site_id, {START}) AS source",
            f"coalesce(site_id, {GOAL}) AS target",
        ],
        "count(*) AS times",
    )
    # A site's outgoing count equals its incoming count, so non-converting journeys need no explicit final transition.
    state_expr = (
        f"explode(if(source = {START}, array(source, target), array(target))) AS state"
    )
    outgoing_counts = aggregate_by(
        transitions.selectExpr("*", state_expr),
        ["chain", "state AS source"],
        "sum(times) AS departures",
    )
    transition_probs = transitions.join(
        outgoing_counts, ["chain", "source"]
    ).selectExpr("*", "times / departures AS chance")
    return compute_absorption_probabilities(transition_probs).selectExpr(
        "chain AS advertiser_id",
        "int(state) AS site_id",
        "overall AS base_probability",
        "avoiding AS probability_without",
        "1 - try_divide(avoiding, overall) AS removal_effect",
    )


def _assign_time_frames(data: Dataset, frame_seconds: int) -> DataFrame:
    """Bucket rows into time frames, with ``second`` as the offset. Most frames without a conversion are pruned."""
    role_expr = f"explode(if(is_conversion, array({CONVERSION}), array({OWN_TOUCH}, {LENT_TOUCH}))) AS role"
    events = union_touches_and_conversions(data.standard, data.conversions)
    framed_events = events.selectExpr("*", role_expr).selectExpr(
        *USER_ADVERTISER_KEY,
        f"{period_number('second', frame_seconds)} + int(role = {LENT_TOUCH}) AS frame",
        f"pmod(second, {frame_seconds}) AS second",
        "role",
        "is_conversion",
        "site_id",
        "revenue",
    )
    conversion_frames = select_user_conversions(data.conversions).selectExpr(
        *USER_ADVERTISER_KEY, f"{period_number('second', frame_seconds)} AS frame"
    )
    return bloom_prefilter_if_small(framed_events, conversion_frames, FRAME_KEY)


def _with_touch_credits(framed_events: DataFrame, weight_expr: str) -> DataFrame:
    """Add per-touch credit to conversions, dropping conversions without touches and touches that earn no credit."""
    running_totals = with_running_aggregates(
        framed_events,
        FRAME_KEY,
        ["role"],
        own_count=before("sum", f"if(role = {OWN_TOUCH}, 1, NULL)"),
        own_weight=before("sum", f"if(role = {OWN_TOUCH}, {weight_expr}, NULL)"),
        conversions_before=before("sum", "if(is_conversion, 1, NULL)"),
        lent_count=after("sum", f"if(role = {LENT_TOUCH}, 1, NULL)"),
        lent_weight=after("sum", f"if(role = {LENT_TOUCH}, {weight_expr}, NULL)"),
        conversions_after=after("sum", "if(is_conversion, 1, NULL)"),
    )
    match_count_expr = f"""CASE role WHEN {OWN_TOUCH} THEN conversions_after
                             WHEN {LENT_TOUCH} THEN conversions_before
                             ELSE own_count + lent_count END"""
    return running_totals.filter(f"{match_count_expr} > 0").selectExpr(
        *FRAME_KEY,
        "second",
        "role",
        "site_id",
        "if(is_conversion, 1 / (own_count + lent_count), NULL) AS even_share",
        "if(is_conversion, 1 / (own_weight + lent_weight), NULL) AS share_per_weight",
        "if(is_conversion, double(revenue) / (own_count + lent_count), NULL) AS even_revenue",
    )
