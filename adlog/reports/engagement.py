"""Engagement reports for rich-media and video ads."""

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.functions.events import IS_IMPRESSION
from adlog.functions.numbers import parse_digits
from adlog.operators.aggregates import aggregate_by

DWELL_SECONDS = parse_digits("interaction_duration", 4)

# Values of event_type_id in the Rich feed that mark video playback progress.
VIDEO_START = 4
VIDEO_QUARTILE_EVENTS = {
    "reached_25": 5,
    "reached_50": 6,
    "reached_75": 7,
    "completed": 8,
}

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000


@query
def rich_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of impressions that led to an interaction, and the total dwell time, for each ad."""
    data = Dataset(spark, folder)
    impressions = (
        data.standard.filter(f"{IS_IMPRESSION} AND event_id <> ''")
        .selectExpr("entity_id", "lower(event_id) AS event_id")
        .distinct()
    )
    interaction_totals = aggregate_by(
        data.rich,
        ["lower(event_id) AS event_id"],
        "count(*) AS interactions",
        f"sum({DWELL_SECONDS}) AS dwell",
    )
    return aggregate_by(
        impressions.join(interaction_totals, "event_id", "left"),
        ["entity_id"],
        "count(*) AS impressions",
        "count(interactions) AS engaged",
        "coalesce(sum(interactions), 0) AS interactions",
        "coalesce(sum(dwell), 0) AS dwell_seconds",
    ).selectExpr("*", "engaged / impressions AS engagement_rate")


@query
def video_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Report each video's completion funnel. A later quartile implies earlier ones, even if their events are missing."""
    video_events = Dataset(spark, folder).rich.filter(
        f"event_type_id BETWEEN {VIDEO_START} AND {VIDEO_QUARTILE_EVENTS['completed']} AND video_asset_id <> ''"
    )
    plays = aggregate_by(
        video_events,
        ["video_asset_id", "lower(event_id)", "lower(user_id)"],
        "max(event_type_id) AS progress",
    )
    return aggregate_by(
        plays,
        ["video_asset_id"],
        "count(*) AS plays",
        *(
            f"count_if(progress >= {event_type_id}) AS {name}"
            for name, event_type_id in VIDEO_QUARTILE_EVENTS.items()
        ),
    ).selectExpr("*", "completed / plays AS completion_rate")


@query
def approx_dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 interaction durations per rich-media ad."""
    durations = Dataset(spark, folder).rich.selectExpr(
        "entity_id", f"{DWELL_SECONDS} AS seconds"
    )
    quantiles = aggregate_by(
        durations.filter("entity_id IS NOT NULL AND seconds IS NOT NULL"),
        ["entity_id"],
        "count(*) AS interactions",
        f"approx_percentile(seconds, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS quantiles",
    )
    return quantiles.selectExpr(
        "entity_id",
        "interactions",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS p99_seconds",
    )
