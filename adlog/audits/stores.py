"""Audits of stored events: cross-table duplicates and daily volume anomalies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.defaults import LAST_LOADED_DAY
from adlog.functions.times import date_literal
from adlog.operators.aggregates import aggregate_by

BASELINE_WEEKS = 5
MIN_BASELINE = 5


@query
def cross_table_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find events that the view double-counts because they exist in multiple advertiser tables."""
    events = aggregate_by(
        Dataset(spark, folder).standard,
        ["lower(event_id) AS event_id", "event_date"],
        "sort_array(collect_set(adv_table)) AS adv_tables",
        "count(*) AS copies",
        "min(advertiser_id) = max(advertiser_id) AS same_advertiser",
    )
    return events.filter("size(adv_tables) > 1")


@query
def volume_anomalies(
    spark: SparkSession, folder: str, last_day: date = LAST_LOADED_DAY
) -> DataFrame:
    """Flag days when an advertiser's event count is under a third of or over twice its trailing same-weekday median."""
    daily_counts = aggregate_by(
        Dataset(spark, folder).standard,
        ["advertiser_id", "to_date(event_date) AS day"],
        "count(*) AS events",
    )
    # Fan out each daily count to the later days whose baseline includes it. This also adds rows for days with no events.
    lagged_counts = daily_counts.selectExpr(
        "*", f"explode(sequence(0, {BASELINE_WEEKS})) AS weeks_ago"
    )
    lag_exprs = [
        f"sum(if(weeks_ago = {week}, events, 0))" for week in range(BASELINE_WEEKS + 1)
    ]
    counts_with_baseline = aggregate_by(
        lagged_counts,
        ["advertiser_id", "date_add(day, 7 * weeks_ago) AS event_day"],
        f"{lag_exprs[0]} AS events",
        f"sort_array(array({', '.join(lag_exprs[1:])}))[{BASELINE_WEEKS // 2}] AS baseline",
    )
    direction = "CASE WHEN 3 * events < baseline THEN 'drop' WHEN events > 2 * baseline THEN 'spike' END"
    return counts_with_baseline.selectExpr("*", f"{direction} AS direction").filter(
        f"direction IS NOT NULL AND baseline >= {MIN_BASELINE} AND event_day <= {date_literal(last_day)}"
    )
