"""Two-week forecast of daily impressions per advertiser."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.functions.events import IS_IMPRESSION
from adlog.functions.times import date_literal
from adlog.operators.aggregates import aggregate_by
from adlog.storage.scratch import checkpoint

SHARE_HALF_LIFE_DAYS = 10


@query
def delivery_forecast(
    spark: SparkSession,
    folder: str,
    as_of: date = date(2024, 5, 18),
    days: int = 14,
    history_weeks: int = 8,
) -> DataFrame:
    """Forecast each advertiser's daily impressions starting at ``as_of``, alongside the actuals.

    Daily counts for small advertisers are too noisy to estimate trend or weekly seasonality, so the forecast is
    top-down: the overall total is forecast from the last ``history_weeks`` and allocated by recent share.
    """
    start_date = date_literal(as_of)
    impressions = (
        Dataset(spark, folder)
        .standard_on(last=as_of + timedelta(days=days - 1))
        .filter(IS_IMPRESSION)
    )
    day_expr = f"datediff(to_date(event_date), {start_date}) AS day"
    actuals = checkpoint(
        aggregate_by(impressions, ["advertiser_id", day_expr], "count(*) AS actual")
    )
    past_actuals = actuals.filter("day < 0")
    history = np.zeros(7 * history_weeks)
    for offset, total in aggregate_by(
        past_actuals.filter(f"day >= -{len(history)}"), ["day"], "sum(actual)"
    ).collect():
        history[offset] = total

    weights = 0.5 ** (np.arange(len(history), 0, -1) / SHARE_HALF_LIFE_DAYS)
    scale_factors = forecast_daily_totals(history, days) / (weights @ history or 1)
    weighted_expr = f"sum(if(day >= -{len(history)}, actual * pow(0.5, -day / {SHARE_HALF_LIFE_DAYS}), 0)) AS weighted"
    factor_literals = ", ".join(f"double({factor:.17e})" for factor in scale_factors)
    advertisers = aggregate_by(past_actuals, ["advertiser_id"], weighted_expr)
    advertiser_days = advertisers.selectExpr(
        "*", f"posexplode(array({factor_literals})) AS (day, factor)"
    )
    return advertiser_days.join(actuals, ["advertiser_id", "day"], "left").selectExpr(
        "advertiser_id",
        f"{start_date} + day AS event_day",
        "coalesce(actual, 0) AS actual",
        "weighted * factor AS forecast",
    )


def forecast_daily_totals(history: np.ndarray, days: int) -> np.ndarray:
    """Forecast daily totals as a linear trend times a weekday factor. ``history`` must cover whole weeks.

    The factors, slope and level are all medians, which makes them robust to outages and duplicate deliveries.
    """
    weeks = history.reshape(-1, 7)
    weekly_medians = np.median(weeks, axis=1)
    if np.count_nonzero(weekly_medians) < 3:
        return np.full(days, history[-14:].mean())
    weekday_factors = np.median(
        weeks[weekly_medians > 0] / weekly_medians[weekly_medians > 0, None], axis=0
    )

    train_days = np.arange(np.flatnonzero(history)[0], len(history))
    train_days = train_days[weekday_factors[train_days % 7] > 0]
    deseasonalized = history[train_days] / weekday_factors[train_days % 7]
    half = len(train_days) // 2
    slope = np.median(
        (deseasonalized[-half:] - deseasonalized[:half])
        / (train_days[-half:] - train_days[:half])
    )
    forecast_days = len(history) + np.arange(days)
    level = np.median((deseasonalized - slope * train_days)[-14:])
    return (
        np.maximum(level + slope * forecast_days, 0)
        * weekday_factors[forecast_days % 7]
    )
