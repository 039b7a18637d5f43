"""Short-term conversion propensity for reached users."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.functions.events import CLICKS, IMPRESSIONS
from adlog.functions.times import date_literal, time_literal
from adlog.models.classifier import fit_predict_probability
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.users import (
    USER_ADVERTISER_KEY,
    select_user_conversions,
    select_user_touches,
)
from adlog.storage.scratch import checkpoint

HISTORY_DAYS = 30
HORIZON_DAYS = 14
PRIOR_WEIGHT = 20.0

USER_WINDOW = "OVER (PARTITION BY user_id, periods_ago)"
FEATURES = {
    "exposure": "log1p(impressions)",
    "recent_exposure": "log1p(recent_impressions)",
    "clicking": "log1p(clicks)",
    "recent_clicking": "log1p(recent_clicks)",
    "silence": "ln(days_silent)",
    "is_customer": "double(conversions > 0)",
    "user_exposure": f"log1p(sum(impressions) {USER_WINDOW})",
    "user_clicking": f"log1p(sum(clicks) {USER_WINDOW})",
    "user_converting": f"log1p(sum(conversions) {USER_WINDOW})",
    "user_silence": f"ln(min(days_silent) {USER_WINDOW})",
}


@query
def conversion_propensity(
    spark: SparkSession, folder: str, as_of: date = date(2024, 5, 18)
) -> DataFrame:
    """Predict the two-week conversion probability of users reached in the 30 days before ``as_of``.

    A logistic regression is trained on snapshots taken every two weeks over the full history, whose labels are
    known by ``as_of``. The returned ``converted`` column is the actual outcome and does not affect the score.
    """
    snapshots = checkpoint(_build_feature_snapshots(Dataset(spark, folder), as_of))
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(snapshots)
    train_df = assembled.filter("periods_ago > 0").selectExpr(
        "features", "double(converted) AS label", "1D AS weight"
    )
    scored = fit_predict_probability(
        assembled.filter("periods_ago = 0"), train_df, PRIOR_WEIGHT
    )
    return scored.selectExpr(*USER_ADVERTISER_KEY, "converted", "probability AS score")


def _build_feature_snapshots(dataset: Dataset, as_of: date) -> DataFrame:
    """Build features and labels for each reached user-advertiser pair at ``as_of`` and each earlier snapshot date."""
    touches = dataset.standard_on(last=as_of - timedelta(days=1))
    conversions = dataset.conversions.filter(
        f"conversion_date < {time_literal(as_of + timedelta(days=HORIZON_DAYS))}"
    )
    event_dfs = [
        select_user_touches(touches).selectExpr(
            *USER_ADVERTISER_KEY, "event_day", "event_type_id"
        ),
        select_user_conversions(conversions).selectExpr(
            *USER_ADVERTISER_KEY, "event_day", "true AS is_conversion"
        ),
    ]
    daily_counts = aggregate_by(
        stack(event_dfs),
        [*USER_ADVERTISER_KEY, "event_day"],
        IMPRESSIONS,
        CLICKS,
        "count(is_conversion) AS conversions",
    )
    # Explode each day into only the few snapshots whose lookback window or prediction horizon includes it.
    days_ago = f"datediff({date_literal(as_of)}, event_day)"
    min_periods_ago = (
        f"greatest(ceil(({days_ago} - {HISTORY_DAYS}) / {HORIZON_DAYS}), 0)"
    )
    max_periods_ago = f"ceil({days_ago} / {HORIZON_DAYS})"
    snapshot_days = daily_counts.selectExpr(
        "*", f"explode(sequence({min_periods_ago}, {max_periods_ago})) AS periods_ago"
    )
    days_with_age = snapshot_days.selectExpr(
        "*", f"{days_ago} - periods_ago * {HORIZON_DAYS} AS age"
    )
    snapshot_stats = aggregate_by(
        days_with_age,
        [*USER_ADVERTISER_KEY, "periods_ago"],
        *(
            f"sum(if(age > 0, {name}, 0)) AS {name}"
            for name in ("impressions", "clicks", "conversions")
        ),
        *(
            f"sum(if(age BETWEEN 1 AND 7, {name}, 0)) AS recent_{name}"
            for name in ("impressions", "clicks")
        ),
        "min(age) FILTER (WHERE age > 0 AND impressions + clicks > 0) AS days_silent",
        "bool_or(age <= 0 AND conversions > 0) AS converted",
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    snapshots = snapshot_stats.selectExpr(
        *USER_ADVERTISER_KEY, "periods_ago", "converted", *feature_exprs
    )
    return snapshots.filter("silence IS NOT NULL")
