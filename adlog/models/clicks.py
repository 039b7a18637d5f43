"""Click probability prediction for impressions."""

from datetime import date, timedelta

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.functions.events import IS_CLICK, IS_IMPRESSION
from adlog.functions.times import MINUTE, period_number
from adlog.models.classifier import fit_predict_probability
from adlog.operators.aggregates import aggregate_by
from adlog.operators.users import select_user_touches
from adlog.storage.scratch import checkpoint

CLICK_WINDOW_SECONDS = 10 * MINUTE
FEATURES = ["advertiser_id", "campaign_id", "site_id", "entity_id", "placement_id"]
NUM_HASHED_FEATURES = 1 << 16
PRIOR_WEIGHT = 8.0


@query
def click_prediction(
    spark: SparkSession, folder: str, first_scored_day: date = date(2024, 5, 1)
) -> DataFrame:
    """Train on earlier impressions and predict the click probability of each later one.

    The model is a logistic regression on hashed ad and placement ids. Impressions with identical ids are
    pre-aggregated, so training iterates over a small table regardless of log size. Unseen ids contribute
    nothing to the prediction.
    """
    dataset = Dataset(spark, folder)
    train_df = aggregate_by(
        label_impressions(
            dataset.standard_on(last=first_scored_day - timedelta(days=1))
        ),
        [*FEATURES, "double(clicked) AS label"],
        "double(count(*)) AS weight",
    )
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    test_df = hasher.transform(
        label_impressions(dataset.standard_on(first=first_scored_day))
    )
    scored = fit_predict_probability(
        test_df, hasher.transform(checkpoint(train_df)), PRIOR_WEIGHT, standardize=False
    )
    return scored.selectExpr(
        "adv_table", "event_id", "event_date", "clicked", "probability"
    )


def label_impressions(standard_events: DataFrame) -> DataFrame:
    """Label each impression with ``clicked``: whether the user clicked that ad and placement within the click window.

    Events are bucketed into periods the length of the click window, so only two clicks need checking: the last
    in the impression's period and the first in the next.
    """
    join_key = ["user_id", "placement_id", "entity_id", "period"]
    touches = select_user_touches(standard_events).selectExpr(
        "*", f"{period_number('second', CLICK_WINDOW_SECONDS)} AS period"
    )
    clicks = aggregate_by(
        touches.filter(IS_CLICK).selectExpr("*", "explode(array(0, 1)) AS ahead"),
        [*join_key[:-1], "period - ahead AS period"],
        "max(if(ahead = 0, second, NULL)) AS last_click",
        "min(if(ahead = 1, second, NULL)) AS next_click",
    )
    impression_cols = ["adv_table", "event_id", "event_date", *FEATURES]
    impressions = touches.filter(IS_IMPRESSION).selectExpr(
        *impression_cols, "user_id", "period", "second"
    )
    clicked_expr = f"coalesce(last_click >= second OR next_click - second <= {CLICK_WINDOW_SECONDS}, false) AS clicked"
    return impressions.join(clicks, join_key, "left").selectExpr(
        *impression_cols, clicked_expr
    )
