"""Incremental conversions per campaign, estimated from observational logs without a control group."""

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.functions.events import IS_IMPRESSION
from adlog.functions.times import DAY, period_number
from adlog.operators.aggregates import aggregate_by
from adlog.operators.sequences import before, with_running_aggregates
from adlog.operators.users import union_touches_and_conversions, select_user_impressions
from adlog.storage.scratch import checkpoint

RESPONSE_DAYS = 7
SEASON_DAYS = 28
VISIT_KEY = ["user_id", "day_no"]


@query
def exposure_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each campaign's incremental conversions by comparing exposed visits with similar unexposed ones.

    A visit is a day on which a user saw any ad. Each conversion is attributed to the user's latest visit in the
    preceding week. Visits are stratified by season, impression count and the user's number of prior visits, using
    coarsened exact matching (Iacus, King and Porro, 2012). Unexposed visits are never materialized per campaign;
    their metrics are the stratum totals minus the exposed totals.

    ``matched_visits`` counts the exposed visits with at least one control, and the other metrics cover only those.
    Targeting on unobserved confounders still counts as lift, so treat the result as an upper estimate.
    """
    dataset = Dataset(spark, folder)
    exposures = aggregate_by(
        select_user_impressions(dataset.standard),
        [
            "user_id",
            f"{period_number('second', DAY)} AS day_no",
            "advertiser_id",
            "campaign_id",
        ],
        "count(*) AS impressions",
    )
    visit_rank_expr = "dense_rank() OVER (PARTITION BY user_id ORDER BY day_no)"
    stratum_expr = (
        f"struct(day_no DIV {SEASON_DAYS} AS season, floor(log2(impressions)) AS busyness, "
        f"floor(log2({visit_rank_expr})) AS loyalty) AS stratum"
    )
    visits = checkpoint(
        aggregate_by(
            exposures, VISIT_KEY, "sum(impressions) AS impressions"
        ).selectExpr(*VISIT_KEY, stratum_expr)
    )
    responses = checkpoint(
        _count_visit_conversions(dataset.standard, dataset.conversions)
    )

    agg_templates = [
        "sum(conversions) AS {0}conversions",
        "sum(double(conversions) * conversions) AS {0}squares",
    ]
    exposed = aggregate_by(
        exposures.join(visits, VISIT_KEY)
        .join(responses, [*VISIT_KEY, "advertiser_id"], "left")
        .fillna({"conversions": 0}),
        ["advertiser_id", "campaign_id", "stratum"],
        "count(*) AS visits",
        *(template.format("") for template in agg_templates),
    )
    stratum_visits = aggregate_by(visits, ["stratum"], "count(*) AS all_visits")
    stratum_responses = aggregate_by(
        responses.join(visits, VISIT_KEY),
        ["advertiser_id", "stratum"],
        *(template.format("all_") for template in agg_templates),
    )
    weighted_strata = (
        exposed.join(stratum_visits, "stratum")
        .join(stratum_responses, ["advertiser_id", "stratum"], "left")
        .selectExpr("*", "try_divide(visits, all_visits - visits) AS control_weight")
    )
    campaign_stats = aggregate_by(
        weighted_strata,
        ["advertiser_id", "campaign_id"],
        "sum(visits) AS exposed_visits",
        "sum(if(control_weight IS NULL, 0, visits)) AS matched_visits",
        "sum(if(control_weight IS NULL, 0, conversions)) AS conversions",
        "sum(control_weight * coalesce(all_conversions - conversions, 0)) AS expected_conversions",
        "sqrt(sum(squares + pow(control_weight, 2) * coalesce(all_squares - squares, 0))) AS standard_error",
    )
    return campaign_stats.selectExpr(
        "* EXCEPT (standard_error)",
        "conversions - expected_conversions AS incremental_conversions",
        "standard_error",
        "try_divide(conversions, expected_conversions) - 1 AS lift",
    )


def _count_visit_conversions(
    standard_events: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Count attributed conversions per visit and advertiser."""
    events = with_running_aggregates(
        union_touches_and_conversions(
            standard_events.filter(IS_IMPRESSION), conversions
        ),
        key=["user_id"],
        ties=["is_conversion"],
        last_seen=before("max", "if(is_conversion, NULL, second)"),
    )
    return aggregate_by(
        events.filter(f"is_conversion AND second - last_seen <= {RESPONSE_DAYS * DAY}"),
        ["user_id", f"{period_number('last_seen', DAY)} AS day_no", "advertiser_id"],
        "count(*) AS conversions",
    )
