"""Lookalike audiences: unreached users who resemble an advertiser's converters."""

import math

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.functions.events import IS_CLICK
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.joins import join_lookup
from adlog.operators.users import (
    USER_ADVERTISER_KEY,
    select_known_user_rows,
    select_user_conversions,
    select_user_touches,
)
from adlog.session import get_parallelism
from adlog.storage.scratch import checkpoint

# Pseudocount for additive smoothing, so that one or two converters cannot inflate a trait's lift.
SMOOTHING = 3
MIN_LIFT = 1.2
# The score of a user whose only trait has a lift of exactly MIN_LIFT.
MIN_SCORE = math.log(MIN_LIFT)


@query
def lookalike_audience(
    spark: SparkSession,
    folder: str,
    min_score: float = MIN_SCORE,
    audience_size: int = 0,
) -> DataFrame:
    """Score each advertiser's unreached users by behavioral similarity to its converters.

    A trait is an impression or click on a given site, or a type of rich-media interaction. An advertiser's
    signature is the set of traits clearly over-represented among its converters. A user's score is the summed
    log lift of their signature traits, divided by the square root of their total trait count; ``best_trait`` is
    the top contributor. Only user-advertiser pairs that share a trait are scored. All users scoring at least
    ``min_score`` are returned; setting ``audience_size`` keeps the top N per advertiser and adds their rank.
    """
    dataset = Dataset(spark, folder)
    interactions = select_known_user_rows(dataset.rich, "interaction_date")
    converters = select_user_conversions(dataset.conversions).selectExpr(
        *USER_ADVERTISER_KEY
    )
    trait_events = stack(
        [
            select_user_touches(dataset.standard).selectExpr(
                *USER_ADVERTISER_KEY,
                f"concat(if({IS_CLICK}, 'clicked on site ', 'seen on site '), site_id) AS trait",
            ),
            interactions.selectExpr(
                *USER_ADVERTISER_KEY,
                "concat('interaction ', coalesce(event_type_id, 0)) AS trait",
            ),
        ]
    )
    sole_advertiser_expr = "if(min(advertiser_id) = max(advertiser_id), min(advertiser_id), NULL) AS only_with"
    traits = aggregate_by(trait_events, ["user_id", "trait"], sole_advertiser_expr)
    traits = checkpoint(
        traits.selectExpr("*", "count(*) OVER (PARTITION BY user_id) AS traits")
    )

    signatures = aggregate_by(
        _compute_trait_weights(traits, converters.distinct()),
        ["trait"],
        "collect_list(struct(advertiser_id, weight)) AS takers",
    )
    scores = aggregate_by(
        join_lookup(traits, signatures, ["trait"]).selectExpr("*", "inline(takers)"),
        USER_ADVERTISER_KEY,
        "round(sum(weight) / sqrt(max(traits)), 9) AS score",
        "max(struct(weight, trait)).trait AS best_trait",
    )
    reached = stack(
        [
            select_known_user_rows(dataset.standard).selectExpr(*USER_ADVERTISER_KEY),
            interactions.selectExpr(*USER_ADVERTISER_KEY),
            converters,
        ]
    )
    candidates = scores.filter(f"score >= {min_score}").join(
        reached.distinct(), list(USER_ADVERTISER_KEY), "left_anti"
    )
    audience = candidates.select("advertiser_id", "user_id", "score", "best_trait")
    if not audience_size:
        return audience
    rank_expr = "row_number() OVER (PARTITION BY advertiser_id ORDER BY score DESC, user_id) AS audience_rank"
    return audience.selectExpr("*", rank_expr).filter(
        f"audience_rank <= {audience_size}"
    )


def _compute_trait_weights(traits: DataFrame, converters: DataFrame) -> DataFrame:
    """Return each advertiser's signature traits, with their log lift as ``weight``.

    A converter's trait is excluded if it comes only from the advertiser's own ads: it would reflect the media
    plan, and no unreached user could share it.
    """
    baseline = aggregate_by(
        traits, ["trait"], f"count(*) / {traits.count() or 1} AS usual_share"
    )
    # A shared user id can have every trait and every advertiser, so repartition before the explode to avoid skew.
    advertisers_by_user = aggregate_by(
        converters, ["user_id"], "collect_list(advertiser_id) AS advertisers"
    )
    converter_traits = traits.join(advertisers_by_user, "user_id").repartition(
        get_parallelism(traits.sparkSession), "user_id", "trait"
    )
    eligible_traits = converter_traits.selectExpr(
        "*", "explode(advertisers) AS advertiser_id"
    ).filter("NOT only_with <=> advertiser_id")
    counts = aggregate_by(
        eligible_traits, ["advertiser_id", "trait"], "count(*) AS observed"
    ).join(baseline, "trait")
    expected_expr = "usual_share * sum(observed) OVER (PARTITION BY advertiser_id)"
    trait_lifts = counts.selectExpr(
        "*", f"(observed + {SMOOTHING}) / ({expected_expr} + {SMOOTHING}) AS lift"
    )
    return trait_lifts.filter(f"lift >= {MIN_LIFT}").selectExpr(
        "advertiser_id", "trait", "ln(lift) AS weight"
    )
