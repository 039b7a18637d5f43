"""Select known users' activity from the fact tables, in the schema shared by the per-user analyses."""

from pyspark.sql import DataFrame

from adlog.functions.events import IS_IMPRESSION, IS_TOUCH
from adlog.functions.times import to_seconds
from adlog.operators.aggregates import stack
from adlog.operators.joins import bloom_prefilter_if_small

# Composite key for a user's activity with one advertiser.
USER_ADVERTISER_KEY = ("user_id", "advertiser_id")


def select_known_user_rows(
    facts: DataFrame, time_column: str = "event_date"
) -> DataFrame:
    """Keep rows with a ``user_id``, lowercase it, and derive ``second`` and ``event_day`` from ``time_column``."""
    return facts.filter("user_id <> ''").selectExpr(
        "lower(user_id) AS user_id",
        "* EXCEPT (user_id)",
        f"{to_seconds(time_column)} AS second",
        f"to_date({time_column}) AS event_day",
    )


def select_user_impressions(standard_events: DataFrame) -> DataFrame:
    return select_known_user_rows(standard_events.filter(IS_IMPRESSION))


def select_user_touches(standard_events: DataFrame) -> DataFrame:
    return select_known_user_rows(standard_events.filter(IS_TOUCH))


def select_user_conversions(conversions: DataFrame) -> DataFrame:
    """Return the conversions that have both a user and an advertiser."""
    return select_known_user_rows(
        conversions.filter("advertiser_id IS NOT NULL"), "conversion_date"
    )


def union_touches_and_conversions(
    standard_events: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Union touches and conversions. Ordering by ``is_conversion`` puts touches first within the same second."""
    touch_columns = [
        "event_type_id",
        "event_id",
        "adv_table",
        "campaign_id",
        "site_id",
        "entity_id",
    ]
    conversion_columns = ["conversion_id", "revenue", "winner_entity_id"]
    return stack(
        [
            select_user_touches(standard_events).selectExpr(
                *USER_ADVERTISER_KEY, "second", "false AS is_conversion", *touch_columns
            ),
            select_user_conversions(conversions).selectExpr(
                *USER_ADVERTISER_KEY,
                "second",
                "true AS is_conversion",
                *conversion_columns,
            ),
        ]
    )


def build_converter_histories(
    standard_events: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Union touches and conversions, dropping most touches of user-advertiser pairs that never convert.

    Touches are prefiltered only when ``conversions`` is small enough for a Bloom filter.
    """
    return union_touches_and_conversions(
        bloom_prefilter_if_small(
            standard_events, conversions, ["lower(user_id)", "advertiser_id"]
        ),
        conversions,
    )
