"""Audience exports for downstream systems and user samples for cheaper analysis."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.defaults import LAST_LOADED_DAY
from adlog.feeds import EVENT_FEEDS
from adlog.functions.events import IS_CLICK
from adlog.functions.times import in_date_range
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.users import select_known_user_rows
from adlog.session import run_concurrently
from adlog.storage.scratch import create_result_folder
from adlog.storage.tables import Table


def get_audience_table(spark: SparkSession, path: str) -> Table:
    """Return the table of exported retargeting audiences, partitioned by advertiser."""
    schema = "advertiser_id INT, user_id STRING, engagements BIGINT, last_engaged TIMESTAMP_NTZ"
    return Table(spark, path, schema, partition_by=["advertiser_id"])


@query
def retargeting_audience_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    last_day: date = LAST_LOADED_DAY,
    days: int = 30,
) -> DataFrame:
    """Export the users who recently clicked or interacted but did not convert, per advertiser.

    Exporting to the same ``output`` overwrites the whole previous export, including advertisers no longer present.
    """
    data = Dataset(spark, folder)
    first_day = last_day - timedelta(days=days - 1)

    def select_recent_activity(
        facts: DataFrame, time_column: str, is_conversion: bool
    ) -> DataFrame:
        recent_facts = facts.filter(
            f"{in_date_range(time_column, first_day, last_day)} AND advertiser_id IS NOT NULL"
        )
        return select_known_user_rows(recent_facts, time_column).selectExpr(
            "advertiser_id",
            "user_id",
            f"{time_column} AS time",
            f"{is_conversion} AS is_conversion",
        )

    activity = [
        select_recent_activity(
            data.standard_on(first_day, last_day).filter(IS_CLICK),
            "event_date",
            is_conversion=False,
        ),
        select_recent_activity(data.rich, "interaction_date", is_conversion=False),
        select_recent_activity(data.conversions, "conversion_date", is_conversion=True),
    ]
    user_engagement = aggregate_by(
        stack(activity),
        ["advertiser_id", "user_id"],
        "count(*) AS engagements",
        "max(time) AS last_engaged",
        "bool_or(is_conversion) AS converted",
    )
    audience_table = get_audience_table(
        spark, output or create_result_folder(spark, "audiences")
    )
    audience_table.replace(
        user_engagement.filter("NOT converted").hint("rebalance", "advertiser_id")
    )
    return audience_table.read()


@query
def user_panel_sample(
    spark: SparkSession, folder: str, output: str | None = None, share: float = 0.1
) -> DataFrame:
    """Write the full histories of a deterministic sample of users and return row counts per sampled user.

    Sampling depends only on a hash of the user ID, so the same users are selected in every feed and every run.
    """
    data = Dataset(spark, folder)
    root = output or create_result_folder(spark, "panel")
    is_sampled = f"user_id <> '' AND shiftrightunsigned(xxhash64(lower(user_id)), 32) < {round(share * 2**32)}"
    panel = {
        feed: Table(spark, f"{root}/{feed.store_table}", feed.schema)
        for feed in EVENT_FEEDS
    }
    run_concurrently(
        spark,
        [
            partial(table.replace, data.facts(feed).filter(is_sampled))
            for feed, table in panel.items()
        ],
    )
    sampled_rows = stack(
        table.read().selectExpr("user_id", f"'{feed.name}' AS feed")
        for feed, table in panel.items()
    )
    return aggregate_by(
        sampled_rows,
        ["lower(user_id) AS user_id"],
        *(
            f"count_if(feed = '{feed.name}') AS {feed.name.lower()}_rows"
            for feed in EVENT_FEEDS
        ),
    )
