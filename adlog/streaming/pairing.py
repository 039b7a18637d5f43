"""Join rich-media interactions to their impressions, regardless of arrival order or lateness.

With unbounded lateness, Spark's stream-stream join would keep every impression in its state store. Instead,
past rows are stored in a table partitioned by day, and each micro-batch reads only its own and adjacent days.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adlog.functions.events import IS_IMPRESSION
from adlog.functions.times import HOUR, date_literal, period_number, to_seconds
from adlog.operators.aggregates import stack
from adlog.operators.joins import bloom_prefilter
from adlog.storage.events import DayPartitionedTable
from adlog.storage.tables import Table
from adlog.streaming.sinks import Progress, append_idempotently

MAX_DELAY_SECONDS = HOUR


class InteractionPairs:
    """Matched impression-interaction pairs and the join state needed to match later arrivals."""

    def __init__(self, spark: SparkSession, folder: str):
        self.pairs = Table(
            spark,
            f"{folder}/pairs",
            "event_id STRING, user_id STRING, interaction_date TIMESTAMP_NTZ, interaction_type TINYINT, "
            "adv_table STRING, site_id INT, referrer STRING, delay_seconds BIGINT",
        )
        self.seen = DayPartitionedTable(
            spark,
            f"{folder}/seen",
            "is_impression BOOLEAN, event_id STRING, time TIMESTAMP_NTZ, adv_table STRING, site_id INT, "
            "referrer STRING, user_id STRING, interaction_type TINYINT",
            time_column="time",
        )

    def track(
        self, events_df: DataFrame, interactions_df: DataFrame, config: Progress
    ) -> StreamingQuery:
        impressions_df = events_df.filter(IS_IMPRESSION).selectExpr(
            "true AS is_impression",
            "event_id",
            "event_date AS time",
            "adv_table",
            "site_id",
            "referrer",
        )
        interactions_df = interactions_df.selectExpr(
            "false AS is_impression",
            "event_id",
            "interaction_date AS time",
            "user_id",
            "event_type_id AS interaction_type",
        )
        return config.start(
            stack([impressions_df, interactions_df]).filter("event_id <> ''"),
            self._update,
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit the pairs before the join state, so a replayed batch never joins with its own stored rows."""
        append_idempotently(self.pairs, lambda: self._new_pairs(batch_df), batch_id)
        append_idempotently(self.seen, lambda: batch_df, batch_id)

    def _new_pairs(self, batch_df: DataFrame) -> DataFrame:
        boundary_time = f"time + CAST(if(is_impression, 1, -1) * {MAX_DELAY_SECONDS} AS INTERVAL SECOND)"
        boundary_day = f"least(greatest(to_date({boundary_time}), {date_literal(date.min)}), {date_literal(date.max)})"
        days = (
            batch_df.selectExpr(f"explode(array(to_date(time), {boundary_day}))")
            .distinct()
            .collect()
        )
        state_df = self.seen.read_days([day for (day,) in days])
        return _join_impressions_to_interactions(
            batch_df, stack([state_df, batch_df])
        ).union(_join_impressions_to_interactions(state_df, batch_df))


def _join_impressions_to_interactions(
    impression_source_df: DataFrame, interaction_source_df: DataFrame
) -> DataFrame:
    """Join on event ID and hour bucket, so a frequently reused ID matches only rows that are close in time."""
    hour_bucket = period_number(to_seconds("time"), MAX_DELAY_SECONDS)
    join_keys = ["event_key", "period"]
    impressions_df = impression_source_df.filter("is_impression").selectExpr(
        "lower(event_id) AS event_key",
        f"{hour_bucket} AS period",
        "time AS shown",
        "adv_table",
        "site_id",
        "referrer",
    )
    interactions_df = interaction_source_df.filter("NOT is_impression").selectExpr(
        "lower(event_id) AS event_key",
        f"explode(array({hour_bucket} - 1, {hour_bucket})) AS period",
        "event_id",
        "user_id",
        "time AS interaction_date",
        "interaction_type",
    )
    return (
        bloom_prefilter(impressions_df, interactions_df, join_keys)
        .join(interactions_df, join_keys)
        .selectExpr("*", "bigint(interaction_date - shown) AS delay_seconds")
        .filter(f"delay_seconds BETWEEN 0 AND {MAX_DELAY_SECONDS}")
    )
