"""Trial runs that publish the warehouse and query it through SQL."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.defaults import KEEP_DAYS, RUN_TIME
from adlog.feeds import EVENT_FEEDS, MATCH, STANDARD
from adlog.functions.text import literal
from adlog.functions.times import date_literal, time_literal
from adlog.plans.loading import load_and_record
from adlog.plans.publishing import (
    ALL_EVENTS,
    LOOKUP_NAMES,
    PublishedTable,
    publish,
    run_sql,
    create_sql_session,
)
from adlog.plans.retention import get_expired_days
from adlog.trials.loads import STORED_TABLES

NULL_TIMESTAMP = "CAST(NULL AS TIMESTAMP_NTZ)"

# Maps each output name column to its lookup table and the event column used as the join key.
NAME_LOOKUPS = {
    "campaign_name": ("Campaigns", "campaign_id"),
    "site_name": ("Sites", "site_id"),
    "placement_name": ("Placements", "placement_id"),
    "ad_name": ("Ads", "entity_id"),
}


@query
def warehouse_publish(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Publish all tables and summarize each by querying its published name from a separate session."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse(*STORED_TABLES)
    load_and_record(warehouse, {MATCH: data.files(MATCH)}, run_time)
    warehouse.standard.drop_days(get_expired_days(run_time.date(), keep_days))
    published_tables = publish(warehouse)
    return create_sql_session(warehouse).sql(
        " UNION ALL ".join(map(_table_summary_sql, published_tables))
    )


@query
def warehouse_sql(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2024, 5, 6, 12),
    end: datetime = datetime(2024, 5, 13, 12),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Query the events in ``[start, end)`` with SQL, enriched with names from four lookup tables."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("handled_files")
    warehouse.standard.append(data.standard)
    load_and_record(warehouse, {MATCH: data.files(MATCH)}, run_time)

    join_clauses = " ".join(
        f"LEFT JOIN {LOOKUP_NAMES} {table} ON {table}.table_name = '{table}' AND {table}.lookup_id = string({join_key})"
        for table, join_key in NAME_LOOKUPS.values()
    )
    name_exprs = (
        f"{table}.name AS {alias}" for alias, (table, _) in NAME_LOOKUPS.items()
    )
    last_day = (end - timedelta(microseconds=1)).date()
    statement = f"""
        SELECT {", ".join(["adv_table", *STANDARD.columns, *name_exprs])}
        FROM {ALL_EVENTS} {join_clauses}
        WHERE event_day BETWEEN {date_literal(start.date())} AND {date_literal(last_day)}
          AND event_date >= {time_literal(start)} AND event_date < {time_literal(end)}"""
    return run_sql(warehouse, statement)


def _table_summary_sql(entry: PublishedTable) -> str:
    time_columns = {("fact", feed.view_name): feed.time_column for feed in EVENT_FEEDS}
    time_expr = (
        STANDARD.time_column
        if entry.kind in ("advertiser", "view")
        else time_columns.get(entry[:2], NULL_TIMESTAMP)
    )
    label_exprs = ", ".join(
        f"{literal(value)} AS {name}" for name, value in entry._asdict().items()
    )
    agg_exprs = f"count(*) AS row_count, min({time_expr}) AS first_time, max({time_expr}) AS last_time"
    return f"SELECT {label_exprs}, {agg_exprs} FROM {entry.sql_name}"
